"""Report and data-quality jobs over the engagement fact and the session metrics.

Jobs over the fact take ``store``, the folder of a stored fact, and then read its
published snapshot only. Without one they build the fact from the raw tables in
``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import quality, reports
from playlens.plans.defaults import DEFAULT_AS_OF, most_frequent
from playlens.plans.engagement import session_metrics
from playlens.plans.refresh import read_fact
from playlens.sources import read_table


def lookup_engagement(spark: SparkSession, data_dir: str, user_id: str | None = None, video_id: str | None = None, store: str | None = None) -> DataFrame:
    """One viewer's rows (or one row). With no ``user_id``, the viewer with the most rows is shown."""
    fact = read_fact(spark, data_dir, store)
    if user_id is not None:
        return reports.lookup_engagement(fact, user_id, video_id)
    rows = fact.join(most_frequent(fact, "userId"), "userId", "left_semi")
    if video_id is not None:
        rows = rows.filter(F.col("videoId") == F.lit(video_id))
    return rows.select(*reports.LOOKUP_COLUMNS)


def engaged_not_completed(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return reports.engaged_not_completed(read_fact(spark, data_dir, store))


def replay_viewers(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return reports.replay_viewers(read_fact(spark, data_dir, store))


def flagged_rows(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return reports.flagged_rows(read_fact(spark, data_dir, store))


def summary_totals(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return reports.summary_totals(read_fact(spark, data_dir, store))


def tier_distribution(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return reports.tier_distribution(read_fact(spark, data_dir, store))


def watch_percentage_stats(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return reports.watch_percentage_stats(read_fact(spark, data_dir, store))


def top_videos_by_watch_time(spark: SparkSession, data_dir: str, k: int = 10, store: str | None = None) -> DataFrame:
    return reports.top_videos_by_watch_time(read_fact(spark, data_dir, store), k)


def top_videos_by_viewers(spark: SparkSession, data_dir: str, k: int = 10, store: str | None = None) -> DataFrame:
    return reports.top_videos_by_viewers(read_fact(spark, data_dir, store), k)


def video_performance(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return reports.video_performance(read_fact(spark, data_dir, store))


def content_performance(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return reports.content_performance(read_fact(spark, data_dir, store))


def dropoff_histogram(spark: SparkSession, data_dir: str, width: float = 30.0, store: str | None = None) -> DataFrame:
    return reports.dropoff_histogram(read_fact(spark, data_dir, store), width)


def power_users(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return reports.power_users(read_fact(spark, data_dir, store))


def course_progress(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Where each learner stands in each course, and what comes next."""
    return reports.course_progress(read_fact(spark, data_dir, store), read_table(spark, data_dir, "course_videos"))


def course_completion(spark: SparkSession, data_dir: str, course_id: str | None = None, store: str | None = None) -> DataFrame:
    """Viewers by number of a course's videos completed cleanly.

    With no ``course_id``, the course with the most distinct videos is used
    (ties by smallest id).
    """
    courses = read_table(spark, data_dir, "course_videos")
    fact = read_fact(spark, data_dir, store)
    if course_id is not None:
        return reports.course_completion(fact, courses, course_id)
    chosen = courses.join(most_frequent(courses, "courseId", "videoId"), "courseId", "left_semi")
    return reports.completions_over_videos(fact, chosen.select("videoId"))


def weekly_trend(spark: SparkSession, data_dir: str, since=None, store: str | None = None) -> DataFrame:
    """Weekly engagement trend of rows first watched at or after ``since`` (all rows when None)."""
    return reports.weekly_trend(read_fact(spark, data_dir, store), since if since is not None else "0001-01-01 00:00:00")


def daily_active_users(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return reports.daily_active_users(read_fact(spark, data_dir, store))


def video_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.video_session_metrics(session_metrics(spark, data_dir))


def user_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return reports.user_summary(read_fact(spark, data_dir, store))


def user_segments(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return reports.user_segments(read_fact(spark, data_dir, store))


def video_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.video_transitions(session_metrics(spark, data_dir))


def engagement_summary_stats(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return reports.engagement_summary_stats(read_fact(spark, data_dir, store))


def quality_flag_distribution(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return quality.quality_flag_distribution(read_fact(spark, data_dir, store))


def excess_watch_time(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return quality.excess_watch_time(read_fact(spark, data_dir, store))


def suspect_completions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return quality.suspect_completions(read_fact(spark, data_dir, store))


def data_freshness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    return quality.data_freshness(read_fact(spark, data_dir, store), as_of)


def issue_counts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return quality.issue_counts(read_fact(spark, data_dir, store))


def validate_invariants(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return quality.validate_invariants(read_fact(spark, data_dir, store))


def quality_gate(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return quality.quality_gate(read_fact(spark, data_dir, store))


def reconcile_totals(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return quality.reconcile_totals(read_fact(spark, data_dir, store), session_metrics(spark, data_dir))


def session_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.session_sanity(session_metrics(spark, data_dir))


def monitoring_alerts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.monitoring_alerts(session_metrics(spark, data_dir), as_of)


def rapid_fire_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    from playlens.plans.engagement import annotated_events

    return quality.rapid_fire_sessions(annotated_events(spark, data_dir))


def playback_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.playback_rejections(read_table(spark, data_dir, "playback_events"))
