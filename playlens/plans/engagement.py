"""Playback and engagement jobs over the playback and catalogue tables.

Each function reads ``playback_events`` (and ``video_catalog`` where the
fact needs metadata) from ``data_dir`` and returns the job's DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.timeutil import utc_date
from playlens.operators import engagement as eng
from playlens.operators import intervals, playback
from playlens.plans.defaults import DEFAULT_PROCESSED_AT
from playlens.rules import DEFAULT_RULES, FLAG_OK, Rules
from playlens.sources import read_table, scan_time_range


def read_beacons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw player beacons with the declared schema."""
    return read_table(spark, data_dir, "playback_events")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_catalog")


def valid_playback_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed playback events, exact repeats collapsed; six columns."""
    return playback.valid_playback_events(read_table(spark, data_dir, "playback_events", playback.EVENT_COLUMNS))


def video_catalog_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current catalogue row per video."""
    return eng.video_catalog_current(read_catalog(spark, data_dir))


def annotated_events(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid events with predecessor, deltas, segment validity, watched seconds and skip type."""
    events = playback.clustered_events(read_table(spark, data_dir, "playback_events", playback.EVENT_COLUMNS))
    return playback.annotate_events(events, rules).select(*playback.ANNOTATED_COLUMNS)


def watch_segments(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accepted watch segments as half-open media intervals with wall-clock bounds."""
    return playback.watch_segments(annotated_events(spark, data_dir, rules))


def session_metrics(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per viewing session (user, video, browser session)."""
    return eng.session_metrics(annotated_events(spark, data_dir, rules))


def unique_seconds_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct media seconds covered by each session."""
    return intervals.unique_seconds_per_session(watch_segments(spark, data_dir))


def merged_watch_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal disjoint watched intervals per user and video, across sessions."""
    return intervals.merge_intervals(watch_segments(spark, data_dir))


def unique_seconds_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct whole media seconds per user and video."""
    return intervals.unique_seconds_discrete(watch_segments(spark, data_dir))


def user_video_metrics(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessions rolled up to one row per user and video, with coverage across sessions."""
    return eng.user_video_metrics(annotated_events(spark, data_dir, rules))


def unclosed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts never closed by a later event of their session."""
    return playback.unclosed_segments(annotated_events(spark, data_dir))


def session_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered event traces of sessions with a pause behind the previous position."""
    return playback.session_trace(annotated_events(spark, data_dir))


def user_video_engagement(
    spark: SparkSession,
    data_dir: str,
    processed_at=DEFAULT_PROCESSED_AT,
    rules: Rules = DEFAULT_RULES,
    coverage: str = "exact",
) -> DataFrame:
    """The engagement fact: one row per user and video with score, tier and quality flag."""
    return eng.engagement_fact(read_beacons(spark, data_dir), read_catalog(spark, data_dir), processed_at, rules, coverage)


def engagement_for_range(
    spark: SparkSession,
    data_dir: str,
    start=None,
    end=None,
    processed_at=DEFAULT_PROCESSED_AT,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The engagement fact over events with ``start <= timestamp < end`` only (open when a bound is None).

    The time filter is applied to the raw scan, where Spark pushes it into
    the Parquet reader; sessions crossing a bound keep only their events
    inside it.
    """
    beacons = scan_time_range(read_beacons(spark, data_dir), start, end)
    return eng.engagement_fact(beacons, read_catalog(spark, data_dir), processed_at, rules)


def engagement_estimated_duration(
    spark: SparkSession, data_dir: str, processed_at=DEFAULT_PROCESSED_AT, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The engagement fact without a catalogue: durations estimated from the furthest position reached."""
    fact = eng.engagement_fact(read_beacons(spark, data_dir), None, processed_at, rules, estimate_missing_duration=True)
    return fact.select(
        "userId",
        "videoId",
        "videoTitle",
        "videoDuration",
        "totalWatchTime",
        "totalUniqueSecondsWatched",
        "maxPositionReached",
        "watchPercentage",
        "completionPercentage",
        "uniqueWatchPercentage",
        "sessionCount",
        "completionCount",
        "engagementScore",
        "engagementTier",
        "dataQualityFlag",
        "processedAt",
    )


def heartbeat_engagement(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Watch time when playing heartbeats may close and open segments, against the baseline.

    Both measures come from the same clustered scan of the beacons, so the
    comparison joins two per-pair aggregates that share their partitioning.
    """
    beacons = read_table(spark, data_dir, "playback_events", playback.EVENT_COLUMNS)
    with_hb = playback.annotate_with_heartbeats(beacons, rules)
    recovered = with_hb.groupBy(*playback.PAIR_KEYS).agg(intervals.exact_sum("watchedSeconds").alias("heartbeatWatchTime"))
    baseline = eng.user_video_metrics(playback.annotate_events(playback.clustered_events(beacons), rules), "none")
    baseline = baseline.select(*playback.PAIR_KEYS, F.col("totalWatchTime").alias("baselineWatchTime"))
    return (
        recovered.join(baseline, playback.PAIR_KEYS, "left")
        .withColumn("baselineWatchTime", F.coalesce("baselineWatchTime", F.lit(0.0)))
        .withColumn("recoveredSeconds", F.col("heartbeatWatchTime") - F.col("baselineWatchTime"))
    )


def bi_view_clean_rows(fact: DataFrame) -> DataFrame:
    """The ten dashboard columns of the fact's ok rows."""
    return fact.filter(F.col("dataQualityFlag") == FLAG_OK).select(
        "userId",
        "videoId",
        "videoTitle",
        (F.col("totalWatchTime") / 60).alias("watchMinutes"),
        "watchPercentage",
        "completionPercentage",
        "engagementTier",
        utc_date("firstWatchDate").alias("firstWatchDay"),
        "sessionCount",
        "isCompletedAtLeastOnce",
    )


def bi_view_clean(spark: SparkSession, data_dir: str, view_name: str | None = "engagement_clean") -> DataFrame:
    """Dashboard rows (ok flag only); also registered as a temporary view when ``view_name`` is given."""
    rows = bi_view_clean_rows(user_video_engagement(spark, data_dir))
    if view_name:
        rows.createOrReplaceTempView(view_name)
    return rows
