"""Reports over the engagement fact and session metrics.

Each report is a ``DataFrame -> DataFrame`` function. Aggregates are
partially computed before the exchange; top-k lists use a total order
(value, then key) so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.expressions import engagement_tier, round2, tier_rank
from playlens.functions.timeutil import utc_date, utc_trunc
from playlens.operators.intervals import exact_avg, exact_sum
from playlens.rules import DEFAULT_RULES, FLAG_OK, FLAG_SHORT, TIER_HIGH, Rules


LOOKUP_COLUMNS = [
    "userId",
    "videoId",
    "videoTitle",
    "totalWatchTime",
    "totalUniqueSecondsWatched",
    "videoDuration",
    "maxPositionReached",
    "watchPercentage",
    "completionPercentage",
    "uniqueWatchPercentage",
    "sessionCount",
    "avgPausesPerSession",
    "totalForwardSkips",
    "totalBackwardSkips",
    "engagementScore",
    "engagementTier",
]


def lookup_engagement(fact: DataFrame, user_id: str, video_id: str | None = None) -> DataFrame:
    """One viewer's engagement rows, or their row for one video; ids match exactly."""
    cond = F.col("userId") == F.lit(user_id)
    if video_id is not None:
        cond = cond & (F.col("videoId") == F.lit(video_id))
    return fact.filter(cond).select(*LOOKUP_COLUMNS)


def engaged_not_completed(fact: DataFrame) -> DataFrame:
    """Watched more than half of a video but never reached its end; highest watch share first."""
    return (
        fact.filter((F.col("completionCount") == 0) & (F.col("watchPercentage") > 50))
        .select("userId", "videoId", "videoTitle", "watchPercentage", "completionPercentage", "sessionCount", "totalWatchTime")
        .orderBy(F.desc("watchPercentage"), "userId", "videoId")
    )


def replay_viewers(fact: DataFrame) -> DataFrame:
    """User-video pairs watched in more than one session, most sessions first."""
    return (
        fact.filter("isReplay")
        .select("userId", "videoId", "videoTitle", "sessionCount", "totalWatchTime", "completionCount", "watchPercentage")
        .orderBy(F.desc("sessionCount"), "userId", "videoId")
    )


def flagged_rows(fact: DataFrame) -> DataFrame:
    """Rows whose quality flag is not ok, grouped by flag."""
    return (
        fact.filter(F.col("dataQualityFlag") != FLAG_OK)
        .select("userId", "videoId", "dataQualityFlag", "totalWatchTime", "videoDuration", "watchPercentage")
        .orderBy("dataQualityFlag", "userId", "videoId")
    )


def summary_totals(fact: DataFrame) -> DataFrame:
    """Distinct viewers and videos, rows, completed rows and share, and total watch hours, in one pass."""
    agg = fact.agg(
        F.countDistinct("userId").alias("totalUsers"),
        F.countDistinct("videoId").alias("totalVideos"),
        F.count(F.lit(1)).alias("totalRows"),
        F.count_if("isCompletedAtLeastOnce").alias("completedRows"),
        exact_sum("totalWatchTime").alias("_watch"),
    )
    return agg.select(
        "totalUsers",
        "totalVideos",
        "totalRows",
        "completedRows",
        round2(F.try_divide(F.col("completedRows"), F.col("totalRows")) * 100).alias("completionRate"),
        (F.coalesce(F.col("_watch"), F.lit(0.0)) / 3600).alias("totalWatchHours"),
    )


def tier_distribution(fact: DataFrame) -> DataFrame:
    """Rows per engagement tier with share, mean watch percentage and mean watch time; High first."""
    per_tier = fact.groupBy("engagementTier").agg(
        F.count(F.lit(1)).alias("userVideoCount"),
        exact_avg("watchPercentage").alias("avgWatchPercentage"),
        exact_avg("totalWatchTime").alias("avgWatchTime"),
    )
    total = F.sum("userVideoCount").over(Window.partitionBy())
    return per_tier.select(
        "engagementTier",
        "userVideoCount",
        (F.col("userVideoCount") * 100 / total).alias("percentage"),
        "avgWatchPercentage",
        "avgWatchTime",
    ).orderBy(tier_rank("engagementTier"))


def watch_percentage_stats(fact: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of non-null watch percentages, as numbers."""
    w = F.col("watchPercentage")
    return fact.agg(
        F.count(w).alias("count"),
        F.avg(w).alias("mean"),
        F.stddev_samp(w).alias("stddev"),
        F.min(w).alias("min"),
        F.max(w).alias("max"),
    )


def viewers_per_video():
    """Distinct viewers of a video in the fact.

    The fact holds one row per (userId, videoId), so within a video the
    non-null user ids are already distinct and a plain count equals the
    distinct count without a distinct aggregation.
    """
    return F.count("userId")


def _top_k(df: DataFrame, order, k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with ``rank`` 1..k; ``order`` must be a total order."""
    return df.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_videos_by_watch_time(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k videos with the most watch time, with viewers, mean watch percentage and completions."""
    per_video = fact.groupBy("videoId").agg(
        F.max("videoTitle").alias("videoTitle"),
        (exact_sum("totalWatchTime") / 3600).alias("totalWatchHours"),
        viewers_per_video().alias("uniqueViewers"),
        exact_avg("watchPercentage").alias("avgWatchPercentage"),
        F.sum("completionCount").alias("totalCompletions"),
    )
    top = _top_k(per_video, [F.desc("totalWatchHours"), F.asc("videoId")], k)
    return top.select("rank", "videoId", "videoTitle", "totalWatchHours", "uniqueViewers", "avgWatchPercentage", "totalCompletions")


def top_videos_by_viewers(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k videos with the most distinct viewers and their mean watch percentage."""
    per_video = fact.groupBy("videoId").agg(
        viewers_per_video().alias("uniqueViewers"),
        exact_avg("watchPercentage").alias("avgWatchPercentage"),
    )
    top = _top_k(per_video, [F.desc("uniqueViewers"), F.asc("videoId")], k)
    return top.select("rank", "videoId", "uniqueViewers", "avgWatchPercentage")


def video_performance(fact: DataFrame) -> DataFrame:
    """Per video: viewers, watch time, mean percentages, completions, rows, mean sessions and completions per row."""
    return (
        fact.groupBy("videoId")
        .agg(
            F.max("videoTitle").alias("videoTitle"),
            F.max("videoDuration").alias("videoDuration"),
            viewers_per_video().alias("uniqueViewers"),
            exact_sum("totalWatchTime").alias("totalWatchTime"),
            exact_avg("watchPercentage").alias("avgWatchPercentage"),
            exact_avg("completionPercentage").alias("avgCompletionPercentage"),
            F.sum("completionCount").alias("totalCompletions"),
            F.count(F.lit(1)).alias("totalUserVideoRecords"),
            F.avg("sessionCount").alias("avgSessionsPerUser"),
        )
        .withColumn("completionRate", round2(F.col("totalCompletions") / F.col("totalUserVideoRecords") * 100))
    )


def content_performance(fact: DataFrame) -> DataFrame:
    """Per video over clean (ok) rows: viewers, mean percentages, completions and mean score; best first."""
    return (
        fact.filter(F.col("dataQualityFlag") == FLAG_OK)
        .groupBy("videoId")
        .agg(
            F.max("videoTitle").alias("videoTitle"),
            viewers_per_video().alias("uniqueViewers"),
            exact_avg("watchPercentage").alias("avgWatchPct"),
            exact_avg("completionPercentage").alias("avgCompletionPct"),
            F.sum("completionCount").alias("totalCompletions"),
            exact_avg("engagementScore").alias("avgEngagement"),
        )
        .orderBy(F.desc("avgEngagement"), "videoId")
    )


def dropoff_histogram(fact: DataFrame, width: float = 30.0) -> DataFrame:
    """Non-completing rows per video and furthest-position bucket of ``width`` seconds."""
    bucket = (F.floor(F.col("maxPositionReached") / width) * width).cast("double")
    return (
        fact.filter(F.col("completionCount") == 0)
        .groupBy("videoId", bucket.alias("positionBucket"))
        .agg(F.count(F.lit(1)).alias("userCount"))
    )


def power_users(fact: DataFrame) -> DataFrame:
    """Viewers with High-tier rows: how many such videos and their mean watch percentage."""
    return (
        fact.filter(F.col("engagementTier") == TIER_HIGH)
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("videosWatched"), exact_avg("watchPercentage").alias("avgWatchPercentage"))
    )


def course_completion(fact: DataFrame, course_videos: DataFrame, course_id: str) -> DataFrame:
    """Viewers by number of the course's videos they completed cleanly, and their share."""
    videos = course_videos.filter(F.col("courseId") == F.lit(course_id)).select("videoId")
    return completions_over_videos(fact, videos)


def completions_over_videos(fact: DataFrame, videos: DataFrame) -> DataFrame:
    """Viewers by number of the given videos they completed with an ok flag; users with none are absent.

    The video list is a semi-join filter, so only fact rows of those videos
    move. The final share is taken over one row per distinct count.
    """
    per_user = (
        fact.filter(F.col("isCompletedAtLeastOnce") & (F.col("dataQualityFlag") == FLAG_OK))
        .join(videos.distinct(), "videoId", "left_semi")
        .groupBy("userId")
        .agg(F.countDistinct("videoId").alias("videosCompleted"))
    )
    counts = per_user.groupBy("videosCompleted").agg(F.count(F.lit(1)).alias("userCount"))
    total = F.sum("userCount").over(Window.partitionBy())
    return counts.select(
        "videosCompleted", "userCount", round2(F.col("userCount") * 100 / total).alias("percentage")
    ).orderBy(F.desc("videosCompleted"))


def course_progress(fact: DataFrame, course_videos: DataFrame) -> DataFrame:
    """Where each learner stands in each course that they have begun, and which lesson comes next.

    A lesson counts as completed when its row is and has an ok flag. The next one is
    the first that is not, by lesson number (none last), then videoId. A course's
    ordered lessons travel as one short array, so no row arises for lessons that a learner has not
    touched. Repeated course rows change nothing; a lesson listed under several numbers takes the smallest.
    """
    lessons = course_videos.groupBy("courseId", "videoId").agg(F.min("lessonNo").alias("lessonNo"))
    place = F.struct(F.isnull("lessonNo").alias("unnumbered"), "lessonNo", "videoId")
    courses = lessons.groupBy("courseId").agg(F.sort_array(F.collect_list(place)).alias("plan"))
    done = F.col("isCompletedAtLeastOnce") & (F.col("dataQualityFlag") == FLAG_OK)
    standing = (
        fact.select("userId", "videoId", "lastWatchDate", done.alias("done"))
        .join(lessons.select("courseId", "videoId"), "videoId")
        .groupBy("userId", "courseId")
        .agg(
            F.count("*").alias("started"),
            F.collect_set(F.when(F.col("done"), F.col("videoId"))).alias("finishedLessons"),
            F.max("lastWatchDate").alias("lastWatched"),
        )
        .join(courses, "courseId")
    )
    left = F.filter("plan", lambda lesson: ~F.array_contains("finishedLessons", lesson["videoId"]))
    total, completed = F.size("plan").cast("long"), F.size("finishedLessons").cast("long")
    return standing.select(
        "userId",
        "courseId",
        total.alias("lessons"),
        "started",
        completed.alias("completed"),
        (completed * 100.0 / total).alias("progress"),
        F.get(left, F.lit(0))["videoId"].alias("nextVideoId"),
        (completed == total).alias("finished"),
        "lastWatched",
    )


def weekly_trend(fact: DataFrame, since) -> DataFrame:
    """Mean watch share, mean score and distinct viewers per UTC week (Monday start) of first watch."""
    return (
        fact.filter(F.col("firstWatchDate") >= F.lit(since).cast("timestamp"))
        .groupBy(utc_trunc("firstWatchDate", "week").alias("week"))
        .agg(
            exact_avg("watchPercentage").alias("avgWatchPct"),
            exact_avg("engagementScore").alias("avgEngagement"),
            F.countDistinct("userId").alias("activeUsers"),
        )
    )


def daily_active_users(fact: DataFrame) -> DataFrame:
    """Distinct viewers per UTC day of each row's first watch."""
    return fact.groupBy(utc_date("firstWatchDate").alias("day")).agg(F.countDistinct("userId").alias("activeUsers"))


def video_session_metrics(sessions: DataFrame) -> DataFrame:
    """Per video: share of sessions that completed it and mean watch time per session."""
    return (
        sessions.groupBy("videoId")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("completed") == 1).alias("completedSessions"),
            exact_avg("watchTime").alias("avgWatchTimePerSession"),
        )
        .select(
            "videoId",
            "sessions",
            "completedSessions",
            round2(F.col("completedSessions") / F.col("sessions") * 100).alias("sessionCompletionRate"),
            "avgWatchTimePerSession",
        )
    )


def user_summary(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per viewer: watch time, videos started and completed, mean score and the tier of that mean."""
    return (
        fact.groupBy("userId")
        .agg(
            exact_sum("totalWatchTime").alias("totalWatchTime"),
            F.count(F.lit(1)).alias("videosStarted"),
            F.count_if("isCompletedAtLeastOnce").alias("videosCompleted"),
            round2(exact_avg("engagementScore")).alias("avgEngagementScore"),
        )
        .withColumn("engagementTier", engagement_tier("avgEngagementScore", rules))
    )


def user_segments(fact: DataFrame) -> DataFrame:
    """Four independent viewer flags from per-user totals: power user, engaged learner, casual, at risk."""
    per_user = fact.groupBy("userId").agg(
        F.sum("sessionCount").alias("sessions"),
        F.sum("totalPauses").alias("pauses"),
        F.sum("totalBackwardSkips").alias("rewinds"),
        F.sum("completionCount").alias("completions"),
        exact_avg("watchPercentage").alias("avgWatchPercentage"),
        F.count_if(F.col("dataQualityFlag") == FLAG_SHORT).alias("shortWatches"),
        F.bool_or(F.col("engagementTier") == TIER_HIGH).alias("_anyHigh"),
    )
    avg = F.col("avgWatchPercentage")
    no = F.lit(False)
    return per_user.select(
        "userId",
        "sessions",
        "pauses",
        "rewinds",
        "completions",
        "avgWatchPercentage",
        "shortWatches",
        F.coalesce(F.col("_anyHigh") & (F.col("sessions") > 3) & (avg > 75), no).alias("isPowerUser"),
        ((F.col("rewinds") > 0) & (F.col("pauses") > 2) & (F.col("completions") > 0)).alias("isEngagedLearner"),
        F.coalesce((F.col("sessions") == 1) & (avg < 50) & (F.col("completions") == 0), no).alias("isCasualBrowser"),
        F.coalesce((avg < 15) & (F.col("shortWatches") >= 2), no).alias("isAtRisk"),
    )


def video_transitions(sessions: DataFrame) -> DataFrame:
    """Counts of which video follows which within a browser session (userId, sessionId).

    A browser session's videos are ordered by their session start, ties by
    videoId; the window is partitioned by the browser session, which holds
    one row per video it played.
    """
    w = Window.partitionBy("userId", "sessionId").orderBy("sessionStart", "videoId")
    return (
        sessions.select(F.col("videoId").alias("fromVideoId"), F.lead("videoId").over(w).alias("toVideoId"))
        .filter(F.col("toVideoId").isNotNull())
        .groupBy("fromVideoId", "toVideoId")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def engagement_summary_stats(fact: DataFrame, top: int = 10) -> DataFrame:
    """The end-of-run summary as one long (section, label, value) table, from one pass over the fact.

    A single grouping-sets aggregate computes the totals and watch-percentage
    statistics (whole fact), the rows per tier, per flag and the watch time
    per video; each aggregate row is then unfolded into its labelled rows.
    The top videos are ranked among the per-video rows only, one row per
    video.
    """
    cols = ["userId", "videoId", "engagementTier", "dataQualityFlag", "isCompletedAtLeastOnce", "watchPercentage", "totalWatchTime"]
    real = fact.select(*cols, F.lit(True).alias("_real"))
    # one marker row that no aggregate counts, so the whole-fact totals exist even for an empty fact
    marker = fact.sparkSession.range(1).select(
        *[F.lit(None).cast(real.schema[c].dataType).alias(c) for c in cols], F.lit(False).alias("_real")
    )
    rows_in = real.unionByName(marker)
    is_real = F.col("_real")
    w = F.col("watchPercentage")
    g = rows_in.groupingSets(
        [[], ["engagementTier"], ["dataQualityFlag"], ["videoId"]], "engagementTier", "dataQualityFlag", "videoId"
    ).agg(
        F.countDistinct(F.when(is_real, F.col("userId"))).alias("users"),
        F.countDistinct(F.when(is_real, F.col("videoId"))).alias("videos"),
        F.count_if(is_real).alias("rows"),
        F.count_if(is_real & F.col("isCompletedAtLeastOnce")).alias("completed"),
        F.count(w).alias("n"),
        F.avg(w).alias("mean"),
        F.stddev_samp(w).alias("sd"),
        F.min(w).alias("lo"),
        F.max(w).alias("hi"),
        exact_sum("totalWatchTime").alias("watch"),
        F.grouping_id().alias("gid"),
    ).filter((F.col("gid") == 7) | (F.col("rows") > 0))
    # grouping_id over (engagementTier, dataQualityFlag, videoId): 7 whole fact, 3 tier, 5 flag, 6 video
    # tiers, flags and the whole fact are alone in their partition; of the videos, each task sends only its best on
    alone = Window.partitionBy("gid", "engagementTier", "dataQualityFlag")
    ranked = g.withColumn("_rank", F.row_number().over(alone.orderBy(F.desc("watch"), F.asc("videoId")))).filter(F.col("_rank") <= max(top, 1))

    def row(section, label, value):
        return F.struct(F.lit(section).alias("section"), F.lit(label).alias("label") if isinstance(label, str) else label.alias("label"), value.cast("double").alias("value"))

    totals = F.array(
        row("totals", "users", F.col("users")),
        row("totals", "videos", F.col("videos")),
        row("totals", "rows", F.col("rows")),
        row("totals", "completion_rate", round2(F.try_divide(F.col("completed"), F.col("rows")) * 100)),
        row("watch_percentage", "count", F.col("n")),
        row("watch_percentage", "mean", F.col("mean")),
        row("watch_percentage", "stddev", F.col("sd")),
        row("watch_percentage", "min", F.col("lo")),
        row("watch_percentage", "max", F.col("hi")),
    )
    unfolded = (
        F.when(F.col("gid") == 7, totals)
        .when(F.col("gid") == 3, F.array(row("tier", F.col("engagementTier"), F.col("rows"))))
        .when(F.col("gid") == 5, F.array(row("flag", F.col("dataQualityFlag"), F.col("rows"))))
        .when((F.col("gid") == 6) & (F.col("_rank") <= top), F.array(row("top_video", F.col("videoId"), F.col("watch"))))
    )
    return ranked.select(F.explode(unfolded).alias("r")).select("r.section", "r.label", "r.value")
