"""Sessions, user-video roll-up, metadata enrichment and scoring: events to the engagement fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.expressions import (
    engagement_score,
    engagement_tier,
    percentage_of,
    quality_flag,
)
from playlens.operators.intervals import COVERAGE_CHUNK_SECONDS, exact_avg, exact_sum
from playlens.operators.playback import (
    PAIR_KEYS,
    SESSION_KEYS,
    annotate_events,
    clustered_events,
    completed_flag,
)
from playlens.rules import DEFAULT_RULES, PAUSE, Rules
from playlens.schemas import ENGAGEMENT_FACT_COLUMNS

# Tasks that the sessions of one user and video may be spread over.
SESSION_SLOTS = 256

SESSION_METRIC_COLUMNS = [
    "userId",
    "videoId",
    "sessionId",
    "watchTime",
    "maxPosition",
    "sessionStart",
    "sessionEnd",
    "completed",
    "pauseCount",
    "forwardSkipCount",
    "backwardSkipCount",
    "eventCount",
    "sessionDurationSeconds",
]


def session_aggregates(keys=SESSION_KEYS, only: Column | None = None) -> list:
    """Aggregate expressions of one viewing session over annotated events (rows where ``only`` holds)."""

    def c(name):
        return F.col(name) if only is None else F.when(only, F.col(name))

    def cond(expr):
        return expr if only is None else (only & expr)

    return [
        exact_sum(c("watchedSeconds")).alias("watchTime"),
        F.max(c("currentTime")).alias("maxPosition"),
        F.min(c("timestamp")).alias("sessionStart"),
        F.max(c("timestamp")).alias("sessionEnd"),
        F.max(F.when(cond(F.lit(True)), completed_flag())).cast("int").alias("completed"),
        F.count_if(cond(F.col("eventName") == PAUSE)).alias("pauseCount"),
        F.count_if(cond(F.col("jumpType") == "forward")).alias("forwardSkipCount"),
        F.count_if(cond(F.col("jumpType") == "backward")).alias("backwardSkipCount"),
        F.count_if(cond(F.lit(True))).alias("eventCount"),
        (F.unix_seconds(F.max(c("timestamp"))) - F.unix_seconds(F.min(c("timestamp")))).alias("sessionDurationSeconds"),
    ]


def session_metrics(annotated: DataFrame) -> DataFrame:
    """One row per (userId, videoId, sessionId): watch time, furthest position, timing, completion, pauses, skips.

    Partial aggregation runs before any exchange, so a long session shrinks to
    one row per task before it moves.
    """
    return annotated.groupBy(*SESSION_KEYS).agg(*session_aggregates()).select(*SESSION_METRIC_COLUMNS)


def rollup_aggregates(only: Column | None = None) -> list:
    """Aggregates rolling session rows (where ``only`` holds) up to one row per user and video."""

    def c(name):
        return F.col(name) if only is None else F.when(only, F.col(name))

    return [
        exact_sum(c("watchTime")).alias("totalWatchTime"),
        F.max(c("maxPosition")).alias("maxPositionReached"),
        F.count(c("sessionId")).alias("sessionCount"),
        F.sum(c("completed")).cast("long").alias("completionCount"),
        F.sum(c("pauseCount")).alias("totalPauses"),
        F.sum(c("forwardSkipCount")).alias("totalForwardSkips"),
        F.sum(c("backwardSkipCount")).alias("totalBackwardSkips"),
        exact_avg(c("watchTime")).alias("avgWatchTimePerSession"),
        F.avg(c("sessionDurationSeconds")).alias("avgSessionDuration"),
        F.avg(c("pauseCount")).alias("avgPausesPerSession"),
        F.min(c("sessionStart")).alias("firstWatchDate"),
        F.max(c("sessionEnd")).alias("lastWatchDate"),
    ]


def user_video_rollup(sessions: DataFrame) -> DataFrame:
    """Roll session rows up to one row per user and video (without coverage)."""
    return sessions.groupBy(*PAIR_KEYS).agg(*rollup_aggregates()).withColumns(
        {"isCompletedAtLeastOnce": F.col("completionCount") > 0, "isReplay": F.col("sessionCount") > 1}
    )


USER_VIDEO_METRIC_COLUMNS = [
    "userId",
    "videoId",
    "totalWatchTime",
    "totalUniqueSecondsWatched",
    "maxPositionReached",
    "sessionCount",
    "completionCount",
    "totalPauses",
    "totalForwardSkips",
    "totalBackwardSkips",
    "avgWatchTimePerSession",
    "avgSessionDuration",
    "avgPausesPerSession",
    "firstWatchDate",
    "lastWatchDate",
    "isCompletedAtLeastOnce",
    "isReplay",
]


def user_video_metrics(annotated: DataFrame, coverage: str = "exact") -> DataFrame:
    """One row per (userId, videoId): sums, furthest position, counts, means, first and last watch, coverage.

    Coverage is the union of the pair's intervals across sessions (not the
    sum of per-session coverage), measured in media chunks. The annotated
    events are read once: each row stands for itself and for the chunk
    pieces of its segment, and one grouping-sets aggregate yields both the
    session rows and the distinct pieces, partially aggregated before their
    exchange. Pieces are then measured per pair and chunk with a running
    maximum, while session rows are spread by a hash of their session. Both are
    partly aggregated there, so only a few rows of a pair meet in one
    task, even if it has a million sessions.
    """
    if coverage not in ("exact", "discrete", "none"):
        raise ValueError(f"unknown coverage mode: {coverage}")
    chunk = COVERAGE_CHUNK_SECONDS
    start, end = F.col("prevTime"), F.col("currentTime")
    if coverage == "discrete":
        start, end = F.floor(start).cast("double"), F.floor(end).cast("double")
    has_piece = F.col("isValidSegment") & (end > start) if coverage != "none" else F.lit(False)
    chunks = F.sequence(F.floor(start / chunk).cast("long"), (F.ceil(end / chunk) - 1).cast("long"))
    pieces = F.transform(
        chunks,
        lambda k: F.struct(
            F.lit(1).alias("role"),
            k.alias("chunk"),
            F.greatest(start, k * chunk).alias("ps"),
            F.least(end, (k + 1) * chunk).alias("pe"),
        ),
    )
    self_row = F.array(
        F.struct(
            F.lit(0).alias("role"),
            F.lit(None).cast("long").alias("chunk"),
            F.lit(None).cast("double").alias("ps"),
            F.lit(None).cast("double").alias("pe"),
        )
    )
    expanded = annotated.select(
        "*", F.explode(F.when(has_piece, F.concat(self_row, pieces)).otherwise(self_row)).alias("_x")
    ).select("*", F.col("_x.role").alias("_role"), F.col("_x.chunk").alias("_chunk"), F.col("_x.ps").alias("_ps"), F.col("_x.pe").alias("_pe"))
    is_event = F.col("_role") == 0
    grouped = expanded.groupingSets(
        [SESSION_KEYS, PAIR_KEYS + ["_chunk", "_ps", "_pe"]], *SESSION_KEYS, "_chunk", "_ps", "_pe"
    ).agg(
        *session_aggregates(only=is_event),
        F.count_if(is_event & F.col("isValidSegment")).alias("_segments"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id over (userId, videoId, sessionId, _chunk, _ps, _pe): 7 marks session rows, 8 piece rows
    is_session = F.col("_gid") == 7
    is_piece = (F.col("_gid") == 8) & F.col("_chunk").isNotNull() & (F.col("_pe") > F.col("_ps"))
    slot = F.coalesce("_chunk", -1 - F.pmod(F.xxhash64("sessionId"), F.lit(SESSION_SLOTS)))
    rows = grouped.filter(is_session | is_piece).withColumn("_slot", slot)
    order = Window.partitionBy(*PAIR_KEYS, "_slot").orderBy("_ps", "_pe").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0.0), F.col("_pe") - F.greatest(F.col("_ps"), F.coalesce(F.max("_pe").over(order), F.col("_ps"))))
    measured = rows.withColumn("_fresh", F.when(F.col("_gid") == 8, fresh))
    pairs = measured.groupBy(*PAIR_KEYS).agg(
        *rollup_aggregates(only=F.col("_gid") == 7),
        F.sum(F.when(F.col("_gid") == 7, F.col("_segments"))).alias("_segments"),
        exact_sum("_fresh").alias("_covered"),
    )
    covered = F.when(F.col("_segments") > 0, F.coalesce(F.col("_covered"), F.lit(0.0)))
    if coverage == "none":
        covered = F.lit(None).cast("double")
    return pairs.withColumns(
        {
            "totalUniqueSecondsWatched": covered,
            "isCompletedAtLeastOnce": F.col("completionCount") > 0,
            "isReplay": F.col("sessionCount") > 1,
        }
    ).select(*USER_VIDEO_METRIC_COLUMNS)


def video_catalog_current(catalog: DataFrame) -> DataFrame:
    """One current metadata row per video: latest ``publishedAt``, then greatest title.

    Reducing the catalogue first keeps a repeated ``videoId`` from
    multiplying engagement rows in the join. The winner is picked with a
    partially aggregated ``max`` over a struct, so no video's rows are
    gathered in one place.
    """
    ranked = F.max(
        F.struct(
            F.col("publishedAt"),
            F.col("title"),
            F.col("duration"),
            F.col("isLivestream"),
            F.col("category"),
        )
    )
    return (
        catalog.filter(F.col("videoId").isNotNull())
        .groupBy("videoId")
        .agg(ranked.alias("_w"))
        .select(
            "videoId",
            F.col("_w.title").alias("title"),
            F.col("_w.duration").alias("duration"),
            F.col("_w.isLivestream").alias("isLivestream"),
            F.col("_w.category").alias("category"),
            F.col("_w.publishedAt").alias("publishedAt"),
        )
    )


def join_metadata(user_video: DataFrame, catalog_current: DataFrame | None) -> DataFrame:
    """Add ``videoDuration`` and ``videoTitle``; videos missing from the catalogue keep null metadata.

    No join hint is given: Spark broadcasts the catalogue when its estimated
    size is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive
    execution re-checks the real size), and falls back to a shuffle join
    beyond it.
    """
    if catalog_current is None:
        return user_video.withColumns(
            {"videoDuration": F.lit(None).cast("double"), "videoTitle": F.lit(None).cast("string")}
        )
    meta = catalog_current.select(
        "videoId", F.col("duration").alias("videoDuration"), F.col("title").alias("videoTitle")
    )
    return user_video.join(meta, "videoId", "left")


def estimate_duration(user_video: DataFrame) -> DataFrame:
    """With no catalogue at all, a video's duration is the furthest position any viewer reached.

    The per-video maximum is partially aggregated and joined back, which a
    window over the video would not do for a popular video.
    """
    longest = user_video.groupBy("videoId").agg(F.max("maxPositionReached").alias("videoDuration"))
    return user_video.join(longest, "videoId", "left").withColumn("videoTitle", F.lit(None).cast("string"))


def score_engagement(enriched: DataFrame, processed_at, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Percentages, score, tier and quality flag, then the fact's column order with ``processedAt``."""
    scored = enriched.withColumns(
        {
            "watchPercentage": percentage_of("totalWatchTime", "videoDuration"),
            "completionPercentage": percentage_of("maxPositionReached", "videoDuration"),
            "uniqueWatchPercentage": percentage_of("totalUniqueSecondsWatched", "videoDuration"),
            "engagementScore": engagement_score(
                "totalWatchTime",
                "completionCount",
                "sessionCount",
                "totalForwardSkips",
                "totalBackwardSkips",
                rules,
            ),
        }
    )
    scored = scored.withColumns(
        {
            "engagementTier": engagement_tier("engagementScore", rules),
            "dataQualityFlag": quality_flag(
                "totalWatchTime", "videoDuration", "isCompletedAtLeastOnce", "watchPercentage", rules
            ),
            "processedAt": F.lit(processed_at).cast("timestamp"),
        }
    )
    return scored.select(*ENGAGEMENT_FACT_COLUMNS)


def engagement_fact(
    beacons: DataFrame,
    catalog: DataFrame | None,
    processed_at,
    rules: Rules = DEFAULT_RULES,
    coverage: str = "exact",
    estimate_missing_duration: bool = False,
) -> DataFrame:
    """Raw player beacons and the video catalogue to the engagement fact, one row per user and video.

    Steps: validate and deduplicate events, order and pair them per session,
    aggregate sessions and pairs (coverage folded into the same aggregates),
    join the current catalogue row, then score. With ``catalog`` None and
    ``estimate_missing_duration`` set, durations are estimated from the
    furthest position reached.
    """
    annotated = annotate_events(clustered_events(beacons), rules)
    uv = user_video_metrics(annotated, coverage)
    if catalog is None and estimate_missing_duration:
        enriched = estimate_duration(uv)
    else:
        enriched = join_metadata(uv, None if catalog is None else video_catalog_current(catalog))
    return score_engagement(enriched, processed_at, rules)
