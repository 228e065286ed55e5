"""Data-quality checks and monitoring over the engagement fact and session metrics.

Labelled counts are computed with one ``count_if`` pass and unpivoted, so a
check of ten rules scans the fact once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.expressions import round2
from playlens.functions.timeutil import utc_date
from playlens.operators.intervals import exact_sum
from playlens.operators.playback import SESSION_KEYS
from playlens.rules import DEFAULT_RULES, FLAG_GAMED, FLAG_OK, Rules


def _labelled_counts(df: DataFrame, checks: list[tuple[str, Column]], label: str, value: str) -> DataFrame:
    """One row per named predicate with the number of rows satisfying it (nulls count as false)."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{i}") for i, (_, cond) in enumerate(checks)])
    pairs = []
    for i, (name, _) in enumerate(checks):
        pairs += [F.lit(name), F.col(f"_c{i}")]
    return counts.select(F.stack(F.lit(len(checks)), *pairs).alias(label, value))


def quality_flag_distribution(fact: DataFrame) -> DataFrame:
    """Rows per quality flag and their share of all rows; most frequent first."""
    per_flag = fact.groupBy("dataQualityFlag").agg(F.count(F.lit(1)).alias("rowCount"))
    total = F.sum("rowCount").over(Window.partitionBy())
    return per_flag.select("dataQualityFlag", "rowCount", (F.col("rowCount") * 100 / total).alias("percentage")).orderBy(
        F.desc("rowCount"), "dataQualityFlag"
    )


def excess_watch_time(fact: DataFrame, ratio: float = 1.1) -> DataFrame:
    """Rows watching more than ``ratio`` times the video's length, largest excess first."""
    return (
        fact.filter(F.col("totalWatchTime") > ratio * F.col("videoDuration"))
        .select(
            "userId",
            "videoId",
            "totalWatchTime",
            "videoDuration",
            (F.col("totalWatchTime") - F.col("videoDuration")).alias("excess"),
        )
        .orderBy(F.desc("excess"), "userId", "videoId")
    )


def suspect_completions(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed rows that watched less than the sufficient share, whatever their flag."""
    return fact.filter(
        (F.col("completionCount") > 0) & (F.col("watchPercentage") < rules.sufficient_watch_percentage)
    ).select("userId", "videoId", "completionCount", "watchPercentage")


def data_freshness(fact: DataFrame, as_of, stale_hours: int = 24) -> DataFrame:
    """Latest ``processedAt``, its age in whole hours at ``as_of``, and whether it is stale."""
    last = fact.agg(F.max("processedAt").alias("lastProcessed"))
    # casting the quotient to long truncates toward zero
    hours = ((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("lastProcessed")) / 3_600_000_000).cast("long")
    return last.select(
        "lastProcessed",
        hours.alias("hoursAgo"),
        F.coalesce(hours > stale_hours, F.lit(False)).alias("isStale"),
    )


def issue_counts(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Two labelled counts for the dashboard: excessive and negative watch time."""
    return _labelled_counts(
        fact,
        [
            ("Excessive watch time", F.col("totalWatchTime") > rules.excessive_watch_ratio * F.col("videoDuration")),
            ("Negative watch time", F.col("totalWatchTime") < 0),
        ],
        "issue",
        "count",
    )


def invariant_checks() -> list[tuple[str, Column]]:
    """Named invariants the engagement fact must keep; each predicate marks a violating row."""
    completed_low = F.col("isCompletedAtLeastOnce") & (F.col("watchPercentage") < 50)
    return [
        ("negative_watch_time", F.col("totalWatchTime") < 0),
        ("watch_pct_over_500", F.col("watchPercentage") > 500),
        ("watch_pct_over_200", F.col("watchPercentage") > 200),
        ("position_over_110pct", F.col("maxPositionReached") > 1.1 * F.col("videoDuration")),
        ("position_over_duration", F.col("maxPositionReached") > F.col("videoDuration")),
        ("session_count_below_1", F.col("sessionCount") < 1),
        ("completed_under_50_unflagged", completed_low & (F.col("dataQualityFlag") != FLAG_GAMED)),
        ("completed_under_50_flag_ok", completed_low & (F.col("dataQualityFlag") == FLAG_OK)),
        ("null_key", F.col("userId").isNull() | F.col("videoId").isNull()),
        ("last_before_first", F.col("lastWatchDate") < F.col("firstWatchDate")),
    ]


def validate_invariants(fact: DataFrame) -> DataFrame:
    """Violations per invariant, one labelled row per rule, in one scan."""
    return _labelled_counts(fact, invariant_checks(), "rule", "violations")


def quality_gate(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row deciding whether the fact may be published: ok share above target, no hard invariant broken."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("rowCount"),
        F.count_if(F.col("dataQualityFlag") == FLAG_OK).alias("_ok"),
        F.count_if(F.col("totalWatchTime") < 0).alias("negativeWatchRows"),
        F.count_if(F.col("userId").isNull() | F.col("videoId").isNull()).alias("nullKeyRows"),
        F.count_if(F.col("lastWatchDate") < F.col("firstWatchDate")).alias("reversedTimeRows"),
    )
    ok_share = round2(F.try_divide(F.col("_ok"), F.col("rowCount")) * 100)
    return agg.select(
        "rowCount",
        ok_share.alias("okShare"),
        "negativeWatchRows",
        "nullKeyRows",
        "reversedTimeRows",
    ).withColumn(
        "passed",
        F.coalesce(
            (F.col("okShare") > rules.ok_share_target)
            & (F.col("negativeWatchRows") == 0)
            & (F.col("nullKeyRows") == 0)
            & (F.col("reversedTimeRows") == 0),
            F.lit(False),
        ),
    )


def reconcile_totals(fact: DataFrame, sessions: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Check one fact row per key and that session watch times add up to each pair's total.

    Session watch time is summed per pair (partially aggregated), then a full
    outer join on the pair finds pairs missing on either side or disagreeing.
    """
    per_pair = sessions.groupBy("userId", "videoId").agg(exact_sum("watchTime").alias("_sessionWatch"))
    fact_pairs = fact.groupBy("userId", "videoId").agg(
        F.count(F.lit(1)).alias("_rows"), exact_sum("totalWatchTime").alias("_factWatch")
    )
    joined = fact_pairs.join(per_pair, ["userId", "videoId"], "full_outer")
    diff = F.abs(F.col("_factWatch") - F.col("_sessionWatch"))
    scale = F.greatest(F.abs(F.col("_factWatch")), F.abs(F.col("_sessionWatch")))
    mismatch = (
        F.col("_factWatch").isNull()
        | F.col("_sessionWatch").isNull()
        | (diff > tolerance * scale)
    )
    agg = joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("factRows"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count_if(F.col("_rows").isNotNull())).cast("long").alias("duplicateKeys"),
        F.count_if(mismatch).alias("mismatchedPairs"),
        F.coalesce(F.sum("_sessionWatch"), F.lit(0.0)).alias("sessionWatchTotal"),
        F.coalesce(F.sum("_factWatch"), F.lit(0.0)).alias("factWatchTotal"),
    )
    return agg.withColumn("passed", (F.col("duplicateKeys") == 0) & (F.col("mismatchedPairs") == 0))


def session_sanity(sessions: DataFrame, long_seconds: int = 14400) -> DataFrame:
    """Sessions, those lasting ``long_seconds`` or more, and whether mean events per session is 3 to 5."""
    agg = sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("sessionDurationSeconds") >= long_seconds).alias("longSessions"),
        F.avg("eventCount").alias("avgEventsPerSession"),
    )
    return agg.withColumn(
        "eventsPerSessionInRange", F.coalesce(F.col("avgEventsPerSession").between(3, 5), F.lit(False))
    )


def monitoring_alerts(
    sessions: DataFrame,
    as_of,
    stale_hours: float = 3.0,
    drop_ratio: float = 0.8,
    zero_watch_limit: float = 15.0,
) -> DataFrame:
    """Daily session figures with the documented alerts.

    Per UTC day of session start: completion rate against the previous
    calendar day (alert below ``drop_ratio`` of it), zero-watch rate (alert
    above ``zero_watch_limit`` percent), negative watch time, and staleness
    of the newest session end at ``as_of``. The day series is one row per day,
    so its window is small whatever the volume.
    """
    daily = sessions.groupBy(utc_date("sessionStart").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("completed") == 1).alias("_completed"),
        F.count_if(F.col("watchTime") == 0).alias("_zero"),
        F.count_if(F.col("watchTime") < 0).alias("negativeWatchSessions"),
        F.max("sessionEnd").alias("_lastEnd"),
    )
    by_day = Window.orderBy("day")
    prev_day = F.lag("day").over(by_day)
    prev_rate = F.lag("completionRate").over(by_day)
    daily = daily.withColumn("completionRate", F.col("_completed") * 100.0 / F.col("sessions"))
    daily = daily.withColumn(
        "prevCompletionRate", F.when(F.date_add(prev_day, 1) == F.col("day"), prev_rate)
    )
    last_end = F.max("_lastEnd").over(Window.partitionBy())
    stale = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(last_end)) > stale_hours * 3_600_000_000
    return daily.select(
        "day",
        "sessions",
        "completionRate",
        "prevCompletionRate",
        F.coalesce(F.col("completionRate") < drop_ratio * F.col("prevCompletionRate"), F.lit(False)).alias("completionDropAlert"),
        (F.col("_zero") * 100.0 / F.col("sessions")).alias("zeroWatchRate"),
        (F.col("_zero") * 100.0 / F.col("sessions") > zero_watch_limit).alias("zeroWatchAlert"),
        "negativeWatchSessions",
        (F.col("negativeWatchSessions") > 0).alias("negativeWatchAlert"),
        F.coalesce(stale, F.lit(False)).alias("staleAlert"),
    )


def rapid_fire_sessions(annotated: DataFrame, min_gap_seconds: float = 1.0) -> DataFrame:
    """Sessions whose consecutive events come less than ``min_gap_seconds`` apart: bots or broken players."""
    gap_micros = F.unix_micros("timestamp") - F.unix_micros("prevTimestamp")
    rapid = F.col("prevTimestamp").isNotNull() & (gap_micros < int(min_gap_seconds * 1_000_000))
    per_session = annotated.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("eventCount"),
        F.count_if(rapid).alias("rapidGaps"),
    )
    return per_session.filter(F.col("rapidGaps") >= 1).withColumn(
        "rapidShare", F.col("rapidGaps") / (F.col("eventCount") - 1)
    )


__all__ = [
    "quality_flag_distribution",
    "excess_watch_time",
    "suspect_completions",
    "data_freshness",
    "issue_counts",
    "validate_invariants",
    "quality_gate",
    "reconcile_totals",
    "session_sanity",
    "monitoring_alerts",
    "rapid_fire_sessions",
]


def playback_rejection_reason() -> Column:
    """Why a raw player beacon is not a valid playback event, or null when it is valid."""
    from playlens.operators.playback import is_finite_position
    from playlens.rules import PLAYBACK_EVENTS

    return (
        F.when(F.col("timestamp").isNull(), "missing_timestamp")
        .when(F.col("userId").isNull(), "missing_userId")
        .when(F.col("sessionId").isNull(), "missing_sessionId")
        .when(F.col("videoId").isNull(), "missing_videoId")
        .when(F.col("currentTime").isNull(), "missing_currentTime")
        .when(~is_finite_position(F.col("currentTime")), "invalid_currentTime")
        .when(~F.coalesce(F.col("eventName").isin(*PLAYBACK_EVENTS), F.lit(False)), "unknown_eventName")
    )


def playback_rejections(beacons: DataFrame) -> DataFrame:
    """Accounting of raw beacons: accepted events, exact repeats, and rejected rows per reason.

    ``rows`` over all outcomes adds up to the raw row count. Repeats are
    counted with a partially aggregated group-by over the six event columns,
    so many copies of one event shrink before they move.
    """
    from playlens.operators.playback import EVENT_COLUMNS

    tagged = beacons.select(*EVENT_COLUMNS, playback_rejection_reason().alias("_reason"))
    rejected = tagged.filter(F.col("_reason").isNotNull()).groupBy(F.col("_reason").alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
    copies = tagged.filter(F.col("_reason").isNull()).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    accepted = copies.agg(F.count(F.lit(1)).alias("accepted"), F.sum(F.col("_n") - 1).alias("exact_repeat")).select(
        F.stack(F.lit(2), F.lit("accepted"), F.col("accepted"), F.lit("exact_repeat"), F.coalesce(F.col("exact_repeat"), F.lit(0))).alias("outcome", "rows")
    )
    total = F.sum("rows").over(Window.partitionBy())
    both = accepted.unionByName(rejected.select("outcome", F.col("rows").cast("long")))
    return both.select("outcome", F.col("rows").cast("long").alias("rows"), F.try_divide(F.col("rows") * 100.0, total).alias("share"))
