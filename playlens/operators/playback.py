"""Playback events: validation, ordering, segment pairing and skip detection.

The pipeline keys everything on ``(userId, videoId)``: deduplication, the
per-session window, the per-pair coverage window and both aggregates group by
a superset of those two columns, so a single hash exchange on the pair feeds
the whole chain and every later step runs inside the partitions it produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.expressions import rank_of
from playlens.rules import (
    DEFAULT_RULES,
    ENDED,
    EVENT_TIE_ORDER,
    HEARTBEAT,
    HEARTBEAT_TIE_ORDER,
    PAUSE,
    PLAYBACK_EVENTS,
    START_EVENTS,
    STOP_EVENTS,
    Rules,
)

EVENT_COLUMNS = ["timestamp", "userId", "sessionId", "videoId", "eventName", "currentTime"]
PAIR_KEYS = ["userId", "videoId"]
SESSION_KEYS = ["userId", "videoId", "sessionId"]


def is_finite_position(c: Column) -> Column:
    """A media position that is a finite number >= 0 (null, NaN and infinity fail)."""
    return c.isNotNull() & ~F.isnan(c) & (c >= 0) & (c < float("inf"))


def valid_event_condition(names=PLAYBACK_EVENTS) -> Column:
    """Well-formed event: keys and time present, finite position >= 0, a known event name (exact match)."""
    return (
        F.col("timestamp").isNotNull()
        & F.col("userId").isNotNull()
        & F.col("sessionId").isNotNull()
        & F.col("videoId").isNotNull()
        & is_finite_position(F.col("currentTime"))
        & F.col("eventName").isin(*names)
    )


# Width of the wall-clock buckets a session's events are split into for ordering.
SESSION_BUCKET_SECONDS = 3600
BUCKET = "_bucket"


def with_time_bucket(df: DataFrame, seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Add the index of the fixed wall-clock bucket holding each event's timestamp."""
    return df.withColumn(BUCKET, F.floor(F.unix_micros("timestamp") / (int(seconds) * 1_000_000)))


def clustered_events(beacons: DataFrame, names=PLAYBACK_EVENTS, seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Valid, deduplicated events with their time bucket, hash-partitioned by (user, video, session, bucket).

    The events of a session and wall-clock bucket move as one set, which names
    the session once. Sets are partially aggregated, so even a single event
    delivered millions of times shrinks to one per task before it moves.
    Including the bucket in the key splits a long or very busy session over many
    tasks, so no session is processed by a single task, and a popular video is
    spread over its viewers. The ordering window runs inside these partitions.
    """
    events = with_time_bucket(beacons.select(*EVENT_COLUMNS).filter(valid_event_condition(names)), seconds)
    # adding 0.0 makes -0.0 and 0.0 the same position
    event = F.struct("timestamp", "eventName", (F.col("currentTime") + F.lit(0.0)).alias("currentTime"))
    sets = events.groupBy(*SESSION_KEYS, BUCKET).agg(F.collect_set(event).alias("_events"))
    return sets.select(*SESSION_KEYS, BUCKET, F.inline("_events")).select(*EVENT_COLUMNS, BUCKET)


def valid_playback_events(beacons: DataFrame, names=PLAYBACK_EVENTS) -> DataFrame:
    """Keep well-formed playback events and collapse exact repeats of the six event columns.

    Extra columns such as ``receivedAt`` are dropped first, so a repeat that
    arrives later is still a repeat.
    """
    return clustered_events(beacons, names).select(*EVENT_COLUMNS)


def event_order(tie_order=EVENT_TIE_ORDER) -> list[Column]:
    """Event order within a session: time, then closing before opening events, then position."""
    return [F.col("timestamp"), rank_of(tie_order, "eventName"), F.col("currentTime")]


def session_order(tie_order=EVENT_TIE_ORDER) -> Window:
    """The ordering window over a whole session (for small or already reduced inputs)."""
    return Window.partitionBy(*SESSION_KEYS).orderBy(*event_order(tie_order))


def _with_predecessor(events: DataFrame, tie_order, carried: dict[str, Column]) -> DataFrame:
    """Add ``_prev_<name>`` = value of each ``carried`` expression at the previous event of the session.

    The previous event is found within the event's time bucket by ``lag``; the
    first event of a bucket takes the last event of the nearest earlier
    non-empty bucket of its session, from a table with one row per
    (session, bucket). The result is exact and no task handles more than one
    bucket of a session.
    """
    if BUCKET not in events.columns:
        events = with_time_bucket(events)
    keys = SESSION_KEYS + [BUCKET]
    order = event_order(tie_order)
    in_bucket = Window.partitionBy(*keys).orderBy(*order)
    names = list(carried)
    staged = events.select(
        "*",
        *[expr.alias(f"_cur_{n}") for n, expr in carried.items()],
    ).select(
        "*",
        F.row_number().over(in_bucket).alias("_pos"),
        *[F.lag(f"_cur_{n}").over(in_bucket).alias(f"_lag_{n}") for n in names],
    )
    last = staged.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(f"_cur_{n}").alias(n) for n in names]), F.struct(*order)).alias("_last")
    )
    carry = last.select(*keys, F.lag("_last").over(Window.partitionBy(*SESSION_KEYS).orderBy(BUCKET)).alias("_carry")).where("_carry IS NOT NULL")
    joined = staged.join(carry, keys, "left")
    first_in_bucket = F.col("_pos") == 1
    return joined.select(
        *events.columns,
        *[F.when(first_in_bucket, F.col(f"_carry.{n}")).otherwise(F.col(f"_lag_{n}")).alias(f"_prev_{n}") for n in names],
    )


def annotate_events(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each event's predecessor in its session, the deltas, segment validity and skip type.

    ``timestampDelta`` counts whole seconds between the two timestamps, each
    truncated to the second. A pair (start, stop) is a valid segment when the
    position advanced by more than 0 and less than ``rules.max_segment_seconds``
    and by no more than the wall-clock time (times the playback rate) plus the
    clock tolerance; a rejected pair counts 0 and is never clamped.
    """
    with_prev = _with_predecessor(
        events,
        EVENT_TIE_ORDER,
        {"eventName": F.col("eventName"), "currentTime": F.col("currentTime"), "timestamp": F.col("timestamp")},
    )
    annotated = with_prev.select(
        *EVENT_COLUMNS,
        *([BUCKET] if BUCKET in with_prev.columns else []),
        F.col("_prev_eventName").alias("prevEvent"),
        F.col("_prev_currentTime").alias("prevTime"),
        F.col("_prev_timestamp").alias("prevTimestamp"),
    )
    return classify_events(annotated, rules)


def classify_events(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deltas, segment validity and skip type of events that know their predecessor (``prevEvent``, ``prevTime``, ``prevTimestamp``)."""
    return _classify_pairs(events, F.col("prevEvent").isin(*START_EVENTS), F.col("eventName").isin(*STOP_EVENTS), rules)


def _classify_pairs(df: DataFrame, opens: Column, closes: Column, rules: Rules) -> DataFrame:
    time_delta = F.col("currentTime") - F.col("prevTime")
    ts_delta = F.unix_seconds("timestamp") - F.unix_seconds("prevTimestamp")
    df = df.withColumns({"timeDelta": time_delta, "timestampDelta": ts_delta})
    td, tsd = F.col("timeDelta"), F.col("timestampDelta")
    valid = F.coalesce(
        opens
        & closes
        & (td > 0)
        & (td < rules.max_segment_seconds)
        & (td <= rules.max_playback_rate * tsd + rules.clock_tolerance_seconds),
        F.lit(False),
    )
    df = df.withColumn("isValidSegment", valid)
    jump = (
        F.when(td < -rules.backward_skip_seconds, F.lit("backward"))
        .when((td > rules.forward_skip_seconds) & ~F.col("isValidSegment"), F.lit("forward"))
        .otherwise(F.lit("none"))
    )
    return df.withColumns(
        {
            "watchedSeconds": F.when(F.col("isValidSegment"), td).otherwise(F.lit(0.0)),
            "isJump": jump != "none",
            "jumpType": jump,
        }
    )


ANNOTATED_COLUMNS = EVENT_COLUMNS + [
    "prevEvent",
    "prevTime",
    "prevTimestamp",
    "timeDelta",
    "timestampDelta",
    "isValidSegment",
    "watchedSeconds",
    "isJump",
    "jumpType",
]


def watch_segments(annotated: DataFrame) -> DataFrame:
    """Accepted start-to-stop pairs as half-open media intervals ``[segmentStart, segmentEnd)``."""
    return annotated.filter("isValidSegment").select(
        "userId",
        "videoId",
        "sessionId",
        F.col("prevEvent").alias("openingEvent"),
        F.col("eventName").alias("closingEvent"),
        F.col("prevTime").alias("segmentStart"),
        F.col("currentTime").alias("segmentEnd"),
        "watchedSeconds",
        F.col("prevTimestamp").alias("startTimestamp"),
        F.col("timestamp").alias("endTimestamp"),
    )


def unclosed_segments(annotated: DataFrame) -> DataFrame:
    """Starts (play or resume) that are the last event of their session: watch time lost to a close or crash.

    A session's last event is found with a partially aggregated ``max_by``
    over the event order, so no session is gathered in one place.
    """
    last = annotated.groupBy(*SESSION_KEYS).agg(
        F.max_by(F.struct("timestamp", "eventName", "currentTime"), F.struct(*event_order())).alias("_last")
    )
    return last.filter(F.col("_last.eventName").isin(*START_EVENTS)).select(
        "userId", "videoId", "sessionId", "_last.timestamp", "_last.eventName", "_last.currentTime"
    )


def session_trace(annotated: DataFrame) -> DataFrame:
    """Ordered events of each session holding a pause behind the previous position.

    Qualifying sessions are found first with a partial aggregate; only their
    events are then gathered, sorted by the event order, into the trace,
    which is as long as the session by definition.
    """
    backwards = (F.col("eventName") == PAUSE) & (F.col("currentTime") < F.col("prevTime"))
    qualifying = annotated.groupBy(*SESSION_KEYS).agg(F.bool_or(backwards).alias("_q")).filter("_q").drop("_q")
    events = annotated.join(qualifying, SESSION_KEYS, "left_semi").select(
        *SESSION_KEYS,
        F.struct(F.struct(*event_order()).alias("k"), F.struct("timestamp", "eventName", "currentTime").alias("e")).alias("_ev"),
    )
    return events.groupBy(*SESSION_KEYS).agg(F.sort_array(F.collect_list("_ev")).alias("_t")).select(
        *SESSION_KEYS, F.transform("_t", lambda x: x["e"]).alias("trace")
    )


def annotate_with_heartbeats(beacons: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Annotate events where 30-second heartbeats may close one segment and open the next.

    A heartbeat is 'playing' when the latest earlier non-heartbeat event of
    its session is a play or resume; only playing heartbeats open or close
    segments. The usual segment limits still apply. The latest control
    event is carried across time buckets like the predecessor.
    """
    events = clustered_events(beacons, names=PLAYBACK_EVENTS + (HEARTBEAT,))
    keys = SESSION_KEYS + [BUCKET]
    order = event_order(HEARTBEAT_TIE_ORDER)
    control = F.when(F.col("eventName") != HEARTBEAT, F.col("eventName"))
    running = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    staged = events.withColumn("_ctl_in_bucket", F.last(control, ignorenulls=True).over(running))
    last_ctl = staged.groupBy(*keys).agg(
        F.max_by(control, F.when(control.isNotNull(), F.struct(*order))).alias("_bucket_ctl")
    )
    carried_ctl = last_ctl.select(
        *keys,
        F.last("_bucket_ctl", ignorenulls=True)
        .over(Window.partitionBy(*SESSION_KEYS).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_ctl_before"),
    )
    with_ctl = staged.join(carried_ctl, keys, "left").withColumn(
        "_playing",
        (F.col("eventName") == HEARTBEAT)
        & F.coalesce(F.coalesce(F.col("_ctl_in_bucket"), F.col("_ctl_before")).isin(*START_EVENTS), F.lit(False)),
    ).select(*EVENT_COLUMNS, BUCKET, "_playing")
    with_prev = _with_predecessor(
        with_ctl,
        HEARTBEAT_TIE_ORDER,
        {"eventName": F.col("eventName"), "currentTime": F.col("currentTime"), "timestamp": F.col("timestamp"), "playing": F.col("_playing")},
    )
    annotated = with_prev.select(
        *EVENT_COLUMNS,
        "_playing",
        F.col("_prev_eventName").alias("prevEvent"),
        F.col("_prev_currentTime").alias("prevTime"),
        F.col("_prev_timestamp").alias("prevTimestamp"),
        F.col("_prev_playing").alias("_prevPlaying"),
    )
    opens = F.col("prevEvent").isin(*START_EVENTS) | F.coalesce(F.col("_prevPlaying"), F.lit(False))
    closes = F.col("eventName").isin(*STOP_EVENTS) | F.col("_playing")
    return _classify_pairs(annotated, opens, closes, rules).drop("_playing", "_prevPlaying")


def completed_flag() -> Column:
    """1 when the event is ``video_ended`` at any position, else 0."""
    return F.when(F.col("eventName") == ENDED, 1).otherwise(0)
