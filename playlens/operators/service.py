"""How the service runs: how many people watch at once, and how late events reach the collector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.timeutil import utc_date
from playlens.operators.playback import EVENT_COLUMNS, valid_event_condition

SLOT_MICROS = 3600 * 1_000_000
LATENCY_RANGE_MICROS = 60 * 1_000_000


def peak_concurrent_viewers(segments: DataFrame) -> DataFrame:
    """Each UTC day's largest audience per video, and for all videos together (videoId null), with its earliest start.

    A viewer watches during ``[startTimestamp, endTimestamp)`` of their segments and
    counts once however many sessions or devices they use.

    Segments are cut at full hours, and each hour is counted by itself. There,
    arrivals and departures at the same instant are added up before they are
    ordered, so the busiest hour holds no more rows than it has instants.
    """
    start, end = F.unix_micros("startTimestamp"), F.unix_micros("endTimestamp")
    slots = F.sequence(F.floor(start / SLOT_MICROS), F.floor((end - 1) / SLOT_MICROS))
    pieces = (
        segments.where(end > start)
        .select("userId", F.explode(F.array("videoId", F.lit(None))).alias("videoId"), start.alias("s"), end.alias("e"), slots.alias("slots"))
        .select("userId", "videoId", "s", "e", F.explode("slots").alias("slot"))
        .select("userId", "videoId", "slot", F.greatest("s", F.col("slot") * SLOT_MICROS).alias("s"), F.least("e", (F.col("slot") + 1) * SLOT_MICROS).alias("e"))
        .distinct()
    )
    earlier = Window.partitionBy("userId", "videoId", "slot").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    fresh = pieces.withColumn("s", F.greatest("s", F.max("e").over(earlier))).where("s < e")
    steps = [F.struct(F.col(at).alias("at"), F.lit(by).alias("change")) for at, by in (("s", 1), ("e", -1))]
    changes = (
        fresh.select("videoId", "slot", F.inline(F.array(*steps)))
        .groupBy("videoId", "slot", "at")
        .agg(F.sum("change").alias("change"))
    )
    audience = F.sum("change").over(Window.partitionBy("videoId", "slot").orderBy("at"))
    largest = F.max(F.struct(F.col("audience"), (-F.col("at")).alias("before")))
    return (
        changes.withColumn("audience", audience)
        .groupBy(utc_date(F.timestamp_micros(F.col("slot") * SLOT_MICROS)).alias("day"), "videoId")
        .agg(largest.alias("top"))
        .select("day", "videoId", F.col("top.audience").alias("peakViewers"), F.timestamp_micros(-F.col("top.before")).alias("peakStart"))
    )


def first_arrivals(beacons: DataFrame) -> DataFrame:
    """Valid playback events, each with the earliest ``receivedAt`` of its repeats."""
    return beacons.where(valid_event_condition()).groupBy(*EVENT_COLUMNS).agg(F.min("receivedAt").alias("receivedAt"))


def feed_latency(events: DataFrame) -> DataFrame:
    """Seconds from an event to its arrival, per feed and UTC day: exact percentiles, and how many came from fast clocks.

    ``events`` has ``feed``, ``timestamp`` and ``received``. A percentile is a latency
    that occurs, never an interpolated one. Events without a time are left out;
    those without an arrival count as events only.

    Equal latencies are counted first. Counts per minute of latency then tell how many
    events lie below each minute, so that minutes are ordered apart from each other
    and no task holds a whole day.
    """
    keys = ["feed", "day"]
    latency = F.unix_micros("received") - F.unix_micros("timestamp")
    counts = (
        events.where(F.col("timestamp").isNotNull())
        .groupBy("feed", utc_date("timestamp").alias("day"), latency.alias("latency"))
        .agg(F.count("*").alias("n"))
        .withColumn("range", F.floor(F.col("latency") / LATENCY_RANGE_MICROS))
    )
    whole, known = Window.partitionBy(*keys), F.when(F.col("range").isNotNull(), F.col("n")).otherwise(0)
    ranges = counts.groupBy(*keys, "range").agg(F.sum("n").alias("n")).select(
        *keys,
        "range",
        F.sum(known).over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upTo"),
        F.sum(known).over(whole).alias("known"),
        F.col("n").alias("inRange"),
    )
    within = Window.partitionBy(*keys, "range").orderBy("latency")
    placed = (
        counts.alias("c")
        .join(ranges.alias("r"), F.expr("c.feed = r.feed AND c.day = r.day AND c.range <=> r.range"))
        .select("c.*", "upTo", "known", "inRange")
        .withColumn("place", F.col("upTo") - F.col("inRange") + F.sum("n").over(within))
    )

    def percentile(p: int):
        return (F.min(F.when(100 * F.col("place") >= p * F.col("known"), F.col("latency"))) / 1e6).alias(f"p{p}")

    return placed.groupBy(*keys).agg(
        F.sum("n").alias("events"),
        F.sum(F.when(F.col("latency") < 0, F.col("n")).otherwise(0)).alias("clockAhead"),
        *[percentile(p) for p in (50, 95, 99)],
        (F.max("latency") / 1e6).alias("maxLatency"),
    )
