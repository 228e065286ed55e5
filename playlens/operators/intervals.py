"""Interval coverage: the union of watched media intervals, measured without exploding seconds.

Intervals are cut at fixed media chunks (10 minutes by default). The union
of a group's intervals is the sum over chunks of the union inside each
chunk, so chunks are measured independently: identical pieces (rewatches,
repeated plays) collapse in a partial aggregate before any shuffle, and a
group that watched many parts of a long video is spread over many tasks.
Inside a chunk, each piece taken in start order adds
``max(0, end - max(start, furthest end seen before it))`` seconds; the sum is
the length of the union, with one sort per chunk and no row per second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.playback import PAIR_KEYS, SESSION_KEYS

# Width of the media chunks coverage is measured in; a segment is shorter than
# the longest accepted segment, so it spans a bounded number of chunks.
COVERAGE_CHUNK_SECONDS = 600


def chunk_pieces(intervals: DataFrame, keys, start: str, end: str, chunk: float = COVERAGE_CHUNK_SECONDS) -> DataFrame:
    """Cut each interval ``[start, end)`` at chunk boundaries; one row per (keys, chunk, piece) with its count."""
    keys = list(keys)
    s, e = F.col(start), F.col(end)
    first = F.floor(s / chunk)
    last = F.ceil(e / chunk) - 1
    exploded = intervals.filter(s.isNotNull() & e.isNotNull() & (e > s)).select(
        *keys, s.alias("_s"), e.alias("_e"), F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias("_chunk")
    )
    pieces = exploded.select(
        *keys,
        "_chunk",
        F.greatest(F.col("_s"), F.col("_chunk") * chunk).alias("_ps"),
        F.least(F.col("_e"), (F.col("_chunk") + 1) * chunk).alias("_pe"),
    ).filter(F.col("_pe") > F.col("_ps"))
    return pieces.groupBy(*keys, "_chunk", "_ps", "_pe").agg(F.count(F.lit(1)).alias("_n"))


def union_length(segments: DataFrame, keys, start: str = "segmentStart", end: str = "segmentEnd", out: str = "uniqueSeconds") -> DataFrame:
    """Length of the union of the half-open intervals of each group of ``keys``."""
    return measure_pieces(chunk_pieces(segments, keys, start, end), keys, out)


def measure_pieces(pieces: DataFrame, keys, out: str) -> DataFrame:
    """Union length per group from distinct chunk pieces (``_chunk``, ``_ps``, ``_pe``): one sort per chunk."""
    keys = list(keys)
    order = Window.partitionBy(*keys, "_chunk").orderBy("_ps", "_pe").rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("_pe").over(order)
    fresh = F.greatest(F.lit(0.0), F.col("_pe") - F.greatest(F.col("_ps"), F.coalesce(prev_end, F.col("_ps"))))
    return pieces.select(*keys, fresh.alias("_fresh")).groupBy(*keys).agg(exact_sum("_fresh").alias(out))


def unique_seconds_per_session(segments: DataFrame) -> DataFrame:
    """Distinct media seconds each session covered, rewatched stretches counted once."""
    return union_length(segments, SESSION_KEYS)


def unique_seconds_discrete(segments: DataFrame) -> DataFrame:
    """Distinct whole media seconds per user and video, across sessions.

    A segment covers the whole seconds ``n`` with
    ``floor(segmentStart) <= n <= floor(segmentEnd) - 1``; one inside a single
    second covers none, and a pair whose segments all do so has 0.
    """
    floored = segments.select(
        *PAIR_KEYS,
        F.floor("segmentStart").cast("double").alias("s"),
        F.floor("segmentEnd").cast("double").alias("e"),
    )
    covered = union_length(floored, PAIR_KEYS, "s", "e")
    return (
        floored.select(*PAIR_KEYS).distinct()
        .join(covered, PAIR_KEYS, "left")
        .select(*PAIR_KEYS, F.coalesce("uniqueSeconds", F.lit(0.0)).cast("long").alias("uniqueWholeSeconds"))
    )


def merge_intervals(segments: DataFrame, keys=PAIR_KEYS, chunk: float = COVERAGE_CHUNK_SECONDS) -> DataFrame:
    """Collapse each group's intervals into maximal disjoint ones; touching intervals merge.

    Intervals are first merged inside each media chunk (identical pieces
    collapse before the shuffle, and chunks are independent), then the far
    fewer merged pieces are stitched across chunk boundaries per group.
    ``segmentCount`` counts each segment once, in the chunk where it starts;
    repeats of the same interval from different events each count.
    """
    keys = list(keys)
    s, e = F.col("segmentStart"), F.col("segmentEnd")
    first = F.floor(s / chunk).cast("long")
    exploded = segments.filter(e > s).select(
        *keys, s.alias("_s"), e.alias("_e"), first.alias("_first"),
        F.explode(F.sequence(first, (F.ceil(e / chunk) - 1).cast("long"))).alias("_chunk"),
    )
    pieces = exploded.select(
        *keys,
        "_chunk",
        F.greatest(F.col("_s"), F.col("_chunk") * chunk).alias("_ps"),
        F.least(F.col("_e"), (F.col("_chunk") + 1) * chunk).alias("_pe"),
        (F.col("_chunk") == F.col("_first")).cast("long").alias("_starts"),
    ).groupBy(*keys, "_chunk", "_ps", "_pe").agg(F.sum("_starts").alias("_starts"))
    local = _merge_runs(pieces, keys + ["_chunk"], "_ps", "_pe", "_starts")
    stitched = _merge_runs(local, keys, "mergedStart", "mergedEnd", "segmentCount")
    return stitched.select(*keys, "mergedStart", "mergedEnd", F.col("segmentCount").cast("long").alias("segmentCount"))


def _merge_runs(df: DataFrame, keys, start: str, end: str, count: str) -> DataFrame:
    """Merge overlapping or touching intervals per ``keys`` with a running maximum, adding ``count``."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(prev_end.isNull() | (F.col(start) > prev_end), 1).otherwise(0)
    grouped = df.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*[k for k in keys if k != "_chunk"], *(["_chunk"] if "_chunk" in keys else []), "_run").agg(
        F.min(start).alias("mergedStart"), F.max(end).alias("mergedEnd"), F.sum(count).alias("segmentCount")
    ).drop("_run", "_chunk")


def exact_sum(c) -> Column:
    """Sum of second counts independent of row order.

    Values are added as ``DECIMAL(38, 6)`` (microsecond precision) and cast
    back, so repeated runs and differently partitioned inputs give the same
    double.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("decimal(38,6)")).cast("double")


def exact_avg(c) -> Column:
    """Mean of non-null values added like :func:`exact_sum`, divided as doubles; null without values."""
    col = F.col(c) if isinstance(c, str) else c
    return exact_sum(col) / F.count(col)
