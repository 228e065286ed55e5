"""Mixing sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.columns import word_count
from playlens.llm.store import saved

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
DRAWS = 16


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """Target size for each source, from ``sizes`` (source, source_size).

    Sources take the weights in turn, in order of their name's code points,
    null last. They share ``total_share`` of all sizes by weight; a target
    stops at ``most_repeats`` times its source's size, and what that leaves over
    is shared again. All that are not full thus get the same amount for each
    unit of weight. Once sources are ordered by how soon they fill up, that
    amount is the largest of what each would leave to itself and those after
    it. The windows have no key: they see one row for each source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most_repeats))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(total_share)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("each", (total - filled) / after)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("each").over(everything)))
        .select("source", "source_size", "target")
    )


def _draw(key: Column, k: int) -> Column:
    """A number from 0 to 1 that depends only on the document and on ``k``."""
    return F.pmod(F.xxhash64(key, F.lit(k)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def planned_copies(docs: DataFrame, **targets) -> DataFrame:
    """How often the mix takes each document: ``doc`` (the whole row), size, source_size, target and copies.

    ``docs`` has ``doc_id``, ``text`` and ``source``; keyword arguments go to
    ``source_targets``. A document of a source with repetition rate ``r`` is taken
    ``floor(r)`` times, and once more with a probability of ``r - floor(r)``,
    decided by a hash of its id and text. The hash has one of 16 seeds, the one
    that brings the source's total nearest to its target, so small sources don't
    stray. Reruns agree; repeated rows fare alike. A null text counts as empty,
    null sources form a source of their own, and a source without words is not
    taken.
    """
    sized = docs.select(
        F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("key")
    )
    targets_ = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **targets)
    rates = targets_.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))).withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))
    whole, part = F.floor("rate"), F.col("rate") - F.floor("rate")

    taken = [F.sum(F.when(_draw(F.col("key"), k) < part, F.col("size")).otherwise(0)) for k in range(DRAWS)]
    wanted = F.first("target") - F.first(whole * F.col("source_size"))
    seeds = (
        sized.select("source", "size", "key")
        .join(rates, same)
        .groupBy("of")
        .agg(F.least(*[F.struct(F.abs(t - wanted).alias("off"), F.lit(k).alias("seed")) for k, t in enumerate(taken)])["seed"].alias("seed"))
    )
    # Stored, the table has a known size: Spark sends it to the texts if it is small, and moves them only if not.
    chosen = saved(rates.join(seeds.withColumnRenamed("of", "seeded"), F.col("of").eqNullSafe(F.col("seeded"))), "source-rates")
    extra = F.pmod(F.xxhash64("key", "seed"), F.lit(1 << 52)) / F.lit(float(1 << 52)) < part
    return sized.join(chosen, same).select(
        "doc", "size", "source_size", "target", (whole + extra.cast("int")).cast("int").alias("copies")
    )


def mix_sources(docs: DataFrame, **targets) -> DataFrame:
    """The mix itself: each row of ``docs``, all its columns unchanged, as often as ``planned_copies`` says."""
    copies = planned_copies(docs, **targets).select("doc", F.explode(F.sequence(F.lit(0), F.col("copies"))).alias("copy"))
    return copies.where("copy > 0").select("doc.*")


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix at weights 3, 1, 2 and 150% of the corpus takes from each document."""
    plan = planned_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return plan.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
