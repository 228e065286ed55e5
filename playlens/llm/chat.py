"""Chat logs to training text: one conversation for each chain of growing snapshots.

Chat services often log a conversation anew after every turn. Each turn gets a
hash of everything up to it (turns hashed with their position and combined by
exclusive or, so a running window yields all prefixes). A conversation whose
whole hash is another one's prefix hash is an earlier snapshot and goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no longer one continues: conv_id, n_turns, and n_logged, the equal ones it stands for.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns go by ``turn``, then role and text, nulls first; repeated rows
    count once. Of equal conversations the smallest conv_id stays. Rows without
    conv_id belong to one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "hash")
    hashed = turns.select("conv_id", "turn", "role", F.struct(F.xxhash64("text", F.lit(1)), F.xxhash64(F.lit(2), "text"), F.isnull("text")).alias("hash"))
    placed = hashed.distinct().withColumn("n", F.row_number().over(order))
    signs = [F.xxhash64(F.lit(seed), F.isnull("role"), "role", "hash", "n") for seed in (1, 2)]
    prefixes = placed.select(
        "conv_id",
        "n",
        *[F.bit_xor(s).over(order).alias(name) for s, name in zip(signs, ("h1", "h2"))],
        F.lead("n").over(order).isNull().alias("last"),
    )
    whole = prefixes.where("last").groupBy("n", "h1", "h2").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    continued = prefixes.where("not last").select("n", "h1", "h2").distinct()
    return whole.join(continued, ["n", "h1", "h2"], "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_logged")


def render_conversations(turns: DataFrame, template: str = TURN_FORMAT) -> DataFrame:
    """Maximal conversations as text, by a ``template`` that takes role and text; nulls in either render as empty."""
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept_id")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashes = F.struct(F.xxhash64("text", F.lit(1)), F.xxhash64(F.lit(2), "text"), F.isnull("text"))
    spoken = turns.select("conv_id", "turn", "role", "text").distinct()
    return (
        spoken.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
        .groupBy("conv_id", "n_turns", "n_logged")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", hashes.alias("hash"), F.format_string(template, role, text).alias("said")))).alias("all"))
        .select("conv_id", "n_turns", "n_logged", F.array_join(F.col("all.said"), "").alias("rendered"))
    )


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations without their earlier snapshots, rendered for training."""
    return render_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
