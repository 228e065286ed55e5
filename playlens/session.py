"""Spark session helpers: a tuned builder and the shared checkpoint folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Settings every playlens job relies on. Time is UTC everywhere; adaptive
# execution coalesces small shuffle partitions and splits skewed join
# partitions at run time.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "playlens",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession configured for playlens jobs.

    ``master`` is only set when given, so the same code runs under
    ``spark-submit`` on a cluster and in local tests.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stores and intermediate tables.

    ``spark.checkpoint.dir`` names it. Where that is unset, a folder inside the
    SQL warehouse serves and is set as the context's checkpoint folder: the
    driver and all executors share the warehouse, unlike a temporary folder. A
    warehouse on a machine's own disk is not shared, and is refused on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The result no longer depends on the steps before it, so they run once and
    a lost executor costs no recomputation.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
