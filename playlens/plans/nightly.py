"""Nightly run: engagement fact and dashboard reports as catalog tables, published together.

Every object has a table ``<name>_runs`` partitioned by run, and a lasting view
``<name>`` of the run last published. Runs are only ever added. A row in the table
``runs`` ends a run, and at once moves all views to it if the quality gate passed.
What a stopped run left behind is never visible.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.timeutil import utc_date
from playlens.operators import engagement as eng
from playlens.operators import quality, reports
from playlens.plans.defaults import DEFAULT_PROCESSED_AT
from playlens.plans.refresh import scratch_store
from playlens.rules import DEFAULT_RULES
from playlens.schemas import ENGAGEMENT_FACT_COLUMNS
from playlens.sources import read_catalog_table, table_path

FACT = "user_video_engagement"
REPORTS = {
    "summary_totals": reports.summary_totals,
    "top_videos_by_viewers": reports.top_videos_by_viewers,
    "daily_active_users": reports.daily_active_users,
    "tier_distribution": reports.tier_distribution,
    "video_performance": reports.video_performance,
    "power_users": reports.power_users,
    "dropoff_histogram": reports.dropoff_histogram,
}


def _add(rows: DataFrame, table: str, run: str, *partitions: str) -> None:
    rows.withColumn("run", F.lit(run)).write.mode("append").format("parquet").partitionBy("run", *partitions).saveAsTable(table)


def _stored(spark: SparkSession, database: str, name: str, run: str) -> DataFrame:
    return spark.table(f"{database}.{name}_runs").where(F.col("run") == run).drop("run")


def publish_engagement(
    spark: SparkSession, source: str, target: str, processed_at=DEFAULT_PROCESSED_AT, min_ok_share: float = 95.0
) -> DataFrame:
    """Build fact and reports from the tables in database ``source``, store them in ``target``, and publish if quality allows.

    Comes back as objectName, rowCount (as stored) and published. The fact is
    published when more than ``min_ok_share`` percent of its rows are ok and no
    hard rule is broken; otherwise readers keep the previous publication. A
    finished run with the same ``processed_at`` and ``min_ok_share`` is not repeated.
    """
    stamp = F.unix_micros(F.lit(processed_at).cast("timestamp"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target}.runs (seq LONG, run STRING, stamp LONG, minOkShare DOUBLE, published BOOLEAN) USING parquet")
    log = spark.table(f"{target}.runs")
    done = log.where((F.col("stamp") == stamp) & (F.col("minOkShare") == min_ok_share)).first()
    if done is None:
        run = uuid.uuid4().hex
        fact = eng.engagement_fact(
            read_catalog_table(spark, source, "playback_events"), read_catalog_table(spark, source, "video_catalog"), processed_at
        )
        by_day = fact.select(*ENGAGEMENT_FACT_COLUMNS, utc_date("firstWatchDate").alias("firstWatchDay"))
        _add(by_day.hint("rebalance", F.col("firstWatchDay")), f"{target}.{FACT}_runs", run, "firstWatchDay")
        stored = _stored(spark, target, FACT, run)
        for name, report in REPORTS.items():
            _add(report(stored), f"{target}.{name}_runs", run)
        for name in (FACT, *REPORTS):
            columns = ", ".join(c for c in spark.table(f"{target}.{name}_runs").columns if c not in ("run", "firstWatchDay"))
            current = f"SELECT max_by(run, seq) FROM {target}.runs WHERE published"
            spark.sql(f"CREATE VIEW IF NOT EXISTS {target}.{name} AS SELECT {columns} FROM {target}.{name}_runs WHERE run = ({current})")
        passed = quality.quality_gate(stored, replace(DEFAULT_RULES, ok_share_target=min_ok_share)).first()["passed"]
        entry = spark.range(1).select(
            F.lit(log.count()).cast("long").alias("seq"),
            F.lit(run).alias("run"),
            stamp.alias("stamp"),
            F.lit(float(min_ok_share)).alias("minOkShare"),
            F.lit(passed).alias("published"),
        )
        entry.write.mode("append").format("parquet").saveAsTable(f"{target}.runs")
    else:
        run, passed = done["run"], done["published"]
    counts = None
    for name in (FACT, *REPORTS):
        rows = _stored(spark, target, name, run).agg(F.count(F.lit(1)).alias("rowCount")).select(F.lit(name).alias("objectName"), "rowCount")
        counts = rows if counts is None else counts.unionByName(rows)
    return counts.withColumn("published", F.lit(passed))


def register_tables(spark: SparkSession, data_dir: str, database: str) -> None:
    """Make the raw playback tables of a folder readable by name in ``database``."""
    for table in ("playback_events", "video_catalog"):
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{table} AS SELECT * FROM parquet.`{table_path(data_dir, table)}`")


def nightly_engagement_job(spark: SparkSession, data_dir: str, processed_at=DEFAULT_PROCESSED_AT, min_ok_share: float = 95.0) -> DataFrame:
    """The nightly run over the tables of a folder, in new databases under the checkpoint folder."""
    source, target = (f"{part}_{uuid.uuid4().hex}" for part in ("playback", "dashboard"))
    for database in (source, target):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_store(spark, database)}'")
    register_tables(spark, data_dir, source)
    return publish_engagement(spark, source, target, processed_at, min_ok_share)
