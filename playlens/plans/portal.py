"""Portal jobs: ingest of the click, view and download feed, reports, privacy and exports.

Every report reads the validated event set (:func:`portal_event_ingest`)
built from ``portal_events`` in ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playlens.functions.timeutil import utc_date
from playlens.operators import portal, privacy, searches
from playlens.operators.playback import valid_event_condition
from playlens.plans.defaults import DEFAULT_AS_OF
from playlens.plans.refresh import scratch_store
from playlens.schemas import PORTAL_EVENT
from playlens.sources import read_table


def read_portal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "portal_events")


def portal_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated portal events (required fields, enums, unique event ids)."""
    return portal.clean_portal_events(read_portal_events(spark, data_dir))


def store_portal_events(spark: SparkSession, data_dir: str, target: str, quarantine: str) -> DataFrame:
    """Ingest the feed: write valid events partitioned by UTC event date and rejected rows with their reason.

    Both outputs are overwritten as a whole, so running the same input
    again leaves the stored result unchanged. Returns the stored events.
    """
    raw = read_portal_events(spark, data_dir)
    clean = portal.clean_portal_events(raw)
    clean.withColumn("event_date", utc_date("timestamp")).write.mode("overwrite").partitionBy("event_date").parquet(target)
    portal.quarantined_portal_events(raw).write.mode("overwrite").parquet(quarantine)
    return spark.read.schema(PORTAL_EVENT).parquet(target).select(*portal.PORTAL_COLUMNS)


def portal_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected portal rows per reason, for the feed's owners."""
    return portal.quarantine_reasons(read_portal_events(spark, data_dir))


def portal_event_search(
    spark: SparkSession,
    data_dir: str,
    start=None,
    end=None,
    event_types=None,
    category: str | None = None,
    text: str | None = None,
    cursor: tuple | None = None,
    page_size: int = 50,
) -> DataFrame:
    """One page of the event list, newest first."""
    return portal.event_search(portal_event_ingest(spark, data_dir), start, end, event_types, category, text, cursor, page_size)


def portal_related_events(spark: SparkSession, data_dir: str, event_id: str | None = None) -> DataFrame:
    """Timeline of events sharing a session or resource with ``event_id`` (by default the smallest event id)."""
    events = portal_event_ingest(spark, data_dir)
    if event_id is None:
        chosen = events.orderBy("event_id").limit(1)
    else:
        chosen = events.filter(F.col("event_id") == F.lit(event_id))
    return portal.related_events(events, chosen)


def resource_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.resource_engagement(portal_event_ingest(spark, data_dir))


def download_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.download_stats(portal_event_ingest(spark, data_dir))


def unique_vs_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.unique_vs_repeat(portal_event_ingest(spark, data_dir))


def interaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.interaction_gaps(portal_event_ingest(spark, data_dir))


def usage_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.usage_patterns(portal_event_ingest(spark, data_dir))


def resource_trending(spark: SparkSession, data_dir: str, period: str = "week") -> DataFrame:
    return portal.resource_trending(portal_event_ingest(spark, data_dir), period)


def resource_top_bottom(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return portal.resource_top_bottom(portal_event_ingest(spark, data_dir), read_table(spark, data_dir, "portal_resources"), k)


def content_lifecycle(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return portal.content_lifecycle(portal_event_ingest(spark, data_dir), read_table(spark, data_dir, "portal_resources"), as_of)


def suppress_small_groups(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Event ids with departments and roles pooled when they have fewer than ``k`` people."""
    return privacy.suppress_small_groups(portal_event_ingest(spark, data_dir), k).select("event_id", "user_department", "user_role")


def department_interest(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Category shares of each department's activity after small departments are pooled."""
    from pyspark.sql import Window

    pooled = privacy.suppress_small_groups(portal_event_ingest(spark, data_dir), k, columns=("user_department",))
    per = pooled.filter(F.col("user_department").isNotNull()).groupBy("user_department", "resource_category").agg(
        F.count(F.lit(1)).alias("events")
    )
    total = F.sum("events").over(Window.partitionBy("user_department"))
    return per.select("user_department", "resource_category", "events", (F.col("events") * 100.0 / total).alias("share"))


def discovery_paths(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return portal.discovery_paths(portal_event_ingest(spark, data_dir), n)


def search_vs_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.search_vs_navigation(portal_event_ingest(spark, data_dir))


def portal_sessionize(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    return portal.sessionize(portal_event_ingest(spark, data_dir), gap_seconds)


def portal_period_metrics(spark: SparkSession, data_dir: str, time_period: str = "day") -> DataFrame:
    return portal.period_metrics(portal_event_ingest(spark, data_dir), time_period)


def store_period_metrics(spark: SparkSession, data_dir: str, target: str, time_period: str = "day") -> DataFrame:
    """Write the dashboard metric rows for ``time_period``, replacing that period's rows only."""
    rows = portal_period_metrics(spark, data_dir, time_period)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("time_period").parquet(target)
    return spark.read.parquet(target).filter(F.col("time_period") == time_period)


def portal_summary_cards(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Summary cards of UTC day ``day``; by default the day of the latest event."""
    events = portal_event_ingest(spark, data_dir)
    if day is None:
        day = events.agg(F.max(utc_date("timestamp"))).scalar()
    return portal.summary_cards(events, day)


def portal_error_rates(spark: SparkSession, data_dir: str, interval_seconds: int = 300, threshold: float = 10.0) -> DataFrame:
    return portal.error_rates(portal_event_ingest(spark, data_dir), interval_seconds, threshold)


def pseudonymize_portal_events(spark: SparkSession, data_dir: str, salt: str) -> DataFrame:
    """Events with hashed session and visitor ids. ``salt`` must stay secret: whoever knows it can find ids by trying them."""
    return privacy.pseudonymize_ids(portal_event_ingest(spark, data_dir), salt)


def approx_resource_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.approx_resource_visitors(portal_event_ingest(spark, data_dir))


def approx_daily_unique_viewers(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct viewers per UTC day of valid playback events (HyperLogLog++).

    Exact repeats cannot change a distinct count, so the events are only
    filtered, not deduplicated, and the sketch is merged per day after a
    partial aggregate on each task.
    """
    beacons = read_table(spark, data_dir, "playback_events", ["timestamp", "userId", "sessionId", "videoId", "eventName", "currentTime"])
    return (
        beacons.filter(valid_event_condition())
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(F.approx_count_distinct("userId", rsd).alias("approxViewers"))
    )


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    live_days: int = 365,
    retention_days: int = 730,
) -> DataFrame:
    """Retention tier of every validated event at ``as_of``: live, archived or expired."""
    events = portal_event_ingest(spark, data_dir)
    return events.select("event_id", "timestamp", portal.lifecycle_tier(as_of, live_days, retention_days).alias("tier"))


def enforce_retention(
    spark: SparkSession,
    live_store: str,
    archive_store: str | None,
    as_of,
    live_days: int = 365,
    retention_days: int = 730,
    new_live_store: str | None = None,
    new_archive_store: str | None = None,
) -> tuple[str, str]:
    """Apply the policy to stored events: live rows stay in the main store, archived rows move to
    zstd-compressed Parquet partitioned by event date, expired rows are purged from both.

    New snapshots are written next to the inputs (``new_*`` paths) and never
    over the stores being read; the caller then points readers at them.
    ``archive_store`` is None before the first archive exists. Running again
    with the same ``as_of`` on the new snapshots yields the same rows.
    Returns the new (live, archive) paths.
    """
    new_live_store = new_live_store or live_store.rstrip("/") + f"_asof_{_stamp(as_of)}"
    new_archive_store = new_archive_store or live_store.rstrip("/") + f"_archive_asof_{_stamp(as_of)}"
    everything = spark.read.schema(PORTAL_EVENT).parquet(live_store).select(*portal.PORTAL_COLUMNS)
    if archive_store is not None:
        everything = everything.unionByName(restore_archive(spark, archive_store))
    tiered = everything.withColumn("_tier", portal.lifecycle_tier(as_of, live_days, retention_days))
    tiered.filter(F.col("_tier") == "live").drop("_tier").write.mode("overwrite").parquet(new_live_store)
    (
        tiered.filter(F.col("_tier") == "archived")
        .drop("_tier")
        .withColumn("event_date", utc_date("timestamp"))
        .write.mode("overwrite")
        .option("compression", "zstd")
        .partitionBy("event_date")
        .parquet(new_archive_store)
    )
    return new_live_store, new_archive_store


def restore_archive(spark: SparkSession, archive_store: str) -> DataFrame:
    """Read archived events back with all columns unchanged."""
    return spark.read.option("compression", "zstd").parquet(archive_store).select(*portal.PORTAL_COLUMNS)


def _stamp(as_of) -> str:
    return str(as_of).replace(" ", "T").replace(":", "").replace("+", "p")[:17]


EXPORT_COLUMNS = [
    "event_id",
    "event_type",
    "timestamp",
    "session_id",
    "resource_id",
    "resource_name",
    "resource_type",
    "resource_category",
    "search_query",
    "event_status",
    "file_size",
    "visitor_id",
]


def bulk_export_selection(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Validated events with ``start <= timestamp < end``, all columns."""
    events = portal_event_ingest(spark, data_dir)
    if start is not None:
        events = events.filter(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        events = events.filter(F.col("timestamp") < F.lit(end).cast("timestamp"))
    return events


def bulk_export(spark: SparkSession, data_dir: str, start=None, end=None, fmt: str = "json", target: str | None = None) -> DataFrame:
    """Write the events of ``[start, end)`` (all when both are None) to the folder ``target`` and return them as read back.

    Without a ``target``, a new folder under the checkpoint folder is used.
    """
    target = target or scratch_store(spark, "portal-export")
    write_export(bulk_export_selection(spark, data_dir, start, end), target, fmt)
    return read_export(spark, target, fmt).select(*EXPORT_COLUMNS)


#: Characters that XML cannot hold or that readers take for line ends; tab and line feed are safe.
UNSAFE_CHARACTER = r"[\x00-\x08\x0B-\x1F\x7F-\x9F\uFFFE\uFFFF]"


def _escaped(text: Column) -> Column:
    """Text in which a backslash is doubled and an unsafe character written as ``\\uXXXX``."""

    def spell(c: Column) -> Column:
        return F.when(c.rlike(UNSAFE_CHARACTER), F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(c)), 4, "0"))).otherwise(c)

    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    spelled = F.array_join(F.transform(F.regexp_extract_all(doubled, F.lit("(?s)."), F.lit(0)), spell), "")
    return F.when(text.rlike(UNSAFE_CHARACTER), spelled).otherwise(doubled)


def _unescaped(text: Column) -> Column:
    """Undoes ``_escaped``."""

    def read(c: Column) -> Column:
        character = F.decode(F.unhex(F.substring(c, 3, 4)), "UTF-16BE")
        return F.when(F.length(c) == 6, character).when(F.length(c) == 2, F.lit("\\")).otherwise(c)

    parts = F.regexp_extract_all(text, F.lit(r"(?s)\\u[0-9A-F]{4}|\\\\|."), F.lit(0))
    return F.when(F.contains(text, F.lit("\\")), F.array_join(F.transform(parts, read), "")).otherwise(text)


def _with_texts(events: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    texts = {f.name for f in events.schema.fields if isinstance(f.dataType, StringType)}
    return events.select(*[change(F.col(c)).alias(c) if c in texts else F.col(c) for c in events.columns])


def write_export(events: DataFrame, target: str, fmt: str = "json") -> None:
    """Write events as JSON lines, CSV (header, quoted, multi-line safe) or XML with every column.

    Timestamps are written in UTC with microseconds; nulls stay distinguishable
    from empty text, so reading back with :func:`read_export` returns the same rows.
    In CSV and XML, ``\\N`` stands for null, a backslash in a text is doubled, and a
    control character is written as a backslash, ``u`` and four hexadecimal digits.
    """
    if fmt != "json":
        events = _with_texts(events, _escaped)
    ts_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    writer = events.write.mode("overwrite").option("timestampFormat", ts_format).option("timeZone", "UTC")
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(target)
    elif fmt == "csv":
        (
            writer.option("header", "true")
            .option("escape", '"')
            .option("quoteAll", "true")
            .option("nullValue", "\\N")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(target)
        )
    elif fmt == "xml":
        writer.option("rowTag", "event").option("rootTag", "events").option("nullValue", "\\N").xml(target)
    else:
        raise ValueError(f"unknown format: {fmt}")


def read_export(spark: SparkSession, source: str, fmt: str = "json", schema=PORTAL_EVENT) -> DataFrame:
    """Read an export written by :func:`write_export` back with the event schema."""
    ts_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    reader = spark.read.schema(schema).option("timestampFormat", ts_format).option("timeZone", "UTC")
    if fmt == "json":
        return reader.json(source)
    if fmt == "csv":
        rows = (
            reader.option("header", "true")
            .option("escape", '"')
            .option("multiLine", "true")
            .option("nullValue", "\\N")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(source)
        )
    elif fmt == "xml":
        rows = reader.option("rowTag", "event").option("nullValue", "\\N").option("ignoreSurroundingSpaces", "false").xml(source)
    else:
        raise ValueError(f"unknown format: {fmt}")
    return _with_texts(rows, _unescaped)


def portal_search_terms(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """What people search for most, and how often each term finds nothing."""
    return searches.search_terms(read_table(spark, data_dir, "portal_searches"), n)


def portal_privacy_audit(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Privacy rules over the stored events and searches, with the rows that break them."""
    return searches.privacy_audit(portal_event_ingest(spark, data_dir), read_table(spark, data_dir, "portal_searches"), as_of)


def search_outcomes(spark: SparkSession, data_dir: str, within_seconds: int = 1800) -> DataFrame:
    """Whether each search led to a resource, to another search or to nothing."""
    return searches.search_outcomes(read_table(spark, data_dir, "portal_searches"), portal_event_ingest(spark, data_dir), within_seconds)
