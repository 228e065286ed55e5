"""Streaming jobs over the player and portal feeds.

Cleaning is exact under bounded lateness: a row is late when it arrives
more than ``delay`` after its event time. A non-late repeat of a playback
event carries the same event time, so it can only match earlier output of
the UTC days from ``(earliest arrival in the micro-batch) - delay`` on; each
micro-batch therefore compares its rows with those days only, and older
output never has to be read again. The per-batch output folders double as
the deduplication state.

Sessions and dashboard windows carry their open part from one micro-batch to the
next as a small table, and are stored once when they close. They close by arrival
time: once rows arrive that are newer than a burst or window by more than the
bounds allow, whatever could still have changed it would be late. No watermark
follows the clients' clocks, so a clock that runs ahead cannot close what others
still send. Feeds come in order of arrival.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.functions.timeutil import utc_date
from playlens.operators import engagement as eng
from playlens.operators import portal
from playlens.operators.playback import EVENT_COLUMNS, PAIR_KEYS, SESSION_KEYS, classify_events, session_order, valid_playback_events
from playlens.rules import DEFAULT_RULES, Rules
from playlens.schemas import PLAYBACK_EVENT
from playlens.session import saved
from playlens.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, table: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a table's Parquet files (a single file or a folder of them)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, table) + "*")


def stream_folder(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a landing folder of Parquet files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _not_late(event_time: str, arrival: str, delay_seconds: int):
    return (F.unix_micros(arrival) - F.unix_micros(event_time)) <= int(delay_seconds) * 1_000_000


def _read_batches(spark: SparkSession, folder: str, before: int, schema=None) -> DataFrame | None:
    """Output of earlier micro-batches (``batch < before``), or None before the first one."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.option("basePath", folder).parquet(folder)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return df.filter(F.col("batch") < before)


def _last_finished(spark: SparkSession, output: str, before: int = 1 << 62) -> int | None:
    """The last micro-batch that has stored all it had to."""
    finished = _read_batches(spark, f"{output}/finished", before)
    return None if finished is None else finished.agg(F.max("batch")).first()[0]


def _carried(spark: SparkSession, output: str, batch: int | None, schema) -> DataFrame:
    """What ``batch`` left open."""
    return spark.createDataFrame([], schema) if batch is None else spark.read.schema(schema).parquet(f"{output}/open/batch={batch}")


def _store(rows: DataFrame, output: str, part: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{output}/{part}/batch={batch_id}")


def _start(stream: DataFrame, handler: Callable, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# ---------------------------------------------------------------- playback


def _arrivals(batch: DataFrame) -> tuple[int | None, int | None]:
    """First and last arrival in a micro-batch, in epoch microseconds; None if it is empty."""
    return tuple(batch.agg(F.unix_micros(F.min("receivedAt")), F.unix_micros(F.max("receivedAt"))).first())


def clean_playback_batch(batch: DataFrame, batch_id: int, output: str, delay_seconds: int, earliest: int | None) -> DataFrame:
    """New clean events of one micro-batch: non-late, valid, and not seen in earlier batches.

    ``earliest`` is the batch's first arrival. Writes the events to
    ``output/batch=<id>/day=<UTC day>`` and returns them.
    """
    spark = batch.sparkSession
    rows = valid_playback_events(batch.filter(_not_late("timestamp", "receivedAt", delay_seconds)))
    earlier = _read_batches(spark, output, batch_id)
    if earlier is not None and earliest is not None:
        horizon = F.date_from_unix_date(F.lit(int((earliest - delay_seconds * 1_000_000) // 86_400_000_000)))
        seen = earlier.filter(F.col("day") >= horizon).select(*EVENT_COLUMNS)
        rows = rows.join(seen, EVENT_COLUMNS, "left_anti")
    rows.withColumn("day", utc_date("timestamp")).write.mode("overwrite").partitionBy("day").parquet(f"{output}/batch={batch_id}")
    return spark.read.schema(PLAYBACK_EVENT).parquet(f"{output}/batch={batch_id}")


def start_clean_playback(stream: DataFrame, output: str, checkpoint: str, delay_seconds: int = 600, trigger: dict | None = None) -> StreamingQuery:
    """Validate and deduplicate the live player feed with bounded lateness."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean_playback_batch(batch, batch_id, output, delay_seconds, _arrivals(batch)[0])

    return _start(stream, handle, checkpoint, trigger)


def read_clean_playback(spark: SparkSession, output: str) -> DataFrame:
    """Everything the playback cleaning stream has kept so far."""
    return spark.read.schema(PLAYBACK_EVENT).option("basePath", output).parquet(output).select(*EVENT_COLUMNS)


def burst_metrics(clean: DataFrame, gap_seconds: int, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Session metrics of each burst: a new one starts after more than ``gap_seconds`` without events.

    Each burst is treated as a session of its own: its first event has no
    predecessor. Pairs are classified and aggregated as in the batch job, all where
    the session's events were ordered.
    """
    order = session_order()
    before = F.lag(F.struct("eventName", "currentTime", "timestamp")).over(order)
    gap = F.unix_micros("timestamp") - F.unix_micros("_before.timestamp")
    events = (
        clean.select(*EVENT_COLUMNS, before.alias("_before"))
        .withColumn("_goesOn", F.coalesce(gap <= gap_seconds * 1_000_000, F.lit(False)))
        .select(
            *EVENT_COLUMNS,
            F.last(F.when(~F.col("_goesOn"), F.col("timestamp")), ignorenulls=True)
            .over(order.rowsBetween(Window.unboundedPreceding, 0))
            .alias("burstStart"),
            F.when(F.col("_goesOn"), F.col("_before.eventName")).alias("prevEvent"),
            F.when(F.col("_goesOn"), F.col("_before.currentTime")).alias("prevTime"),
            F.when(F.col("_goesOn"), F.col("_before.timestamp")).alias("prevTimestamp"),
        )
    )
    return classify_events(events, rules).groupBy(*SESSION_KEYS, "burstStart").agg(*eng.session_aggregates()).select(
        "userId",
        "videoId",
        "sessionId",
        "burstStart",
        "watchTime",
        "maxPosition",
        "sessionEnd",
        "completed",
        "pauseCount",
        "forwardSkipCount",
        "backwardSkipCount",
        "eventCount",
        "sessionDurationSeconds",
    )


def start_session_metrics(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    gap_seconds: int = 6 * 3600,
    delay_seconds: int = 600,
    rules: Rules = DEFAULT_RULES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Store each viewing burst's metrics once, when no further event can join it.

    That is the case when rows arrive more than ``gap_seconds`` plus
    ``delay_seconds`` after its last event. Until then its events are carried from
    micro-batch to micro-batch; a session's closed bursts are never read again. A
    micro-batch that is run again starts from what the one before it left, and
    writes the same.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earliest, arrived = _arrivals(batch)
        new = clean_playback_batch(batch, batch_id, f"{output}/events", delay_seconds, earliest)
        if arrived is None:
            return
        held = _carried(spark, output, _last_finished(spark, output, batch_id), PLAYBACK_EVENT).select(*EVENT_COLUMNS).unionByName(new.select(*EVENT_COLUMNS))
        bursts = burst_metrics(held, gap_seconds, rules)
        _store(bursts.where(F.unix_micros("sessionEnd") < arrived - (gap_seconds + delay_seconds) * 1_000_000), output, "bursts", batch_id)
        closed = spark.read.schema(bursts.schema).parquet(f"{output}/bursts/batch={batch_id}").select(*SESSION_KEYS, "burstStart", "sessionEnd")
        inside = F.col("timestamp").between(F.col("burstStart"), F.col("sessionEnd"))
        same = [held[key] == closed[key] for key in SESSION_KEYS]
        _store(held.join(closed, [*same, inside], "left_anti"), output, "open", batch_id)
        _store(spark.range(1).coalesce(1), output, "finished", batch_id)

    return _start(stream, handle, checkpoint, trigger)


def read_session_metrics(spark: SparkSession, output: str, gap_seconds: int = 6 * 3600, rules: Rules = DEFAULT_RULES, closed_only: bool = False) -> DataFrame | None:
    """The bursts stored so far and, unless ``closed_only``, what the open ones come to if the feed ends here.

    None before the first event. ``gap_seconds`` and ``rules`` are those of the stream.
    """
    last = _last_finished(spark, output)
    if last is None:
        return None
    closed = _read_batches(spark, f"{output}/bursts", last + 1).drop("batch")
    return closed if closed_only else closed.unionByName(burst_metrics(_carried(spark, output, last, PLAYBACK_EVENT).select(*EVENT_COLUMNS), gap_seconds, rules))


def start_engagement(
    stream: DataFrame,
    events_output: str,
    store_root: str,
    catalog: DataFrame | None,
    checkpoint: str,
    delay_seconds: int = 600,
    rules: Rules = DEFAULT_RULES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the stored engagement fact current from the live feed.

    Each micro-batch cleans its rows (stored as the event history), then
    recomputes the pairs it touched from their whole history and commits a
    new fact snapshot tagged with the batch id. A replayed batch rewrites the
    same events and finds its commit already present, so it changes nothing.
    ``processedAt`` is the latest arrival time seen so far.
    """
    from playlens.plans.refresh import FactStore, _from_micros

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earliest, last = _arrivals(batch)
        new_rows = clean_playback_batch(batch, batch_id, events_output, delay_seconds, earliest)
        store = FactStore(spark, store_root)
        latest, note = store.latest(), f"stream batch {batch_id}"
        arrived = _from_micros(last)
        if arrived is None or any(c.note == note for c in store.commits()):
            return
        stamp = max(arrived, latest.received_up_to) if latest is not None and latest.received_up_to else arrived
        touched = new_rows.select(*PAIR_KEYS).distinct()
        history = read_clean_playback(spark, events_output)
        if latest is not None:
            touched = saved(touched, "refreshed-pairs")
            history = history.join(touched, PAIR_KEYS, "left_semi")
        recomputed = eng.engagement_fact(history, catalog, stamp, rules)
        store.replace_pairs(touched, recomputed, received_up_to=stamp, processed_at=stamp, note=note, rules=rules)

    return _start(stream, handle, checkpoint, trigger)


# ------------------------------------------------------------------ portal


PORTAL_STREAM_COLUMNS = [
    "event_id",
    "event_type",
    "timestamp",
    "session_id",
    "resource_id",
    "resource_type",
    "resource_category",
    "device_type",
    "event_status",
    "visitor_id",
    "received_at",
]


def clean_portal_batch(batch: DataFrame, batch_id: int, output: str, delay_seconds: int) -> DataFrame:
    """Keep, per event id, the first valid non-late row ever received; later rows with that id are dropped.

    Writes the new rows to ``output/batch=<id>`` and returns them.
    """
    spark = batch.sparkSession
    valid = batch.filter(_not_late("timestamp", "received_at", delay_seconds) & portal.rejection_reason().isNull())
    # earliest arrival per event id, partially aggregated so repeated copies collapse before they move
    rows = valid.groupBy("event_id").agg(
        F.min_by(F.struct(*portal.PORTAL_COLUMNS), F.col("received_at")).alias("_first")
    ).select("_first.*")
    earlier = _read_batches(spark, output, batch_id)
    if earlier is not None:
        rows = rows.join(earlier.select("event_id"), "event_id", "left_anti")
    rows = rows.select(*portal.PORTAL_COLUMNS)
    rows.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
    return spark.read.schema(rows.schema).parquet(f"{output}/batch={batch_id}")


def start_clean_portal(stream: DataFrame, output: str, checkpoint: str, delay_seconds: int = 600, trigger: dict | None = None) -> StreamingQuery:
    """Validate and deduplicate the live portal feed with bounded lateness."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean_portal_batch(batch, batch_id, output, delay_seconds)

    return _start(stream, handle, checkpoint, trigger)


def read_clean_portal(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.option("basePath", output).parquet(output).select(*portal.PORTAL_COLUMNS)


OPEN_WINDOWS = "windowStart timestamp, windowEnd timestamp, resource_id string, visitor_id string, n long"


def start_live_activity(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    size_seconds: int = 30,
    slide_seconds: int | None = None,
    delay_seconds: int = 600,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Events, active users and the busiest resource per time window of the live portal feed.

    Open windows are carried from micro-batch to micro-batch as counts for each
    resource and visitor, to which new events are added. Once rows arrive more
    than ``delay_seconds`` after a window's end, its row is stored and its counts go. A
    window shows in ``read_live_activity`` as soon as its first event has arrived.
    Use a processing-time trigger of 5 to 30 seconds for a live dashboard.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = in_windows(clean_portal_batch(batch, batch_id, f"{output}/events", delay_seconds), size_seconds, slide_seconds)
        arrived = batch.agg(F.unix_micros(F.max("received_at"))).first()[0]
        if arrived is None:
            return
        held = _carried(spark, output, _last_finished(spark, output, batch_id), OPEN_WINDOWS).unionByName(new)
        counts = held.groupBy("windowStart", "windowEnd", "resource_id", "visitor_id").agg(F.sum("n").alias("n")).persist()
        closed = F.unix_micros("windowEnd") <= arrived - delay_seconds * 1_000_000
        _store(live_windows(counts.where(closed)), output, "windows", batch_id)
        _store(counts.where(~closed), output, "open", batch_id)
        _store(spark.range(1).coalesce(1), output, "finished", batch_id)
        counts.unpersist()

    return _start(stream, handle, checkpoint, trigger)


def read_live_activity(spark: SparkSession, output: str) -> DataFrame | None:
    """The dashboard's rows so far, those of open windows included; None before the first event."""
    last = _last_finished(spark, output)
    if last is None:
        return None
    closed = _read_batches(spark, f"{output}/windows", last + 1).drop("batch")
    return closed.unionByName(live_windows(_carried(spark, output, last, OPEN_WINDOWS)))


def in_windows(events: DataFrame, size_seconds: int, slide_seconds: int | None = None) -> DataFrame:
    """Each event in every window that it belongs to; windows are aligned to 00:00 UTC."""
    window = F.window("timestamp", f"{int(size_seconds)} seconds", f"{int(slide_seconds or size_seconds)} seconds")
    return events.select(window.alias("w"), "resource_id", "visitor_id").select(
        F.col("w.start").alias("windowStart"), F.col("w.end").alias("windowEnd"), "resource_id", "visitor_id", F.lit(1).cast("long").alias("n")
    )


def live_windows(placed: DataFrame) -> DataFrame:
    """One dashboard row per window, from events counted as ``n``; visitors are counted from distinct rows, never gathered."""
    window = ["windowStart", "windowEnd"]
    resources = placed.groupBy(*window, "resource_id").agg(F.sum("n").alias("n"))
    visitors = placed.where("visitor_id is not null").select(*window, "visitor_id").distinct()
    busiest = resources.groupBy(*window).agg(
        F.sum("n").alias("events"),
        F.min_by("resource_id", F.struct((-F.col("n")).alias("n"), F.col("resource_id"))).alias("topResource"),
        F.max("n").alias("topResourceEvents"),
    )
    return busiest.join(visitors.groupBy(*window).agg(F.count("*").alias("activeUsers")), window, "left").select(
        *window, "events", F.coalesce("activeUsers", F.lit(0)).cast("long").alias("activeUsers"), "topResource", "topResourceEvents"
    )
