"""Stored engagement fact: batch build and publication, incremental refresh and backfill.

The fact lives in a *store*: a folder of immutable snapshots
(``<root>/snapshots/<n>``, each partitioned by the UTC day of
``firstWatchDate``) and a commit log (``<root>/commits``) with one small
record per finished snapshot. The record says for each day which folder holds
it, so a refresh writes only the days in which something changed and goes on using
the files of all others. A snapshot becomes visible only when its
commit record is written, after the snapshot's files are complete, so a
stopped job never leaves a partial snapshot visible and a refresh never
overwrites the snapshot it reads. Each record holds the quality gate's verdict:
refreshes go on from the latest snapshot, reports read the latest that passed. Both are written by Spark, so the store
works on any shared filesystem the cluster can reach.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.functions.timeutil import utc_date
from playlens.operators import engagement as eng
from playlens.operators import quality
from playlens.operators.playback import PAIR_KEYS, valid_event_condition
from playlens.plans.defaults import DEFAULT_PROCESSED_AT
from playlens.plans.engagement import bi_view_clean_rows, read_beacons, read_catalog, user_video_engagement
from playlens.rules import DEFAULT_RULES, Rules
from playlens.schemas import ENGAGEMENT_FACT_COLUMNS
from playlens.session import checkpoint_root, saved

# Parquet settings of stored facts: Bloom filters for viewers, and pages small enough to be worth skipping.
LOOKUP_OPTIONS = {
    "parquet.bloom.filter.enabled#userId": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.page.row.count.limit": "5000",
}

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("receivedUpTo", T.TimestampType()),
        T.StructField("processedAt", T.TimestampType()),
        T.StructField("note", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("days", T.MapType(T.StringType(), T.StringType())),
    ]
)


@dataclass(frozen=True)
class Commit:
    seq: int
    snapshot: str
    received_up_to: datetime | None
    note: str = ""
    passed: bool = False


class FactStore:
    """Snapshots of the engagement fact with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def commits(self) -> list[Commit]:
        """Finished snapshots, oldest first (a handful of tiny records)."""
        try:
            rows = (
                self.spark.read.schema(COMMIT_SCHEMA)
                .parquet(self.commits_path)
                .select("seq", "snapshot", F.unix_micros("receivedUpTo").alias("receivedUpTo"), "note", "passed")
                .orderBy("seq")
                .collect()
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return [Commit(r.seq, r.snapshot, _from_micros(r.receivedUpTo), r.note, bool(r.passed)) for r in rows]

    def latest(self) -> Commit | None:
        log = self.commits()
        return log[-1] if log else None

    def published(self) -> Commit | None:
        """The latest snapshot that passed the quality gate."""
        return next((c for c in reversed(self.commits()) if c.passed), None)

    def day_folders(self, commit: Commit) -> dict[str, str]:
        """Which folder below the store's root holds each day of ``commit``'s fact."""
        log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        days = log.where(F.col("seq") == commit.seq).select("days").first()["days"]
        return self._written_days(commit.snapshot) if days is None else days

    def _written_days(self, snapshot: str) -> dict[str, str]:
        """The day folders of a written snapshot, taken from its files' names without reading a row."""
        name = snapshot.rsplit("/", 1)[-1]
        files = self.spark.read.schema("userId string, firstWatchDay date").parquet(snapshot).inputFiles()
        folders = {file.split("/")[-2] for file in files}
        return {f.partition("=")[2]: f"snapshots/{name}/{f}" for f in folders if f.startswith("firstWatchDay=")}

    def _read_folders(self, folders) -> DataFrame | None:
        paths = sorted(f"{self.root}/{folder}" for folder in folders)
        return self.spark.read.parquet(*paths).select(*ENGAGEMENT_FACT_COLUMNS) if paths else None

    def read(self, commit: Commit | None = None) -> DataFrame | None:
        """The fact of ``commit`` (default: the latest), or None for an empty store."""
        commit = commit or self.latest()
        return None if commit is None else self._read_folders(self.day_folders(commit).values())

    def write_snapshot(self, fact: DataFrame) -> str:
        """Write ``fact`` as the next snapshot folder (not yet visible) and return its path.

        Files are sorted by viewer and carry a Bloom filter of their ids, so that looking up a viewer reads
        a few pages instead of whole days.
        """
        latest = self.latest()
        seq = 0 if latest is None else latest.seq + 1
        path = f"{self.root}/snapshots/{seq:08d}"
        (
            fact.select(*ENGAGEMENT_FACT_COLUMNS)
            .withColumn("firstWatchDay", utc_date("firstWatchDate"))
            .hint("rebalance", F.col("firstWatchDay"))
            .sortWithinPartitions("firstWatchDay", *PAIR_KEYS)
            .write.mode("overwrite")
            .partitionBy("firstWatchDay")
            .options(**LOOKUP_OPTIONS)
            .parquet(path)
        )
        return path

    def commit(
        self,
        snapshot: str,
        received_up_to=None,
        processed_at=None,
        note: str = "",
        rules: Rules = DEFAULT_RULES,
        replaced_days: set[str] | None = None,
    ) -> Commit:
        """Make ``snapshot`` the current fact by appending its commit record, with the quality gate's verdict on it.

        With ``replaced_days``, the snapshot holds only what is left of those days, and all
        other days stay as the latest commit has them.
        """
        latest = self.latest()
        days = self._written_days(snapshot)
        if replaced_days is not None and latest is not None:
            days = {d: f for d, f in self.day_folders(latest).items() if d not in replaced_days} | days
        fact = self._read_folders(days.values())
        passed = fact is not None and quality.quality_gate(fact, rules).first()["passed"]
        seq = 0 if latest is None else latest.seq + 1
        record = self.spark.createDataFrame(
            [(seq, snapshot, _ts(received_up_to), _ts(processed_at), note, passed, days)], COMMIT_SCHEMA
        )
        record.coalesce(1).write.mode("append").parquet(self.commits_path)
        return Commit(seq, snapshot, _ts(received_up_to), note, passed)

    def replace_pairs(self, touched: DataFrame, recomputed: DataFrame, **record) -> Commit:
        """Commit a fact in which the pairs in ``touched`` (userId, videoId) have their rows in ``recomputed`` instead.

        Only the days that hold or held one of these pairs are written anew. To find
        them, the stored fact's keys and first days are read, not its other
        columns. ``touched`` is read several times, so hand over stored rows; ``record`` goes to ``commit``.
        """
        latest = self.latest()
        if latest is None:
            return self.commit(self.write_snapshot(recomputed), **record)
        day = utc_date("firstWatchDate").cast("string").alias("day")
        recomputed = recomputed.select(*ENGAGEMENT_FACT_COLUMNS).persist()
        try:
            stored = self.read(latest)
            changed, rows = {r["day"] for r in recomputed.select(day).distinct().collect()}, recomputed
            if stored is not None:
                changed |= {r["day"] for r in stored.join(touched, PAIR_KEYS, "left_semi").select(day).distinct().collect()}
                kept = self._read_folders(f for d, f in self.day_folders(latest).items() if d in changed)
                if kept is not None:
                    rows = kept.join(touched, PAIR_KEYS, "left_anti").unionByName(recomputed)
            return self.commit(self.write_snapshot(rows), replaced_days=changed, **record)
        finally:
            recomputed.unpersist()

    def superseded_folders(self, keep: int = 2) -> list[str]:
        """Day folders that neither the newest ``keep`` commits nor the published one use.

        They may be deleted by whoever looks after the storage; older commits can't be read
        from then on. The store itself deletes nothing that an earlier run has written.
        """
        log = self.commits()
        current = log[max(0, len(log) - keep) :] + [c for c in [self.published()] if c]
        used = {f for c in current for f in self.day_folders(c).values()}
        return sorted(f"{self.root}/{f}" for f in {f for c in log for f in self.day_folders(c).values()} - used)


def read_fact(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The fact that reports read: the published one in the folder ``store``, or one built from the tables in ``data_dir``."""
    if store is None:
        return user_video_engagement(spark, data_dir)
    facts = FactStore(spark, store)
    published = facts.published()
    if published is None:
        raise ValueError(f"no published fact in {store}")
    return facts.read(published)


def _from_micros(micros):
    """UTC datetime from epoch microseconds (collected values stay independent of the local zone)."""
    if micros is None:
        return None
    from datetime import timedelta

    return EPOCH + timedelta(microseconds=int(micros))


def _ts(value):
    """A timezone-aware UTC datetime from a datetime or ISO text (naive values are taken as UTC)."""
    if value is None:
        return None
    if not isinstance(value, datetime):
        value = datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def write_fact(fact: DataFrame, target: str, mode: str = "overwrite") -> None:
    """Write the fact as Parquet partitioned by the UTC date of ``firstWatchDate``; ``mode`` is overwrite or append."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    (
        fact.withColumn("firstWatchDay", utc_date("firstWatchDate"))
        .hint("rebalance", F.col("firstWatchDay"))
        .write.mode(mode)
        .partitionBy("firstWatchDay")
        .parquet(target)
    )


def publish_views(fact: DataFrame, full_view: str = "engagement_fact", clean_view: str = "engagement_clean") -> None:
    """Register the full fact and the ten-column dashboard rows as views of the session."""
    fact.select(*ENGAGEMENT_FACT_COLUMNS).createOrReplaceTempView(full_view)
    bi_view_clean_rows(fact).createOrReplaceTempView(clean_view)


def run_engagement_job(
    spark: SparkSession,
    data_dir: str,
    store_root: str,
    processed_at=DEFAULT_PROCESSED_AT,
    rules: Rules = DEFAULT_RULES,
    publish: bool = True,
) -> tuple[dict, str | None]:
    """Build the fact from the raw tables, write it as a snapshot, gate it, and publish it when it passes.

    The snapshot is written once; the quality gate and the views read the
    written files, so the events are processed a single time. A failing gate
    leaves the snapshot uncommitted and the previously published fact in
    place. Returns the gate figures and the committed snapshot path (None
    when withheld).
    """
    store = FactStore(spark, store_root)
    fact = eng.engagement_fact(read_beacons(spark, data_dir), read_catalog(spark, data_dir), processed_at, rules)
    snapshot = store.write_snapshot(fact)
    written = spark.read.parquet(snapshot).select(*ENGAGEMENT_FACT_COLUMNS)
    gate = quality.quality_gate(written, rules).first().asDict()
    if not gate["passed"]:
        return gate, None
    store.commit(snapshot, processed_at=processed_at, note="full build", rules=rules)
    if publish:
        publish_views(written)
    return gate, snapshot


def _beacons_until(spark: SparkSession, data_dir: str, received_before) -> DataFrame:
    beacons = read_beacons(spark, data_dir)
    return beacons.filter(F.col("receivedAt") < F.lit(received_before).cast("timestamp"))


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    store_root: str,
    received_from,
    received_to,
    processed_at,
    rules: Rules = DEFAULT_RULES,
) -> Commit:
    """Fold the events with ``received_from <= receivedAt < received_to`` into the stored fact and commit it.

    Pairs with a valid event in the batch are recomputed from their whole
    history up to ``received_to`` (coverage and means cannot be added across
    batches); all other stored rows are kept unchanged. Late events and
    sessions crossing midnight are therefore counted exactly as in a full run.
    Days without such a pair keep their files.

    A batch that ends at or before the store's committed arrival bound is
    already applied and is skipped, so replaying a batch changes nothing. One
    that starts after that bound also takes in what arrived in between, and the
    first one everything before it, so a missed run loses no viewer.
    """
    store = FactStore(spark, store_root)
    latest = store.latest()
    if latest is not None and latest.received_up_to is not None and _ts(received_to) <= latest.received_up_to:
        return latest
    applied = EPOCH if latest is None or latest.received_up_to is None else latest.received_up_to
    received_from = min(_ts(received_from), applied)
    history = _beacons_until(spark, data_dir, received_to)
    batch = history.filter(F.col("receivedAt") >= F.lit(received_from).cast("timestamp"))
    touched = batch.filter(valid_event_condition()).select(*PAIR_KEYS).distinct()
    events = history  # the first batch holds every pair's whole history
    if latest is not None:
        # of stored pairs Spark knows the size, and sends few of them to the history instead of moving the history
        touched = saved(touched, "refreshed-pairs")
        events = history.join(touched, PAIR_KEYS, "left_semi")
    recomputed = eng.engagement_fact(events, read_catalog(spark, data_dir), processed_at, rules)
    return store.replace_pairs(
        touched, recomputed, received_up_to=received_to, processed_at=processed_at, note=f"refresh from {received_from}", rules=rules
    )


def month_ranges(begin, end) -> list[tuple[datetime, datetime]]:
    """Contiguous ranges covering ``[begin, end)`` exactly, cut at UTC calendar month starts."""
    begin, end = _ts(begin), _ts(end)
    out, cur = [], begin
    while cur < end:
        nxt = datetime(cur.year + (cur.month == 12), cur.month % 12 + 1, 1, tzinfo=cur.tzinfo or timezone.utc)
        nxt = min(nxt, end)
        out.append((cur, nxt))
        cur = nxt
    return out


def backfill(
    spark: SparkSession,
    data_dir: str,
    store_root: str,
    ranges: list[tuple],
    processed_at,
    rules: Rules = DEFAULT_RULES,
) -> Commit | None:
    """Apply contiguous arrival ranges in order as incremental refreshes, resuming after a stop.

    Each finished range is recorded by its commit; ranges ending at or
    before the last committed bound are skipped, so running the backfill
    again, or after a stop, gives the same final rows.
    """
    for (lo, _), (_, hi_prev) in zip(ranges[1:], ranges[:-1]):
        if _ts(lo) != _ts(hi_prev):
            raise ValueError("ranges must be contiguous and ordered")
    commit = FactStore(spark, store_root).latest()
    for lo, hi in ranges:
        commit = incremental_refresh(spark, data_dir, store_root, lo, hi, processed_at, rules)
    return commit


def scratch_store(spark: SparkSession, name: str) -> str:
    """A fresh store folder under the shared checkpoint folder."""
    folder = f"{name}-{uuid.uuid4().hex}"
    return f"{checkpoint_root(spark)}/{folder}"


REFRESH_COLUMNS = [
    "userId",
    "videoId",
    "totalWatchTime",
    "totalUniqueSecondsWatched",
    "watchPercentage",
    "sessionCount",
    "completionCount",
    "firstWatchDate",
    "lastWatchDate",
    "engagementScore",
    "engagementTier",
    "dataQualityFlag",
    "processedAt",
]
BACKFILL_COLUMNS = [
    "userId",
    "videoId",
    "totalWatchTime",
    "totalUniqueSecondsWatched",
    "sessionCount",
    "completionCount",
    "engagementScore",
    "engagementTier",
    "dataQualityFlag",
]


def _arrival_bounds(spark: SparkSession, data_dir: str) -> tuple[datetime, datetime]:
    """First arrival, and the instant just after the last one (one small aggregate)."""
    row = read_beacons(spark, data_dir).agg(
        F.unix_micros(F.min("receivedAt")).alias("lo"), (F.unix_micros(F.max("receivedAt")) + 1).alias("hi")
    ).first()
    return _from_micros(row.lo), _from_micros(row.hi)


def incremental_engagement_refresh(
    spark: SparkSession,
    data_dir: str,
    received_from=None,
    received_to=None,
    processed_at=DEFAULT_PROCESSED_AT,
    store_root: str | None = None,
) -> DataFrame:
    """Refresh a stored fact with one arrival batch and return the refreshed fact.

    With an empty store, the fact over arrivals before ``received_from`` is
    built and committed first (stamped one day before ``processed_at``).
    Defaults: the batch is the last seven days of arrivals, the store a new
    folder under the checkpoint folder.
    """
    if received_to is None:
        _, received_to = _arrival_bounds(spark, data_dir)
    if received_from is None:
        received_from = _ts(received_to) - _days(7)
    store_root = store_root or scratch_store(spark, "engagement-refresh")
    if FactStore(spark, store_root).latest() is None:
        incremental_refresh(spark, data_dir, store_root, EPOCH, received_from, _ts(processed_at) - _days(1))
    incremental_refresh(spark, data_dir, store_root, received_from, received_to, processed_at)
    return FactStore(spark, store_root).read().select(*REFRESH_COLUMNS)


def engagement_backfill(
    spark: SparkSession,
    data_dir: str,
    begin=None,
    end=None,
    processed_at=DEFAULT_PROCESSED_AT,
    store_root: str | None = None,
) -> DataFrame:
    """Rebuild the fact over ``[begin, end)`` of arrivals in complete calendar months and return it.

    Defaults cover every arrival: from the start of the first arrival's month
    to the start of the month after the last arrival.
    """
    if begin is None or end is None:
        lo, hi = _arrival_bounds(spark, data_dir)
        begin = begin or datetime(lo.year, lo.month, 1, tzinfo=timezone.utc)
        last = _ts(hi)
        end = end or datetime(last.year + (last.month == 12), last.month % 12 + 1, 1, tzinfo=timezone.utc)
    store_root = store_root or scratch_store(spark, "engagement-backfill")
    backfill(spark, data_dir, store_root, month_ranges(begin, end), processed_at)
    return FactStore(spark, store_root).read().select(*BACKFILL_COLUMNS)


def _days(n: int):
    from datetime import timedelta

    return timedelta(days=n)
