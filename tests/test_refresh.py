"""Stored fact: incremental refresh equals a full recompute, replays and resumed backfills change nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from playlens.operators.engagement import engagement_fact
from playlens.plans.engagement import read_beacons, read_catalog
from playlens.plans.refresh import FactStore, backfill, incremental_refresh, month_ranges, run_engagement_job
from playlens.schemas import ENGAGEMENT_FACT_COLUMNS, PLAYBACK_BEACON

STAMP = dt.datetime(2026, 5, 6, tzinfo=dt.timezone.utc)
VALUE_COLUMNS = [c for c in ENGAGEMENT_FACT_COLUMNS if c != "processedAt"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*VALUE_COLUMNS).collect())


def _full_until(spark, data_dir, received_to):
    beacons = read_beacons(spark, data_dir).filter(F.col("receivedAt") < F.lit(received_to).cast("timestamp"))
    return engagement_fact(beacons, read_catalog(spark, data_dir), STAMP)


def test_incremental_equals_full(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    store = os.path.join(scratch_dir, "store")
    cut = dt.datetime(2026, 4, 10, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    first = incremental_refresh(spark, data_dir, store, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), cut, STAMP - dt.timedelta(days=1))
    assert _rows(FactStore(spark, store).read(first)) == _rows(_full_until(spark, data_dir, cut))
    second = incremental_refresh(spark, data_dir, store, cut, end, STAMP)
    refreshed = FactStore(spark, store).read(second)
    assert _rows(refreshed) == _rows(_full_until(spark, data_dir, end))
    # one row per pair, and the snapshot read first is still intact
    assert refreshed.count() == refreshed.select("userId", "videoId").distinct().count()
    assert _rows(FactStore(spark, store).read(first)) == _rows(_full_until(spark, data_dir, cut))
    # replaying the batch is a no-op
    again = incremental_refresh(spark, data_dir, store, cut, end, STAMP)
    assert again.seq == second.seq


def test_untouched_pairs_keep_their_stamp(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    store = os.path.join(scratch_dir, "store")
    cut = dt.datetime(2026, 4, 25, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    incremental_refresh(spark, data_dir, store, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), cut, STAMP - dt.timedelta(days=1))
    incremental_refresh(spark, data_dir, store, cut, end, STAMP)
    stamps = {r[0] for r in FactStore(spark, store).read().select(F.unix_micros("processedAt")).distinct().collect()}
    assert len(stamps) == 2


def test_backfill_resumes_and_repeats(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    ranges = month_ranges(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc))
    assert [r[0].month for r in ranges] == [3, 4, 5]
    store = os.path.join(scratch_dir, "store")
    backfill(spark, data_dir, store, ranges[:1], STAMP)  # stopped after the first month
    backfill(spark, data_dir, store, ranges, STAMP)  # resumed
    backfill(spark, data_dir, store, ranges, STAMP)  # repeated
    result = FactStore(spark, store).read()
    assert _rows(result) == _rows(_full_until(spark, data_dir, ranges[-1][1]))
    assert len(FactStore(spark, store).commits()) == 3


def test_gate_withholds_or_publishes(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    store = os.path.join(scratch_dir, "store")
    gate, snapshot = run_engagement_job(spark, data_dir, store, STAMP)
    latest = FactStore(spark, store).latest()
    if gate["passed"]:
        assert latest is not None and latest.snapshot == snapshot
        assert spark.table("engagement_fact").count() == gate["rowCount"]
    else:
        assert snapshot is None and latest is None
    written = spark.read.parquet(os.path.join(store, "snapshots", "00000000"))
    assert "firstWatchDay" in written.columns


def _beacons(spark, rows):
    """Made-up beacons of one-minute views: (day of March, viewer, video, day of arrival)."""
    out = []
    for day, viewer, video, arrived in rows:
        begin = dt.datetime(2026, 3, day, 8, tzinfo=dt.timezone.utc)
        received = dt.datetime(2026, 3, arrived, 9, tzinfo=dt.timezone.utc)
        for name, second in (("video_play", 0), ("video_pause", 60)):
            out.append((begin + dt.timedelta(seconds=second), viewer, f"{viewer}-{day}", video, name, float(second), None, received))
    return spark.createDataFrame(out, PLAYBACK_BEACON)


def test_refresh_writes_touched_days_only(spark, small_dir, scratch_dir):
    """Ann's late event moves her from day 5 to day 2, Bob watches on; Cid's and Dee's days keep their files."""
    day = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in range(1, 20)]
    views = [(5, "ann", "v", 5), (3, "bob", "v", 3), (4, "cid", "v", 4), (6, "dee", "v", 6), (2, "ann", "v", 10), (10, "bob", "v", 10)]
    data, root = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "store")
    _beacons(spark, views).write.parquet(f"{data}/playback_events.parquet")
    spark.read.parquet(os.path.join(small_dir, "video_catalog.parquet")).write.parquet(f"{data}/video_catalog.parquet")
    store = FactStore(spark, root)
    first = incremental_refresh(spark, data, root, day[0], day[8], STAMP)
    second = incremental_refresh(spark, data, root, day[8], day[12], STAMP)
    before, after = store.day_folders(first), store.day_folders(second)
    assert sorted(before) == ["2026-03-03", "2026-03-04", "2026-03-05", "2026-03-06"]
    assert sorted(after) == ["2026-03-02", "2026-03-03", "2026-03-04", "2026-03-06"]
    assert {d for d in after if after[d] == before.get(d)} == {"2026-03-04", "2026-03-06"}
    assert sorted(os.listdir(second.snapshot))[-2:] == ["firstWatchDay=2026-03-02", "firstWatchDay=2026-03-03"]
    assert _rows(store.read()) == _rows(_full_until(spark, data, day[12]))

    third = incremental_refresh(spark, data, root, day[12], day[15], STAMP)  # nothing arrived
    assert store.day_folders(third) == after and _rows(store.read(third)) == _rows(store.read(second))
    gone = {f.rsplit("snapshots/")[-1] for f in store.superseded_folders(keep=2)}
    published = {} if store.published() is None else store.day_folders(store.published())
    assert gone == {before[d].removeprefix("snapshots/") for d in ("2026-03-03", "2026-03-05") if before[d] not in published.values()}
    assert _rows(store.read(first)) == _rows(_full_until(spark, data, day[8]))


def test_small_refresh_filters_the_history_once(spark, small_dir, scratch_dir, monkeypatch):
    """Few refreshed pairs are sent to the history, which is filtered where it is read, and only once."""
    replace, plans = FactStore.replace_pairs, []

    def noted(store, touched, recomputed, **record):
        recomputed.collect()
        plans.append(recomputed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0])
        return replace(store, touched, recomputed, **record)

    monkeypatch.setattr(FactStore, "replace_pairs", noted)
    cut, end = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc), dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    incremental_refresh(spark, small_dir, scratch_dir, cut, cut, STAMP)
    incremental_refresh(spark, small_dir, scratch_dir, cut, end, STAMP)
    assert [plan.count("LeftSemi") for plan in plans] == [0, 1]


def test_refresh_with_odd_rows(spark, small_dir, scratch_dir):
    """Made-up odd arrivals: Ann's view comes twice, Bob's second one has no position, one row has no viewer and one no arrival."""
    data, root = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "store")
    day = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in range(1, 20)]
    views = _beacons(spark, [(2, "ann", "v", 2), (2, "ann", "v", 10), (9, "ann", "v", 10), (3, "bob", "v", 3), (10, "eve", "v", 10)])
    bad = _beacons(spark, [(10, "bob", "v", 10)]).withColumn("currentTime", F.lit(None).cast("double"))
    nobody = _beacons(spark, [(10, "x", "v", 10)]).withColumn("userId", F.lit(None).cast("string"))
    never = _beacons(spark, [(10, "ann", "v", 10)]).withColumn("receivedAt", F.lit(None).cast("timestamp"))
    views.unionByName(bad).unionByName(nobody).unionByName(never).write.parquet(f"{data}/playback_events.parquet")
    spark.read.parquet(os.path.join(small_dir, "video_catalog.parquet")).write.parquet(f"{data}/video_catalog.parquet")
    incremental_refresh(spark, data, root, day[0], day[8], STAMP - dt.timedelta(days=1))
    incremental_refresh(spark, data, root, day[8], day[12], STAMP)
    fact = FactStore(spark, root).read()
    assert _rows(fact) == _rows(_full_until(spark, data, day[12]))
    renewed = fact.where(F.col("processedAt") == F.lit(STAMP))
    assert sorted(r["userId"] for r in renewed.collect()) == ["ann", "eve"]


def test_first_fact_is_stored_without_a_copy(spark, small_dir, scratch_dir, monkeypatch):
    """An empty store has nothing to compare with, so its first fact isn't kept in memory beside the files."""
    write, cached = FactStore.write_snapshot, []

    def noted(store, fact):
        cached.append("InMemoryTableScan" in fact._jdf.queryExecution().executedPlan().toString())
        return write(store, fact)

    monkeypatch.setattr(FactStore, "write_snapshot", noted)
    commit = incremental_refresh(spark, small_dir, scratch_dir, STAMP, STAMP, STAMP)
    store = FactStore(spark, scratch_dir)
    assert cached == [False]
    assert _rows(store.read()) == _rows(_full_until(spark, small_dir, STAMP))
    folders = sorted(f for f in os.listdir(commit.snapshot) if f.startswith("firstWatchDay="))
    assert sorted(store.day_folders(commit).values()) == [f"snapshots/00000000/{f}" for f in folders]
