"""Streams run to the end of their input agree with the batch jobs, also across restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from playlens.operators.playback import EVENT_COLUMNS
from playlens.plans import engagement, streams
from playlens.schemas import PLAYBACK_BEACON, PORTAL_EVENT
from playlens.streaming import feeds

FAR = 10 * 365 * 86400  # a lateness bound longer than any row's lag


def _split_by_arrival(spark, data_dir, table, arrival, folder, parts=4):
    """Copy a table into ``parts`` files in arrival order, as a feed would land."""
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(arrival)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(1, parts + 1)]


def test_clean_playback_equals_batch_with_long_delay(spark, small_dir, scratch_dir):
    got = streams.stream_clean_playback(spark, small_dir, delay_seconds=FAR, work_root=scratch_dir)
    want = engagement.valid_playback_events(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_clean_playback_over_several_batches_and_restart(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    parts = _split_by_arrival(spark, small_dir, "playback_events", "receivedAt", landing)
    feed = os.path.join(scratch_dir, "feed")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    # first two files arrive, the job stops, the rest arrive and the job restarts
    for p in parts[:2]:
        spark.read.parquet(p).write.mode("append").parquet(feed)
    feeds.start_clean_playback(feeds.stream_folder(spark, feed, PLAYBACK_BEACON, 1), out, ck, FAR).awaitTermination()
    for p in parts[2:]:
        spark.read.parquet(p).write.mode("append").parquet(feed)
    feeds.start_clean_playback(feeds.stream_folder(spark, feed, PLAYBACK_BEACON, 1), out, ck, FAR).awaitTermination()
    got = feeds.read_clean_playback(spark, out)
    want = engagement.valid_playback_events(spark, small_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_late_rows_are_dropped(spark, small_dir, scratch_dir):
    got = streams.stream_clean_playback(spark, small_dir, delay_seconds=600, work_root=scratch_dir)
    raw = spark.read.parquet(os.path.join(small_dir, "playback_events.parquet"))
    on_time = raw.filter(F.unix_micros("receivedAt") - F.unix_micros("timestamp") <= 600 * 1_000_000)
    # every kept event has an on-time copy, and every valid on-time event is kept
    assert got.exceptAll(on_time.select(*EVENT_COLUMNS).distinct()).count() == 0
    valid_on_time = engagement.valid_playback_events(spark, small_dir).join(on_time.select(*EVENT_COLUMNS), EVENT_COLUMNS, "left_semi")
    assert valid_on_time.exceptAll(got).count() == 0


def test_session_bursts_equal_batch_sessions_without_long_gaps(spark, small_dir, scratch_dir):
    got = streams.stream_session_metrics(spark, small_dir, gap_seconds=FAR, delay_seconds=FAR, work_root=scratch_dir)
    want = engagement.session_metrics(spark, small_dir)
    cols = ["userId", "videoId", "sessionId", "watchTime", "maxPosition", "completed", "pauseCount", "eventCount"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_stream_engagement_equals_batch(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    feed = os.path.join(scratch_dir, "feed")
    for p in _split_by_arrival(spark, small_dir, "playback_events", "receivedAt", landing, parts=3):
        spark.read.parquet(p).write.mode("append").parquet(feed)
    root = os.path.join(scratch_dir, "work")
    catalog = engagement.video_catalog_current(spark, small_dir)
    q = feeds.start_engagement(
        feeds.stream_folder(spark, feed, PLAYBACK_BEACON, 1), f"{root}/events", f"{root}/fact", catalog, f"{root}/ck", FAR
    )
    q.awaitTermination()
    from playlens.plans.refresh import FactStore

    got = FactStore(spark, f"{root}/fact").read()
    want = engagement.user_video_engagement(spark, small_dir)
    cols = ["userId", "videoId", "totalWatchTime", "totalUniqueSecondsWatched", "sessionCount", "engagementScore", "dataQualityFlag"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_portal_stream_keeps_first_row_per_event(spark, small_dir, scratch_dir):
    got = streams.stream_portal_clean(spark, small_dir, delay_seconds=FAR, work_root=scratch_dir)
    assert got.count() == got.select("event_id").distinct().count()
    raw = spark.read.schema(PORTAL_EVENT).parquet(os.path.join(small_dir, "portal_events.parquet"))
    first = raw.groupBy("event_id").agg(F.min("received_at").alias("received_at"))
    assert got.join(first, ["event_id", "received_at"], "left_anti").count() == 0


def test_live_activity_counts_every_clean_event(spark, small_dir, scratch_dir):
    windows = streams.stream_live_activity(spark, small_dir, delay_seconds=FAR, work_root=scratch_dir)
    clean = streams.stream_portal_clean(spark, small_dir, delay_seconds=FAR, work_root=os.path.join(scratch_dir, "c"))
    assert windows.agg(F.sum("events")).first()[0] == clean.count()
    assert windows.count() == windows.select("windowStart").distinct().count()


def _beacons(spark, rows):
    """Made-up beacons: (second of the event, viewer, name, position, second of arrival)."""

    def at(second):
        return dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)

    return spark.createDataFrame([(at(t), u, f"s-{u}", "v", n, float(p), None, at(r)) for t, u, n, p, r in rows], PLAYBACK_BEACON)


def _run_each(spark, batches, scratch_dir, start):
    """Land and process one micro-batch after another, with a restart before each."""
    feed = os.path.join(scratch_dir, "feed")
    for rows in batches:
        rows.coalesce(1).write.mode("append").parquet(feed)
        start(feeds.stream_folder(spark, feed, rows.schema, 1), os.path.join(scratch_dir, "ck")).awaitTermination()


def _odd_batches(spark):
    first = [(0, "ana", "video_play", 0, 90), (80, "ana", "video_pause", 80, 90)]
    fast = [(172_800, "fast", "video_play", 0, 95), (10, "bo", "video_play", 5, 95), (50, "bo", "video_pause", 45, 95)]
    same_arrival = [(20, "cy", "video_play", 0, 95), (45, "cy", "video_pause", 25, 95)]
    later = [(500, "dee", "video_play", 0, 560), (550, "dee", "video_pause", 50, 560)]
    return [_beacons(spark, rows) for rows in (first, first, fast, same_arrival, later)]


def test_sessions_survive_repeats_and_a_fast_clock(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    _run_each(spark, _odd_batches(spark), scratch_dir, lambda feed, ck: feeds.start_session_metrics(feed, out, ck))
    got = {r["userId"]: r["watchTime"] for r in feeds.read_session_metrics(spark, out).collect()}
    assert got == {"ana": 80, "bo": 40, "cy": 25, "dee": 50, "fast": 0}


def test_engagement_keeps_viewers_of_equal_arrival(spark, scratch_dir):
    from playlens.plans.refresh import FactStore

    store, events = os.path.join(scratch_dir, "fact"), os.path.join(scratch_dir, "events")
    _run_each(spark, _odd_batches(spark), scratch_dir, lambda feed, ck: feeds.start_engagement(feed, events, store, None, ck))
    got = {r["userId"]: r["totalWatchTime"] for r in FactStore(spark, store).read().collect()}
    assert got == {"ana": 80, "bo": 40, "cy": 25, "dee": 50, "fast": 0}


def test_each_burst_is_stored_once(spark, scratch_dir):
    """Made-up views with a gap of 100 s and a delay of 600 s: Eve pauses for long, and Fay's clock runs a day ahead."""
    eve = [(0, "eve", "video_play", 0, 5), (50, "eve", "video_pause", 50, 55)]
    more = [(120, "eve", "video_resume", 50, 125), (130, "eve", "video_pause", 60, 135), (86_400, "fay", "video_play", 0, 140)]
    again = [(1000, "eve", "video_play", 0, 1005), (1030, "eve", "video_pause", 30, 1035)]
    late = [(1080, "eve", "video_resume", 30, 1100), (1090, "eve", "video_pause", 40, 1100), (2000, "gil", "video_play", 0, 2000)]
    out = os.path.join(scratch_dir, "out")
    batches = [_beacons(spark, rows) for rows in (eve, more, again, again, late)]
    closed = []

    def start(feed, ck):
        query = feeds.start_session_metrics(feed, out, ck, gap_seconds=100)
        query.awaitTermination()
        closed.append(sorted((r["userId"], r["watchTime"]) for r in feeds.read_session_metrics(spark, out, 100, closed_only=True).collect()))
        return query

    _run_each(spark, batches, scratch_dir, start)
    assert closed == [[], [], [("eve", 60)], [("eve", 60)], [("eve", 40), ("eve", 60)]]
    assert {r["userId"] for r in spark.read.parquet(f"{out}/open/batch=4").collect()} == {"fay", "gil"}
    everything = [(r["userId"], r["watchTime"]) for r in feeds.read_session_metrics(spark, out, 100).collect()]
    assert sorted(everything) == [("eve", 40), ("eve", 60), ("fay", 0), ("gil", 0)]


def test_closed_windows_drop_their_state(spark, small_dir, scratch_dir):
    parts = _split_by_arrival(spark, small_dir, "portal_events", "received_at", os.path.join(scratch_dir, "parts"), parts=4)
    out = os.path.join(scratch_dir, "out")
    batches = [spark.read.schema(PORTAL_EVENT).parquet(p) for p in parts]
    _run_each(spark, batches, scratch_dir, lambda feed, ck: feeds.start_live_activity(feed, out, ck))
    events = feeds.in_windows(feeds.read_clean_portal(spark, f"{out}/events"), 30)
    assert sorted(map(tuple, feeds.read_live_activity(spark, out).collect())) == sorted(map(tuple, feeds.live_windows(events).collect()))
    assert spark.read.parquet(f"{out}/open/batch=3").count() < 0.05 * events.count()


def test_engagement_reads_each_arrival_twice(spark, scratch_dir, monkeypatch):
    """A micro-batch is read for its first and last arrival together, and once more to clean its rows."""
    handlers, reads = [], spark.sparkContext.accumulator(0)
    monkeypatch.setattr(feeds, "_start", lambda stream, handler, *rest: handlers.append(handler))

    def counted(position):
        reads.add(1)
        return position

    rows = _beacons(spark, [(0, "ana", "video_play", 0, 90), (80, "ana", "video_pause", 80, 90)])
    seen = F.udf(counted, "timestamp").asNondeterministic()
    batch = rows.withColumn("receivedAt", seen("receivedAt"))
    feeds.start_engagement(batch, f"{scratch_dir}/events", f"{scratch_dir}/fact", None, f"{scratch_dir}/ck")
    handlers[0](batch, 0)
    assert reads.value == 2 * 2
