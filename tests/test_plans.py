"""Physical plan shape of the engagement job: one shuffle of the events, no Python, pushed-down scans."""

from __future__ import annotations

from datetime import datetime

import re

from playlens.plans import engagement


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_events_are_shuffled_once(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(engagement.user_video_engagement(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # raw events: scanned once, then moved once, as sets for each session and time bucket in which repeats are collapsed
    assert len(re.findall(r"FileScan parquet \[timestamp", plan)) == 1, plan
    lines = plan.splitlines()
    raw = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "ReusedExchange" not in line and "_bucket" in line]
    assert len(raw) == 1 and "REPARTITION_BY_COL" not in plan, plan
    assert all(k in lines[raw[0]] for k in ("userId", "videoId", "sessionId", "_bucket"))
    assert "partial_collect_set" in lines[raw[0] + 1], plan
    # every other exchange of the playback side moves partially aggregated rows
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and "REPARTITION_BY_COL" not in line and "ReusedExchange" not in line:
            below = "\n".join(lines[i + 1 : i + 4])
            assert "Aggregate" in below or "Window" in below or "Filter" in below or "ReusedExchange" in below, below


def test_no_python_in_the_fact(spark, small_dir):
    plan = _plan(engagement.user_video_engagement(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(engagement.valid_playback_events(spark, small_dir))
    read_schema = re.search(r"ReadSchema: struct<([^>\]]*)", plan).group(1)
    assert "receivedAt" not in read_schema and "playbackRate" not in read_schema


def test_range_filter_reaches_the_scan(spark, small_dir):
    df = engagement.engagement_for_range(spark, small_dir, "2026-04-01 00:00:00", "2026-04-08 00:00:00")
    plan = _plan(df)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(timestamp", plan), plan


def _rows_moved(node):
    """Rows that the exchanges of an executed plan wrote."""
    written = node.metrics().get("shuffleRecordsWritten")
    return (written.get().value() if written.isDefined() else 0) + sum(_rows_moved(node.children().apply(i)) for i in range(node.children().size()))


def _exchanges(df):
    return _plan(df).count("Exchange hashpartitioning")


def test_events_of_a_session_move_once(spark):
    from playlens.operators.playback import clustered_events
    from playlens.schemas import PLAYBACK_EVENT

    rows = [(datetime(2026, 3, 1, 10, 0, i % 7), f"u{i % 300}", "s", "v", "video_play", -0.0 if i % 2 else 0.0) for i in range(6000)]
    events = spark.createDataFrame(rows, "timestamp timestamp, userId string, sessionId string, videoId string, eventName string, currentTime double")
    kept = clustered_events(events.repartition(3))
    assert kept.count() == len({(t, u) for t, u, *_ in rows})
    assert _exchanges(clustered_events(spark.createDataFrame([], PLAYBACK_EVENT))) == 1


def test_bursts_are_measured_where_their_session_is_ordered(spark):
    from playlens.schemas import PLAYBACK_EVENT
    from playlens.streaming.feeds import burst_metrics

    assert _exchanges(burst_metrics(spark.createDataFrame([], PLAYBACK_EVENT), 3600)) == 1
