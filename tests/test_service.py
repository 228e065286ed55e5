"""Audience peaks, journeys across devices, feed latency, search outcomes and viewer lookups, worked out by hand on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from playlens.operators.engagement import user_video_metrics
from playlens.operators.playback import ANNOTATED_COLUMNS, annotate_events, clustered_events
from playlens.operators.portal import summary_cards
from playlens.operators.searches import search_outcomes
from playlens.operators.service import feed_latency, peak_concurrent_viewers
from playlens.plans.engagement import user_video_engagement
from playlens.plans.refresh import FactStore


def _at(hour, minute=0, second=0.0, day=2):
    return dt.datetime(2026, 3, day, hour, minute) + dt.timedelta(seconds=second)


def test_one_viewer_on_two_devices_counts_once(spark):
    rows = [
        ("ann", "a", _at(9), _at(10)),
        ("ann", "a", _at(9, 30), _at(11, 30)),
        ("ann", "b", _at(9, 45), _at(9, 50)),
        ("bob", "a", _at(11, 30), _at(12)),  # starts as ann stops
        ("cy", "b", _at(9, 49), _at(9, 49)),  # no time at all
        ("cy", "b", _at(23, 50), _at(0, 10, day=3)),
        ("dee", "b", _at(23, 59), _at(0, 5, day=3)),
    ]
    segments = spark.createDataFrame(rows + rows[:2], "userId string, videoId string, startTimestamp timestamp, endTimestamp timestamp")
    day, next_day = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    assert {tuple(r) for r in peak_concurrent_viewers(segments).collect()} == {
        (day, "a", 1, _at(9)),
        (day, "b", 2, _at(23, 59)),
        (day, None, 2, _at(23, 59)),
        (next_day, "b", 2, _at(0, day=3)),
        (next_day, None, 2, _at(0, day=3)),
    }
    assert peak_concurrent_viewers(segments.limit(0)).count() == 0


def test_latency_percentiles_occur(spark):
    late = [-1.5, 0.25, 0.25, 3.0, 61.0, 7200.0, None]
    rows = [("web", _at(9), None if x is None else _at(9, second=x)) for x in late] + [("web", None, _at(9)), ("app", _at(9), _at(9))]
    got = {r["feed"]: tuple(r)[2:] for r in feed_latency(spark.createDataFrame(rows, "feed string, timestamp timestamp, received timestamp")).collect()}
    assert got == {"web": (7, 1, 0.25, 7200.0, 7200.0, 7200.0), "app": (1, 0, 0.0, 0.0, 0.0, 0.0)}


def test_search_outcomes(spark):
    asked = [
        ("1", _at(9), "s", "Travel  Policy"),
        ("2", _at(9, 10), "s", " travel policy"),
        ("3", _at(9, 39), "s", "pay"),  # in the next span of 30 minutes
        ("4", _at(10, 9), "s", None),  # exactly 30 minutes later
        ("5", _at(10, 40), "s", ""),
        ("6", _at(9), None, "pay"),
        ("7", None, "s", "pay"),
        ("8", _at(9), "t", "pay"),
    ]
    searches = spark.createDataFrame(asked + asked[:1], "search_id string, timestamp timestamp, session_id string, search_query string")
    searches = searches.withColumns({"visitor_id": F.lit("v"), "result_count": F.lit(1)})
    visits = [("e1", _at(9, 5), "s", "TRAVEL POLICY", "/a"), ("e2", _at(9, 40), "s", "travel policy", "/b"), ("e3", _at(9, 31), "t", "pay", "/c"), ("e4", _at(9, 41), "s", " ", "/d")]
    events = spark.createDataFrame(visits, "event_id string, timestamp timestamp, session_id string, search_query string, resource_id string")
    got = {r["search_id"]: tuple(r)[1:] for r in search_outcomes(searches, events).collect()}
    assert got == {
        "1": ("travel policy", "opened", "/a", 300.0),
        "2": ("travel policy", "opened", "/b", 1800.0),
        "3": ("pay", "retried", None, None),
        "4": (None, "abandoned", None, None),
        "5": (None, "abandoned", None, None),
        "6": ("pay", "abandoned", None, None),
        "7": ("pay", "abandoned", None, None),
        "8": ("pay", "abandoned", None, None),
    }


def test_a_busy_pair_is_spread(spark):
    """Twenty thousand sessions of one viewer and video: one row, from many tasks."""
    n = 20_000
    beacons = spark.range(2 * n).select(
        F.timestamp_seconds(F.lit(1772400000) + F.expr("id div 2 * 60 + id % 2 * 30")).alias("timestamp"),
        F.lit("u").alias("userId"),
        F.expr("concat('s', id div 2)").alias("sessionId"),
        F.lit("v").alias("videoId"),
        F.expr("if(id % 2 = 0, 'video_play', 'video_pause')").alias("eventName"),
        F.expr("id div 2 % 3000 + id % 2 * 20D").alias("currentTime"),
    )
    metrics = user_video_metrics(annotate_events(clustered_events(beacons)).select(*ANNOTATED_COLUMNS))
    row = metrics.first()
    assert (row.sessionCount, row.totalWatchTime, row.totalUniqueSecondsWatched) == (n, 20.0 * n, 3019.0)
    plan = metrics._jdf.queryExecution().executedPlan().toString()
    assert "partial_count(" in plan.split("Window")[0]  # sessions are counted before they meet


def test_lookup_reads_few_rows(spark, small_dir, scratch_dir):
    row = user_video_engagement(spark, small_dir).limit(1)
    many = spark.range(200_000).select(F.format_string("user%07d", "id").alias("userId")).join(F.broadcast(row.drop("userId")))
    store = FactStore(spark, os.path.join(scratch_dir, "store"))
    found = spark.read.parquet(store.write_snapshot(many)).where("userId = 'user0123456'")
    plan = found._jdf.queryExecution().executedPlan()
    assert plan.executeCollect().__len__() == 1
    while plan.children().size():
        plan = plan.children().head()
    assert plan.metrics().get("numOutputRows").get().value() <= 20_000


def test_summary_cards_break_ties_and_stand_on_an_empty_day(spark):
    rows = [(_at(9), "ann", "/b", "pay"), (_at(10), "ann", "/b", None), (_at(11), "bob", "/a", None), (_at(12), None, "/a", "pay"), (_at(9, day=3), "cy", "/c", "pay")]
    events = spark.createDataFrame(rows, "timestamp timestamp, visitor_id string, resource_id string, resource_category string")
    cards = [tuple(summary_cards(events, dt.date(2026, 3, d)).first())[1:] for d in (2, 9)]
    assert cards == [(4, 2, "/a", None), (0, 0, None, None)]
