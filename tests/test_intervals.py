"""Interval coverage, merging and closing-event rules on small hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlens.operators.engagement import user_video_metrics
from playlens.operators.intervals import merge_intervals, union_length, unique_seconds_discrete
from playlens.operators.playback import annotate_events, valid_playback_events, watch_segments
from playlens.schemas import PLAYBACK_EVENT

UNION_CASES = [
    ([(5, 17)], 12),
    ([(12, 21), (3, 9), (8, 14)], 18),
    ([(40, 55), (0, 10), (10, 25)], 40),
    ([(2, 90), (15, 16), (60, 89)], 88),
    ([(7, 19), (7, 19), (7, 19)], 12),
    ([(0.5, 4.25), (4, 6.5), (700, 1300)], 606),
]


@pytest.mark.parametrize("intervals,expected", UNION_CASES)
def test_union_length(spark, intervals, expected):
    df = spark.createDataFrame([("k", float(a), float(b)) for a, b in intervals], "key string, segmentStart double, segmentEnd double")
    assert union_length(df, ["key"]).first().uniqueSeconds == pytest.approx(expected)


@pytest.mark.parametrize("intervals,expected", UNION_CASES)
def test_merged_lengths_add_up_to_union(spark, intervals, expected):
    df = spark.createDataFrame(
        [("u", "v", float(a), float(b)) for a, b in intervals], "userId string, videoId string, segmentStart double, segmentEnd double"
    )
    merged = merge_intervals(df).collect()
    assert sum(r.mergedEnd - r.mergedStart for r in merged) == pytest.approx(expected)
    assert sum(r.segmentCount for r in merged) == len(intervals)
    spans = sorted((r.mergedStart, r.mergedEnd) for r in merged)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_touching_intervals_merge(spark):
    df = spark.createDataFrame([("u", "v", 0.0, 30.0), ("u", "v", 30.0, 60.0)], "userId string, videoId string, segmentStart double, segmentEnd double")
    rows = merge_intervals(df).collect()
    assert [(r.mergedStart, r.mergedEnd, r.segmentCount) for r in rows] == [(0.0, 60.0, 2)]


def test_discrete_seconds(spark):
    rows = [("u", "v", 0.2, 0.8), ("u", "v", 1.5, 3.2), ("u", "v", 2.0, 4.0)]
    df = spark.createDataFrame(rows, "userId string, videoId string, segmentStart double, segmentEnd double")
    # whole seconds: 1.5-3.2 covers 1, 2; 2.0-4.0 covers 2, 3; 0.2-0.8 covers none
    assert unique_seconds_discrete(df).first().uniqueWholeSeconds == 3


BASE = dt.datetime(2024, 1, 15, 10, 0, tzinfo=dt.timezone.utc)

CLOSING_CASES = [
    ("play(12)", 0, 12),
    ("play(0) pause(75)", 75, 75),
    ("play(0) pause(75) resume(64)", 75, 75),
    ("play(20) pause(90) resume(55) pause(130)", 145, 130),
    ("play(0) pause(25) resume(140) pause(155) resume(400) ended(420)", 60, 420),
]
NAMES = {"play": "video_play", "pause": "video_pause", "resume": "video_resume", "ended": "video_ended"}


def _played_in_real_time(spec):
    """Events whose wall clock advances with the position, plus one second per event."""
    rows, clock = [], 0.0
    for i, token in enumerate(spec.split()):
        name, pos = token[:-1].split("(")
        pos = float(pos)
        if i:
            clock += max(pos - prev, 0) + 1
        prev = pos
        rows.append((BASE + dt.timedelta(seconds=clock), "u", "s", "v", NAMES[name], pos))
    return rows


@pytest.mark.parametrize("spec,watch,max_pos", CLOSING_CASES)
def test_closing_events(spark, spec, watch, max_pos):
    events = spark.createDataFrame(_played_in_real_time(spec), PLAYBACK_EVENT)
    row = user_video_metrics(annotate_events(valid_playback_events(events))).first()
    assert row.totalWatchTime == pytest.approx(watch)
    assert row.maxPositionReached == pytest.approx(max_pos)


def test_invalid_rows_are_dropped(spark):
    # made-up rows, each broken in one way
    t = BASE
    rows = [
        (t, "u", "s", "v", "video_play", 0.0),
        (None, "u", "s", "v", "video_pause", 10.0),
        (t, None, "s", "v", "video_pause", 10.0),
        (t, "u", None, "v", "video_pause", 10.0),
        (t, "u", "s", None, "video_pause", 10.0),
        (t, "u", "s", "v", "video_pause", None),
        (t, "u", "s", "v", "video_pause", float("nan")),
        (t, "u", "s", "v", "video_pause", float("inf")),
        (t, "u", "s", "v", "video_pause", -1.0),
        (t, "u", "s", "v", "VIDEO_PAUSE", 10.0),
        (t, "u", "s", "v", " video_pause", 10.0),
        (t, "u", "s", "v", "heartbeat", 10.0),
        (t, "u", "s", "v", "video_play", 0.0),
    ]
    out = valid_playback_events(spark.createDataFrame(rows, PLAYBACK_EVENT)).collect()
    assert len(out) == 1 and out[0].eventName == "video_play"


def test_order_and_repeats_do_not_matter(spark):
    spec = "play(0) pause(30) resume(30) pause(120) resume(110) pause(150) ended(200)"
    rows = _played_in_real_time(spec)
    a = spark.createDataFrame(rows, PLAYBACK_EVENT)
    b = spark.createDataFrame(list(reversed(rows)) + rows[:3], PLAYBACK_EVENT)
    ra = user_video_metrics(annotate_events(valid_playback_events(a))).first().asDict()
    rb = user_video_metrics(annotate_events(valid_playback_events(b))).first().asDict()
    assert ra == rb


def test_coverage_never_exceeds_watch_time(spark, small_dir):
    from playlens.plans.engagement import user_video_metrics as job

    bad = job(spark, small_dir).filter(F.col("totalUniqueSecondsWatched") > F.col("totalWatchTime") + 1e-6).count()
    assert bad == 0


def test_segments_are_half_open_and_positive(spark, small_dir):
    from playlens.plans.engagement import annotated_events

    seg = watch_segments(annotated_events(spark, small_dir))
    assert seg.filter(F.col("segmentEnd") <= F.col("segmentStart")).count() == 0


@pytest.mark.parametrize("bucket_seconds", [1, 7, 600, 86400 * 400])
def test_bucketed_ordering_equals_whole_session_window(spark, small_dir, bucket_seconds):
    from playlens.operators.playback import EVENT_COLUMNS, clustered_events, session_order
    from playlens.plans.engagement import read_beacons

    beacons = read_beacons(spark, small_dir)
    got = annotate_events(clustered_events(beacons, seconds=bucket_seconds)).select(
        *EVENT_COLUMNS, "prevEvent", "prevTime", "prevTimestamp"
    )
    w = session_order()
    want = valid_playback_events(beacons).select(
        *EVENT_COLUMNS,
        F.lag("eventName").over(w).alias("prevEvent"),
        F.lag("currentTime").over(w).alias("prevTime"),
        F.lag("timestamp").over(w).alias("prevTimestamp"),
    )
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
