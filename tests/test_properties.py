"""Properties of the engagement fact on random made-up sessions."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playlens.operators.engagement import user_video_metrics
from playlens.operators.playback import annotate_events, clustered_events
from playlens.schemas import PLAYBACK_EVENT

BASE = dt.datetime(2026, 3, 1, 8, 0, tzinfo=dt.timezone.utc)
NAMES = ["video_play", "video_pause", "video_resume", "video_ended"]

# one made-up event: (session, seconds after base, event name, whole-second position)
event = st.tuples(st.integers(0, 2), st.integers(0, 20_000), st.sampled_from(NAMES), st.integers(0, 900))


def _frame(spark, events):
    rows = [
        (BASE + dt.timedelta(seconds=t), "u", f"s{sess}", "v", name, float(pos))
        for sess, t, name, pos in events
    ]
    return spark.createDataFrame(rows, PLAYBACK_EVENT)


def _metrics(df, coverage="exact"):
    return user_video_metrics(annotate_events(clustered_events(df, seconds=600)), coverage).collect()


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=25), st.randoms())
def test_order_and_repeats_change_nothing(spark, events, rnd):
    shuffled = list(events) + [rnd.choice(events) for _ in range(3)]
    random.Random(rnd.random()).shuffle(shuffled)
    assert _metrics(_frame(spark, events)) == _metrics(_frame(spark, shuffled))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=25))
def test_coverage_bounds_and_whole_seconds(spark, events):
    df = _frame(spark, events)
    exact = _metrics(df)
    whole = _metrics(df, "discrete")
    assert len(exact) == len(whole) == 1
    e, w = exact[0], whole[0]
    if e.totalUniqueSecondsWatched is not None:
        assert e.totalUniqueSecondsWatched <= e.totalWatchTime + 1e-9
        assert e.totalUniqueSecondsWatched <= e.maxPositionReached + 1e-9
        # on whole-second positions the whole-second measure equals the exact union
        assert w.totalUniqueSecondsWatched == e.totalUniqueSecondsWatched
    else:
        assert e.totalWatchTime == 0
