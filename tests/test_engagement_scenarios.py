"""End-to-end engagement rules on hand-built playback scenarios."""

from __future__ import annotations

import datetime as dt

import pytest

from playlens.operators.engagement import engagement_fact
from playlens.schemas import PLAYBACK_EVENT, VIDEO_CATALOG
from tests.scenarios import DURATIONS, FLAGS, expected_rows, scenario_rows

PROCESSED_AT = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(scenario_rows(), PLAYBACK_EVENT)


@pytest.fixture(scope="module")
def catalog(spark):
    published = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(v, f"Title {v}", d, False, "training", published) for v, d in DURATIONS.items()]
    return spark.createDataFrame(rows, VIDEO_CATALOG)


@pytest.fixture(scope="module")
def fact(events, catalog):
    return {(r.userId, r.videoId): r for r in engagement_fact(events, catalog, PROCESSED_AT).collect()}


@pytest.mark.parametrize("key", sorted(expected_rows()))
def test_scenario(fact, key):
    watch, unique, max_pos, sessions, completions, pauses, fwd, back, pct, score, tier, flag = expected_rows()[key]
    row = fact[key]
    assert row.totalWatchTime == pytest.approx(watch)
    if unique is None:
        assert row.totalUniqueSecondsWatched is None
    else:
        assert row.totalUniqueSecondsWatched == pytest.approx(unique)
    assert row.maxPositionReached == pytest.approx(max_pos)
    assert row.sessionCount == sessions
    assert row.completionCount == completions
    assert row.totalPauses == pauses
    assert row.totalForwardSkips == fwd
    assert row.totalBackwardSkips == back
    assert row.watchPercentage == pytest.approx(pct)
    assert row.engagementScore == pytest.approx(score)
    assert row.engagementTier == tier
    assert row.dataQualityFlag == FLAGS[flag]


def test_one_row_per_pair(fact):
    assert set(fact) == set(expected_rows())


def test_processed_at_is_stamped(fact):
    assert all(r.processedAt == PROCESSED_AT.replace(tzinfo=None) or r.processedAt.timestamp() == PROCESSED_AT.timestamp() for r in fact.values())
