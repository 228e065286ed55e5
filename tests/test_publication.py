"""Reports over a stored fact, and the nightly run's publication by catalog name."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from playlens.operators import reports as operators
from playlens.plans import nightly, reports
from playlens.plans.engagement import user_video_engagement
from playlens.plans.refresh import FactStore
from playlens.rules import Rules

STAMP = dt.datetime(2026, 5, 6, tzinfo=dt.timezone.utc)


@pytest.fixture()
def fact(spark, small_dir):
    return user_video_engagement(spark, small_dir)


def test_reports_read_the_published_fact_only(spark, small_dir, scratch_dir, fact):
    store = FactStore(spark, os.path.join(scratch_dir, "store"))
    store.commit(store.write_snapshot(fact), processed_at=STAMP, rules=Rules(ok_share_target=0.0))
    store.commit(store.write_snapshot(fact.limit(3)), processed_at=STAMP, rules=Rules(ok_share_target=100.0))
    got = reports.tier_distribution(spark, small_dir, store=store.root)
    assert not any("playback_events" in f for f in got.inputFiles())
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, operators.tier_distribution(fact).collect()))


def test_freshness_reports_a_stale_store(spark, small_dir, scratch_dir, fact):
    store = FactStore(spark, os.path.join(scratch_dir, "store"))
    with pytest.raises(ValueError):
        reports.data_freshness(spark, small_dir, store=store.root)
    store.commit(store.write_snapshot(fact), processed_at=STAMP, rules=Rules(ok_share_target=0.0))
    ages = [reports.data_freshness(spark, small_dir, STAMP + dt.timedelta(hours=h), store.root).first() for h in (24, 25)]
    assert [(a.hoursAgo, a.isStale) for a in ages] == [(24, False), (25, True)]


def test_nightly_run_keeps_the_last_publication_that_passed(spark, small_dir, scratch_dir, fact):
    for name in ("night_source", "night_target"):
        spark.sql(f"CREATE DATABASE {name} LOCATION '{os.path.join(scratch_dir, name)}'")
    nightly.register_tables(spark, small_dir, "night_source")

    def run(stamp, share):
        rows = nightly.publish_engagement(spark, "night_source", "night_target", stamp, share).collect()
        return {r.objectName: r.rowCount for r in rows}, {r.published for r in rows}

    sizes, published = run(STAMP, 100.0)
    assert published == {False} and len(sizes) == 8 and sizes["user_video_engagement"] == fact.count()
    assert spark.table("night_target.user_video_engagement").count() == 0
    assert run(STAMP, 0.0) == (sizes, {True})
    assert run(STAMP, 0.0) == (sizes, {True})
    assert spark.table("night_target.runs").count() == 2
    assert run(STAMP + dt.timedelta(days=1), 100.0) == (sizes, {False})
    other = spark.newSession()  # views outlive the session that made them
    assert {r[0] for r in other.sql("SELECT DISTINCT unix_micros(processedAt) FROM night_target.user_video_engagement").collect()} == {
        int(STAMP.timestamp()) * 1_000_000
    }
    got = other.table("night_target.tier_distribution").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, operators.tier_distribution(fact).collect()))
