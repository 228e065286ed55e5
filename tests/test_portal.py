"""Portal ingest, privacy, retention and export on invented rows and on the small tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from playlens.operators import portal, privacy
from playlens.plans import portal as jobs
from playlens.schemas import PORTAL_EVENT

T0 = dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc)


def _event(event_id, **over):
    # made-up portal event for the test
    row = {
        "event_id": event_id, "event_type": "click", "timestamp": T0, "session_id": "s1", "resource_id": "/docs/a.pdf",
        "resource_name": "A", "resource_type": "document", "resource_category": "hr", "device_type": "desktop",
        "device_os": "linux", "browser": "firefox", "user_department": "d1", "user_role": "r1", "referrer_url": None,
        "search_query": None, "event_status": "success", "error_message": None, "file_size": None,
        "download_duration": None, "visitor_id": "v1", "language": "en", "received_at": T0 + dt.timedelta(seconds=1),
    }
    row.update(over)
    return tuple(row[f.name] for f in PORTAL_EVENT.fields)


def test_ingest_rules(spark):
    rows = [
        _event("e1"),
        _event("e1", received_at=T0 + dt.timedelta(hours=3)),  # repeated delivery
        _event("e2", event_type="Click"),  # invalid enum
        _event("e3", device_type="smart-tv"),
        _event("e4", session_id=None),
        _event("e5", resource_id="/x"), _event("e5", resource_id="/y"),  # conflicting id
        _event("e6", event_type="download", file_size=-1),
    ]
    raw = spark.createDataFrame(rows, PORTAL_EVENT)
    clean = portal.clean_portal_events(raw)
    got = {r.event_id: r for r in clean.collect()}
    assert set(got) == {"e1", "e6"}
    assert got["e1"].received_at.replace(tzinfo=None) == (T0 + dt.timedelta(seconds=1)).replace(tzinfo=None)
    reasons = {(r.event_id, r.reason) for r in portal.quarantined_portal_events(raw).collect()}
    assert ("e2", "invalid_event_type") in reasons and ("e3", "invalid_device_type") in reasons
    assert ("e4", "missing_session_id") in reasons and ("e5", "conflicting_event_id") in reasons


def test_ingest_store_is_rerunnable(spark, small_dir, scratch_dir):
    target, quarantine = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "quarantine")
    first = jobs.store_portal_events(spark, small_dir, target, quarantine).count()
    second = jobs.store_portal_events(spark, small_dir, target, quarantine).count()
    assert first == second == jobs.portal_event_ingest(spark, small_dir).count()
    assert spark.read.parquet(quarantine).filter(F.col("reason").isNull()).count() == 0


def test_pseudonymize_keeps_distinct_counts(spark, small_dir):
    clean = jobs.portal_event_ingest(spark, small_dir)
    hashed = jobs.pseudonymize_portal_events(spark, small_dir, salt="pepper")
    assert "search_query" not in hashed.columns
    assert hashed.select("visitor_id").distinct().count() == clean.select("visitor_id").distinct().count()
    assert hashed.select("session_id").distinct().count() == clean.select("session_id").distinct().count()
    sample = hashed.join(clean.select("event_id", F.col("visitor_id").alias("raw")), "event_id").first()
    import hashlib

    assert sample.visitor_id == hashlib.sha256(("pepper" + sample.raw).encode()).hexdigest()


def test_small_groups_are_pooled(spark):
    # made-up departments: big has 5 people, two small ones 2 and 3 people, tiny one 1 person
    rows = []
    for i in range(5):
        rows.append(_event(f"b{i}", visitor_id=f"pb{i}", user_department="big"))
    for i in range(2):
        rows.append(_event(f"s{i}", visitor_id=f"ps{i}", user_department="small1"))
    for i in range(3):
        rows.append(_event(f"t{i}", visitor_id=f"pt{i}", user_department="small2"))
    out = {r.event_id: r.user_department for r in privacy.suppress_small_groups(spark.createDataFrame(rows, PORTAL_EVENT)).collect()}
    assert out["b0"] == "big" and out["s0"] == "Other" and out["t2"] == "Other"
    only_small = [r for r in rows if not r[0].startswith(("b", "t"))]
    out2 = {r.event_id: r.user_department for r in privacy.suppress_small_groups(spark.createDataFrame(only_small, PORTAL_EVENT)).collect()}
    assert set(out2.values()) == {None}


def test_retention_moves_and_restores(spark, scratch_dir):
    as_of = dt.datetime(2028, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        _event("live", timestamp=as_of - dt.timedelta(days=10)),
        _event("arch", timestamp=as_of - dt.timedelta(days=400), search_query='a "quoted", text'),
        _event("gone", timestamp=as_of - dt.timedelta(days=800)),
    ]
    store = os.path.join(scratch_dir, "live")
    spark.createDataFrame(rows, PORTAL_EVENT).write.parquet(store)
    live, archive = jobs.enforce_retention(spark, store, None, as_of)
    assert [r.event_id for r in spark.read.parquet(live).collect()] == ["live"]
    restored = jobs.restore_archive(spark, archive)
    assert [r.event_id for r in restored.collect()] == ["arch"]
    assert restored.first().search_query == 'a "quoted", text'
    live2, archive2 = jobs.enforce_retention(spark, live, archive, as_of, new_live_store=live + "_2", new_archive_store=archive + "_2")
    assert spark.read.parquet(live2).count() == 1 and jobs.restore_archive(spark, archive2).count() == 1


@pytest.mark.parametrize("fmt", ["json", "csv", "xml"])
def test_export_round_trip(spark, scratch_dir, fmt):
    # made-up text with quotes, commas, new lines, non-Latin letters and empty strings
    rows = [
        _event("x1", search_query='say "hi", then\nleave', resource_name="Zürich – 東京"),
        _event("x2", search_query=None, resource_name="", timestamp=T0 + dt.timedelta(microseconds=123456)),
        _event("x3", file_size=12345678901, event_type="download"),
        _event("x4", search_query="  outer blanks\t", resource_name=" ", error_message="a\r\nb <c> & \\d"),
        _event("x5", search_query="\\N", resource_name="\x01\x00 \U0001f600 \x85\ufffe", error_message="\\u0041 \\\\u000D \\"),
    ]
    df = spark.createDataFrame(rows, PORTAL_EVENT)
    target = os.path.join(scratch_dir, f"export_{fmt}")
    jobs.write_export(df, target, fmt)
    back = jobs.read_export(spark, target, fmt).select(*[f.name for f in PORTAL_EVENT.fields])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("bucket_seconds", [1, 60, 1800])
def test_sessionize_is_independent_of_bucket_width(spark, small_dir, bucket_seconds):
    clean = jobs.portal_event_ingest(spark, small_dir)
    whole = portal.sessionize(clean, bucket_seconds=10**9)
    split = portal.sessionize(clean, bucket_seconds=bucket_seconds)
    assert whole.count() == split.count()
    assert whole.exceptAll(split).count() == 0


def test_sessionize_splits_on_gaps_over_the_limit(spark):
    # made-up session: gaps of 10 min, exactly 30 min, then 31 min
    times = [T0, T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(minutes=40), T0 + dt.timedelta(minutes=71)]
    rows = [_event(f"g{i}", timestamp=t) for i, t in enumerate(times)]
    visits = sorted((r.visitSeq, r.events) for r in portal.sessionize(spark.createDataFrame(rows, PORTAL_EVENT), bucket_seconds=600).collect())
    assert visits == [(1, 3), (2, 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fmt", ["json", "csv", "xml"])
def test_exported_tables_come_back_equal(spark, data_root, scratch_dir, scale, fmt):
    data_dir = os.path.join(data_root, scale)
    target = os.path.join(scratch_dir, fmt)
    jobs.bulk_export(spark, data_dir, fmt=fmt, target=target)
    events = jobs.portal_event_ingest(spark, data_dir)
    back = jobs.read_export(spark, target, fmt).select(*events.columns)
    assert back.count() == events.count() > 0
    assert back.exceptAll(events).count() == 0


def test_retention_days_ignore_clock_changes(spark):
    # made-up events around a limit of 28 days that spans a change to summer time in New York
    as_of = dt.datetime(2026, 3, 20, 12, tzinfo=dt.timezone.utc)
    limit = as_of - dt.timedelta(days=28)
    rows = [_event("in", timestamp=limit), _event("out", timestamp=limit - dt.timedelta(seconds=1))]
    events = spark.createDataFrame(rows, PORTAL_EVENT)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        tiers = {r.event_id: r.tier for r in events.select("event_id", portal.lifecycle_tier(as_of, 28).alias("tier")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tiers == {"in": "live", "out": "archived"}
