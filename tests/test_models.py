"""Model quality on held-out rows, determinism, and approximate counts within their error bound."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from playlens.operators.models import churn_features, session_history_features
from playlens.plans import engagement, insights, portal


def _auc(df, score, label):
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(df.withColumn(label, F.col(label).cast("double")))


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_completion_model_beats_chance(spark, mid_dir):
    pred = insights.predict_completion(spark, mid_dir)
    labels = engagement.session_metrics(spark, mid_dir).select("userId", "videoId", "sessionId", "completed")
    scored = pred.join(labels, ["userId", "videoId", "sessionId"])
    assert scored.count() == pred.count() > 0
    assert pred.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert _auc(scored, "probability", "completed") >= 0.60


def test_completion_model_is_deterministic(spark, mid_dir):
    a = insights.predict_completion(spark, mid_dir)
    b = insights.predict_completion(spark, mid_dir)
    assert a.exceptAll(b).count() == 0


def test_churn_model_beats_chance(spark, mid_dir):
    pred = insights.predict_churn(spark, mid_dir)
    events = engagement.valid_playback_events(spark, mid_dir)
    cutoff = events.agg(F.max("timestamp") - F.expr("INTERVAL 30 DAYS")).first()[0]
    labels = churn_features(events, cutoff, 30).select("userId", "label")
    scored = pred.join(labels, "userId")
    assert scored.count() == pred.count() > 0
    assert _auc(scored, "churnProbability", "label") >= 0.60


def _within(approx, exact):
    return abs(approx - exact) <= max(0.06 * exact, 1)


def test_approx_daily_viewers_within_bound(spark, mid_dir):
    approx = {r.day: r.approxViewers for r in portal.approx_daily_unique_viewers(spark, mid_dir).collect()}
    from playlens.functions.timeutil import utc_date

    exact = {
        r.day: r.n
        for r in engagement.valid_playback_events(spark, mid_dir).groupBy(utc_date("timestamp").alias("day")).agg(F.countDistinct("userId").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(_within(approx[d], exact[d]) for d in exact)


def test_approx_resource_visitors_within_bound(spark, mid_dir):
    approx = {r.resource_id: r.approxVisitors for r in portal.approx_resource_visitors(spark, mid_dir).collect()}
    exact = {
        r.resource_id: r.n
        for r in portal.portal_event_ingest(spark, mid_dir).groupBy("resource_id").agg(F.countDistinct("visitor_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_viewer_history_equals_whole_timeline_sums(spark, data_root):
    from pyspark.sql import Window

    from playlens.operators.models import session_history_features

    sessions = engagement.session_metrics(spark, os.path.join(data_root, "sf0.001"))
    got = session_history_features(sessions).select("userId", "videoId", "sessionId", "userPriorSessions", "userPriorCompletions")
    starts = sessions.select("userId", "videoId", "sessionId", F.col("sessionStart").alias("t"), F.lit(1).alias("k"), F.lit(0).alias("e"), F.lit(0).alias("c"))
    ends = sessions.select("userId", "videoId", "sessionId", F.col("sessionEnd").alias("t"), F.lit(0).alias("k"), F.lit(1).alias("e"), F.col("completed").alias("c"))
    w = Window.partitionBy("userId").orderBy("t", F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    want = (
        starts.unionByName(ends)
        .select("userId", "videoId", "sessionId", "k", F.sum("e").over(w).alias("userPriorSessions"), F.sum("c").over(w).alias("userPriorCompletions"))
        .filter("k = 1")
        .drop("k")
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_video_history_leaves_out_sessions_not_yet_over(spark):
    # made-up sessions: the first crosses midnight and ends after the second has started
    rows = [
        ("a", "v", "s1", "2026-03-01 23:00:00", "2026-03-02 09:00:00", 1, 60.0),
        ("b", "v", "s2", "2026-03-02 08:00:00", "2026-03-02 08:10:00", 0, 60.0),
        ("c", "v", "s3", "2026-03-03 08:00:00", "2026-03-03 08:10:00", 0, 60.0),
    ]
    names = ["userId", "videoId", "sessionId", "sessionStart", "sessionEnd", "completed", "watchTime"]
    sessions = spark.createDataFrame(rows, names).withColumns({c: F.col(c).cast("timestamp") for c in ("sessionStart", "sessionEnd")})
    seen = {r.sessionId: (r.videoPriorSessions, r.videoPriorCompletions) for r in session_history_features(sessions).collect()}
    assert seen == {"s1": (0, 0), "s2": (0, 0), "s3": (2, 1)}


def _counted(df, reads):
    """``df`` with a filter that counts the rows passing it, each time they are computed."""

    def count(x):
        reads.add(1)
        return True

    return df.filter(F.udf(count, "boolean").asNondeterministic()("userId"))


def test_churn_model_computes_its_events_once(spark, mid_dir):
    from playlens.operators.models import predict_churn

    events, reads = engagement.valid_playback_events(spark, mid_dir), spark.sparkContext.accumulator(0)
    assert predict_churn(_counted(events, reads)).count() > 0
    assert reads.value == events.count()


def test_completion_model_computes_its_sessions_once(spark, mid_dir):
    from playlens.operators.models import predict_completion

    sessions, reads = engagement.session_metrics(spark, mid_dir), spark.sparkContext.accumulator(0)
    assert predict_completion(_counted(sessions, reads)).count() > 0
    assert reads.value == sessions.count()
