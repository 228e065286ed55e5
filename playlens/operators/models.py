"""Predictive models on viewing history with Spark MLlib logistic regression.

Features only use what was known before the moment predicted: a session's
features come from sessions that ended before it started and from earlier
days of its video; a viewer's churn features come from events before the
cut-off. Training is deterministic, so equal inputs give equal output.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.timeutil import days_before, utc_date, utc_hour
from playlens.operators.playback import SESSION_KEYS
from playlens.session import saved


def _fit_predict(train: DataFrame, score: DataFrame, features: list[str], label: str, out: str) -> DataFrame:
    assembler = VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol=label, maxIter=50, regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train.withColumn(label, F.col(label).cast("double")))
    scored = model.transform(score)
    return scored.withColumn(out, vector_to_array("probability")[1])


def session_history_features(sessions: DataFrame, catalog_current: DataFrame | None = None) -> DataFrame:
    """Per session, features known before it started.

    Viewer history: sessions of the same viewer that ended before this one
    started (count, completions, watch time), from running sums over the
    viewer's session starts and ends in time order, split by UTC day. Video history: completion
    figures of the video on earlier UTC days, from a small per-day table, so
    a popular video is never gathered into one window.
    """
    starts = sessions.select(
        "userId", "videoId", "sessionId", F.col("sessionStart").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(0).alias("_ended"), F.lit(0).alias("_done"), F.lit(0.0).alias("_watch"),
    )
    ends = sessions.select(
        "userId", "videoId", "sessionId", F.col("sessionEnd").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(1).alias("_ended"), F.col("completed").alias("_done"), F.col("watchTime").alias("_watch"),
    )
    # at equal times a start sorts before an end, so only sessions ended strictly earlier count;
    # running sums run within UTC days and earlier days' totals are carried in from a (viewer, day) table,
    # so a very active viewer's history is never ordered in one task
    events = starts.unionByName(ends).withColumn("_d", utc_date("_t"))
    in_day = Window.partitionBy("userId", "_d").orderBy(F.col("_t"), F.desc("_kind")).rowsBetween(Window.unboundedPreceding, 0)
    per_day = events.groupBy("userId", "_d").agg(F.sum("_ended").alias("_e"), F.sum("_done").alias("_c"), F.sum("_watch").alias("_w"))
    before = Window.partitionBy("userId").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "userId",
        "_d",
        F.coalesce(F.sum("_e").over(before), F.lit(0)).alias("_oe"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_oc"),
        F.coalesce(F.sum("_w").over(before), F.lit(0.0)).alias("_ow"),
    )
    timeline = (
        events.select(
            "userId", "videoId", "sessionId", "_kind", "_d",
            F.sum("_ended").over(in_day).alias("_re"),
            F.sum("_done").over(in_day).alias("_rc"),
            F.sum("_watch").over(in_day).alias("_rw"),
        )
        .filter(F.col("_kind") == 1)
        .join(offsets, ["userId", "_d"], "left")
        .select(
            "userId", "videoId", "sessionId",
            (F.col("_oe") + F.col("_re")).alias("userPriorSessions"),
            (F.col("_oc") + F.col("_rc")).alias("userPriorCompletions"),
            (F.col("_ow") + F.col("_rw")).alias("userPriorWatch"),
        )
    )
    # a session counts on the day it ended: one that crosses midnight was not over the evening before
    daily = events.groupBy("videoId", "_d").agg(F.sum("_ended").alias("_n"), F.sum("_done").alias("_c")).withColumnRenamed("_d", "_day")
    dw = Window.partitionBy("videoId").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    video_hist = daily.select(
        "videoId", "_day",
        F.coalesce(F.sum("_n").over(dw), F.lit(0)).alias("videoPriorSessions"),
        F.coalesce(F.sum("_c").over(dw), F.lit(0)).alias("videoPriorCompletions"),
    )
    feats = (
        sessions.select("userId", "videoId", "sessionId", "sessionStart", "completed")
        .join(timeline, ["userId", "videoId", "sessionId"], "left")
        .withColumn("_day", utc_date("sessionStart"))
        .join(video_hist, ["videoId", "_day"], "left")
    )
    feats = feats.withColumns(
        {
            "userPriorRate": F.coalesce(F.try_divide(F.col("userPriorCompletions"), F.col("userPriorSessions")), F.lit(0.0)),
            "videoPriorRate": F.coalesce(F.try_divide(F.col("videoPriorCompletions"), F.col("videoPriorSessions")), F.lit(0.0)),
            "userPriorAvgWatch": F.coalesce(F.try_divide(F.col("userPriorWatch"), F.col("userPriorSessions")), F.lit(0.0)),
            "hourOfDay": utc_hour("sessionStart").cast("double"),
        }
    )
    if catalog_current is not None:
        meta = catalog_current.select(
            "videoId",
            F.coalesce(F.col("duration"), F.lit(0.0)).alias("videoDurationFeature"),
            F.coalesce(F.col("isLivestream").cast("double"), F.lit(0.0)).alias("isLivestreamFeature"),
        )
        feats = feats.join(meta, "videoId", "left").fillna(0.0, ["videoDurationFeature", "isLivestreamFeature"])
    return feats


COMPLETION_FEATURES = [
    "userPriorSessions",
    "userPriorCompletions",
    "userPriorRate",
    "userPriorAvgWatch",
    "videoPriorSessions",
    "videoPriorRate",
    "hourOfDay",
]


def predict_completion(sessions: DataFrame, catalog_current: DataFrame | None = None, cutoff=None) -> DataFrame:
    """Probability that each session starting at or after ``cutoff`` completes its video.

    Trained on sessions starting before ``cutoff`` (default: 14 days before
    the last session start) with features known before each session. Sessions and
    features are stored once, since fitting reads them several times.
    """
    sessions = saved(sessions.select(*SESSION_KEYS, "sessionStart", "sessionEnd", "completed", "watchTime"), "sessions")
    feats = session_history_features(sessions, catalog_current)
    features = COMPLETION_FEATURES + (["videoDurationFeature", "isLivestreamFeature"] if catalog_current is not None else [])
    feats = feats.fillna(0, subset=[c for c in features]).select(*SESSION_KEYS, "sessionStart", "completed", *features)
    feats = saved(feats.sortWithinPartitions(*SESSION_KEYS), "session-features")
    cut = F.lit(cutoff).cast("timestamp") if cutoff is not None else sessions.agg(days_before(F.max("sessionStart"), 14)).scalar()
    train = feats.filter(F.col("sessionStart") < cut)
    score = feats.filter(F.col("sessionStart") >= cut)
    return _fit_predict(train, score, features, "completed", "probability_").select(
        "userId", "videoId", "sessionId", F.col("probability_").alias("probability")
    )


def churn_features(events: DataFrame, cutoff, horizon_days: int = 30) -> DataFrame:
    """Per viewer active before ``cutoff``: recency, frequency, breadth, completions and tenure, and the label.

    ``label`` is 1 when the viewer has no event in the ``horizon_days`` days
    from ``cutoff``, a literal or a column.
    """
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("timestamp")
    horizon = days_before(cut, -horizon_days)
    before = F.col("timestamp") < cut
    return (
        events.groupBy("userId")
        .agg(
            F.max(F.when(before, F.col("timestamp"))).alias("_last"),
            F.min(F.when(before, F.col("timestamp"))).alias("_first"),
            F.countDistinct(F.when(before, utc_date("timestamp"))).cast("double").alias("activeDays"),
            F.count_if(before).cast("double").alias("events"),
            F.countDistinct(F.when(before, F.col("videoId"))).cast("double").alias("videos"),
            F.countDistinct(F.when(before, F.col("sessionId"))).cast("double").alias("sessions"),
            F.count_if(before & (F.col("eventName") == "video_ended")).cast("double").alias("completions"),
            F.count_if((F.col("timestamp") >= cut) & (F.col("timestamp") < horizon)).alias("_future"),
        )
        .filter(F.col("_last").isNotNull())
        .select(
            "userId",
            seconds_to_days(cut, F.col("_last")).alias("daysSinceLast"),
            "activeDays",
            F.log1p("events").alias("logEvents"),
            F.log1p("videos").alias("logVideos"),
            F.log1p("sessions").alias("logSessions"),
            F.log1p("completions").alias("logCompletions"),
            seconds_to_days(cut, F.col("_first")).alias("tenureDays"),
            (F.col("_future") == 0).cast("double").alias("label"),
        )
        .withColumn("recencyShare", F.col("daysSinceLast") / F.greatest(F.col("tenureDays"), F.lit(1.0 / 24)))
    )


CHURN_FEATURES = ["daysSinceLast", "recencyShare", "activeDays", "logEvents", "logVideos", "logSessions", "logCompletions", "tenureDays"]


def seconds_to_days(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 86_400_000_000.0


def predict_churn(events: DataFrame, cutoff=None, horizon_days: int = 30, training_days: int = 14) -> DataFrame:
    """Probability that each viewer active before ``cutoff`` has no event in the ``horizon_days`` after it.

    Default cutoff: ``horizon_days`` before the last event. The model is trained
    on the same features ``training_days`` before ``cutoff``, where the label (no
    event in those days) is already known, so it sees only events before
    ``cutoff``. It learns the order of viewers by risk; with a shorter training
    horizon than the predicted one, probabilities come out somewhat high. Events and
    training rows are stored once, since they are read several times.
    """
    events = saved(events.select(*SESSION_KEYS, "timestamp", "eventName"), "viewing")
    if cutoff is None:
        cut = events.agg(days_before(F.max("timestamp"), horizon_days)).scalar()
    else:
        cut = F.lit(cutoff).cast("timestamp")
    train = saved(churn_features(events, days_before(cut, training_days), training_days).sortWithinPartitions("userId"), "churn-features")
    score = churn_features(events, cut, horizon_days)
    return _fit_predict(train, score, CHURN_FEATURES, "label", "probability_").select(
        "userId", F.col("probability_").alias("churnProbability")
    )
