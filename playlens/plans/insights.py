"""Viewing-insight and model jobs over the playback, catalogue, context and experiment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import insights, models, portal, recommend, reports, service
from playlens.plans.defaults import most_frequent
from playlens.plans.engagement import (
    annotated_events,
    session_metrics,
    valid_playback_events,
    video_catalog_current,
    watch_segments,
)
from playlens.plans.refresh import read_fact
from playlens.sources import read_table


def classify_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.classify_interruptions(annotated_events(spark, data_dir))


def cross_device_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers who started a video on one device and went on with it on another."""
    return insights.cross_device_journeys(annotated_events(spark, data_dir), read_table(spark, data_dir, "viewer_sessions"))


def engagement_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.engagement_by_context(session_metrics(spark, data_dir), read_table(spark, data_dir, "viewer_sessions"))


def playback_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where playback stalls or fails, by player version, browser and operating system."""
    beacons, context = read_table(spark, data_dir, "playback_events"), read_table(spark, data_dir, "viewer_sessions")
    return insights.playback_quality(session_metrics(spark, data_dir), beacons, context)


def rewatch_heatmap(spark: SparkSession, data_dir: str, width: float = 10.0) -> DataFrame:
    return insights.rewatch_heatmap(watch_segments(spark, data_dir), width)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.cohort_retention(valid_playback_events(spark, data_dir))


def ab_test(spark: SparkSession, data_dir: str, experiment_id: str | None = None, control: str = "control", store: str | None = None) -> DataFrame:
    """Variant comparison for one experiment; by default the experiment with the most assigned viewers."""
    assignments = read_table(spark, data_dir, "experiment_assignments")
    if experiment_id is None:
        chosen = assignments.join(most_frequent(assignments, "experimentId", "userId"), "experimentId", "left_semi")
    else:
        chosen = assignments.filter(F.col("experimentId") == F.lit(experiment_id))
    return insights.ab_test(read_fact(spark, data_dir, store), chosen, control)


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.metric_anomalies(session_metrics(spark, data_dir))


def tag_videos(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return insights.tag_videos(reports.content_performance(read_fact(spark, data_dir, store)))


def livestream_metrics(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return insights.livestream_metrics(read_fact(spark, data_dir, store), video_catalog_current(spark, data_dir))


def predict_completion(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    return models.predict_completion(session_metrics(spark, data_dir), video_catalog_current(spark, data_dir), cutoff)


def predict_churn(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    return models.predict_churn(valid_playback_events(spark, data_dir), cutoff)


def engagement_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    beacons = read_table(spark, data_dir, "playback_events")
    return insights.engagement_by_speed(session_metrics(spark, data_dir), beacons)


def recommend_videos(spark: SparkSession, data_dir: str, k: int = 5, store: str | None = None) -> DataFrame:
    """The ``k`` unseen videos most co-viewed with each viewer's whole history, for all viewers."""
    return recommend.recommend_videos(read_fact(spark, data_dir, store), k)


def peak_concurrent_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's largest audience per video and for the whole service, to plan capacity."""
    return service.peak_concurrent_viewers(watch_segments(spark, data_dir))


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long events take to arrive, for playback, portal events and portal searches; helps to choose a lateness bound."""
    asked = read_table(spark, data_dir, "portal_searches").groupBy("search_id").agg(F.min("timestamp").alias("timestamp"), F.min("received_at").alias("received"))
    feeds = {
        "playback_events": service.first_arrivals(read_table(spark, data_dir, "playback_events")).withColumnRenamed("receivedAt", "received"),
        "portal_events": portal.clean_portal_events(read_table(spark, data_dir, "portal_events")).withColumnRenamed("received_at", "received"),
        "portal_searches": asked,
    }
    first, *others = [df.select(F.lit(name).alias("feed"), "timestamp", "received") for name, df in feeds.items()]
    for other in others:
        first = first.unionByName(other)
    return service.feed_latency(first)
