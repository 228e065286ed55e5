"""Stream jobs run to the end of the available input, returning their final result.

Each job reads a table's files as a stream, processes everything available
(``availableNow``) with checkpoints under ``work_root`` (by default a new
folder under the session's checkpoint folder) and returns what the stream
has stored. Running the same functions with a processing-time trigger keeps
them live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.operators.engagement import video_catalog_current
from playlens.plans.engagement import read_catalog
from playlens.plans.refresh import FactStore, scratch_store
from playlens.schemas import PLAYBACK_BEACON, PLAYBACK_EVENT, PORTAL_EVENT
from playlens.streaming import feeds


def _work(spark: SparkSession, work_root: str | None, name: str) -> str:
    return work_root or scratch_store(spark, name)


def stream_clean_playback(spark: SparkSession, data_dir: str, delay_seconds: int = 600, work_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Validated, deduplicated, non-late playback events kept by the cleaning stream."""
    root = _work(spark, work_root, "stream-clean-playback")
    stream = feeds.stream_table(spark, data_dir, "playback_events", PLAYBACK_BEACON, max_files_per_trigger)
    feeds.start_clean_playback(stream, f"{root}/events", f"{root}/checkpoint", delay_seconds).awaitTermination()
    return feeds.read_clean_playback(spark, f"{root}/events")


def stream_session_metrics(
    spark: SparkSession, data_dir: str, gap_seconds: int = 6 * 3600, delay_seconds: int = 600, work_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Metrics of every viewing burst, as the session stream leaves them."""
    root = _work(spark, work_root, "stream-sessions")
    stream = feeds.stream_table(spark, data_dir, "playback_events", PLAYBACK_BEACON, max_files_per_trigger)
    feeds.start_session_metrics(stream, f"{root}/sessions", f"{root}/checkpoint", gap_seconds, delay_seconds).awaitTermination()
    found = feeds.read_session_metrics(spark, f"{root}/sessions", gap_seconds)
    return feeds.burst_metrics(spark.createDataFrame([], PLAYBACK_EVENT), gap_seconds) if found is None else found


def stream_engagement(spark: SparkSession, data_dir: str, delay_seconds: int = 600, work_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The engagement fact kept current by the live feed, after all available input."""
    root = _work(spark, work_root, "stream-engagement")
    stream = feeds.stream_table(spark, data_dir, "playback_events", PLAYBACK_BEACON, max_files_per_trigger)
    catalog = video_catalog_current(read_catalog(spark, data_dir))
    feeds.start_engagement(stream, f"{root}/events", f"{root}/fact", catalog, f"{root}/checkpoint", delay_seconds).awaitTermination()
    return FactStore(spark, f"{root}/fact").read().select(
        "userId",
        "videoId",
        "totalWatchTime",
        "totalUniqueSecondsWatched",
        "maxPositionReached",
        "watchPercentage",
        "sessionCount",
        "completionCount",
        "engagementScore",
        "engagementTier",
        "dataQualityFlag",
        "processedAt",
    )


def stream_portal_clean(spark: SparkSession, data_dir: str, delay_seconds: int = 600, work_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Portal events kept by the cleaning stream: first valid non-late row per event id."""
    root = _work(spark, work_root, "stream-portal")
    stream = feeds.stream_table(spark, data_dir, "portal_events", PORTAL_EVENT, max_files_per_trigger)
    feeds.start_clean_portal(stream, f"{root}/events", f"{root}/checkpoint", delay_seconds).awaitTermination()
    return feeds.read_clean_portal(spark, f"{root}/events").select(*feeds.PORTAL_STREAM_COLUMNS)


def stream_live_activity(
    spark: SparkSession,
    data_dir: str,
    size_seconds: int = 30,
    slide_seconds: int | None = None,
    delay_seconds: int = 600,
    work_root: str | None = None,
) -> DataFrame:
    """Dashboard rows of every window, as the live stream leaves them."""
    root = _work(spark, work_root, "stream-live")
    stream = feeds.stream_table(spark, data_dir, "portal_events", PORTAL_EVENT)
    feeds.start_live_activity(stream, f"{root}/live", f"{root}/checkpoint", size_seconds, slide_seconds, delay_seconds).awaitTermination()
    found = feeds.read_live_activity(spark, f"{root}/live")
    return feeds.live_windows(feeds.in_windows(spark.createDataFrame([], PORTAL_EVENT), size_seconds)) if found is None else found
