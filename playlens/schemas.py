"""Declared schemas of the inputs and of the stored engagement fact.

Inputs are read with these schemas so that a missing or renamed column fails
at read time instead of producing silently wrong numbers downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLAYBACK_EVENT = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("userId", T.StringType()),
        T.StructField("sessionId", T.StringType()),
        T.StructField("videoId", T.StringType()),
        T.StructField("eventName", T.StringType()),
        T.StructField("currentTime", T.DoubleType()),
    ]
)

# Raw player beacons as collected: the six event columns plus what newer
# players and the collector add.
PLAYBACK_BEACON = T.StructType(
    PLAYBACK_EVENT.fields
    + [
        T.StructField("playbackRate", T.DoubleType()),
        T.StructField("receivedAt", T.TimestampType()),
    ]
)

VIDEO_CATALOG = T.StructType(
    [
        T.StructField("videoId", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("isLivestream", T.BooleanType()),
        T.StructField("category", T.StringType()),
        T.StructField("publishedAt", T.TimestampType()),
    ]
)

COURSE_VIDEOS = T.StructType(
    [
        T.StructField("courseId", T.StringType()),
        T.StructField("videoId", T.StringType()),
        T.StructField("lessonNo", T.IntegerType()),
        T.StructField("addedAt", T.TimestampType()),
    ]
)

VIEWER_SESSIONS = T.StructType(
    [
        T.StructField("sessionId", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("startedAt", T.TimestampType()),
        T.StructField("deviceType", T.StringType()),
        T.StructField("deviceOs", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("playerVersion", T.StringType()),
        T.StructField("autoplayEnabled", T.BooleanType()),
    ]
)

EXPERIMENT_ASSIGNMENTS = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("experimentId", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("assignedAt", T.TimestampType()),
    ]
)

PORTAL_EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("resource_id", T.StringType()),
        T.StructField("resource_name", T.StringType()),
        T.StructField("resource_type", T.StringType()),
        T.StructField("resource_category", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("device_os", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("user_department", T.StringType()),
        T.StructField("user_role", T.StringType()),
        T.StructField("referrer_url", T.StringType()),
        T.StructField("search_query", T.StringType()),
        T.StructField("event_status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("download_duration", T.LongType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PORTAL_RESOURCES = T.StructType(
    [
        T.StructField("resource_id", T.StringType()),
        T.StructField("resource_name", T.StringType()),
        T.StructField("resource_type", T.StringType()),
        T.StructField("resource_category", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("file_size", T.LongType()),
    ]
)

PORTAL_SEARCHES = T.StructType(
    [
        T.StructField("search_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("search_query", T.StringType()),
        T.StructField("result_count", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Column order of the stored engagement fact (one row per user and video).
ENGAGEMENT_FACT_COLUMNS = (
    "userId",
    "videoId",
    "videoTitle",
    "videoDuration",
    "totalWatchTime",
    "totalUniqueSecondsWatched",
    "maxPositionReached",
    "watchPercentage",
    "completionPercentage",
    "uniqueWatchPercentage",
    "sessionCount",
    "completionCount",
    "isCompletedAtLeastOnce",
    "isReplay",
    "avgWatchTimePerSession",
    "avgSessionDuration",
    "avgPausesPerSession",
    "totalPauses",
    "totalForwardSkips",
    "totalBackwardSkips",
    "firstWatchDate",
    "lastWatchDate",
    "engagementScore",
    "engagementTier",
    "dataQualityFlag",
    "processedAt",
)

TABLE_SCHEMAS = {
    "playback_events": PLAYBACK_BEACON,
    "video_catalog": VIDEO_CATALOG,
    "course_videos": COURSE_VIDEOS,
    "viewer_sessions": VIEWER_SESSIONS,
    "experiment_assignments": EXPERIMENT_ASSIGNMENTS,
    "portal_events": PORTAL_EVENT,
    "portal_resources": PORTAL_RESOURCES,
    "portal_searches": PORTAL_SEARCHES,
}
