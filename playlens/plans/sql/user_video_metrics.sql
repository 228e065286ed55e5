-- Sessions rolled up to one row per user and video, with coverage across sessions.
WITH s AS (@session_metrics@), cov AS (@_pair_coverage@),
agg AS (
  SELECT userId, videoId,
    CAST(SUM(CAST(watchTime AS DECIMAL(38, 6))) AS DOUBLE) AS totalWatchTime,
    MAX(maxPosition) AS maxPositionReached,
    CAST(COUNT(*) AS BIGINT) AS sessionCount,
    CAST(SUM(completed) AS BIGINT) AS completionCount,
    CAST(SUM(pauseCount) AS BIGINT) AS totalPauses,
    CAST(SUM(forwardSkipCount) AS BIGINT) AS totalForwardSkips,
    CAST(SUM(backwardSkipCount) AS BIGINT) AS totalBackwardSkips,
    CAST(SUM(CAST(watchTime AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(*) AS avgWatchTimePerSession,
    AVG(sessionDurationSeconds) AS avgSessionDuration,
    AVG(pauseCount) AS avgPausesPerSession,
    MIN(sessionStart) AS firstWatchDate,
    MAX(sessionEnd) AS lastWatchDate
  FROM s GROUP BY userId, videoId
)
SELECT agg.userId, agg.videoId, totalWatchTime, cov.uniqueSeconds AS totalUniqueSecondsWatched, maxPositionReached,
  sessionCount, completionCount, totalPauses, totalForwardSkips, totalBackwardSkips,
  avgWatchTimePerSession, avgSessionDuration, avgPausesPerSession, firstWatchDate, lastWatchDate,
  completionCount > 0 AS isCompletedAtLeastOnce, sessionCount > 1 AS isReplay
FROM agg LEFT JOIN cov ON agg.userId = cov.userId AND agg.videoId = cov.videoId
