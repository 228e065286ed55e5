-- One row per viewing session.
SELECT userId, videoId, sessionId,
  CAST(SUM(CAST(watchedSeconds AS DECIMAL(38, 6))) AS DOUBLE) AS watchTime,
  MAX(currentTime) AS maxPosition,
  MIN("timestamp") AS sessionStart,
  MAX("timestamp") AS sessionEnd,
  CAST(MAX(CASE WHEN eventName = 'video_ended' THEN 1 ELSE 0 END) AS INTEGER) AS completed,
  CAST(COUNT(*) FILTER (WHERE eventName = 'video_pause') AS BIGINT) AS pauseCount,
  CAST(COUNT(*) FILTER (WHERE jumpType = 'forward') AS BIGINT) AS forwardSkipCount,
  CAST(COUNT(*) FILTER (WHERE jumpType = 'backward') AS BIGINT) AS backwardSkipCount,
  CAST(COUNT(*) AS BIGINT) AS eventCount,
  CAST(floor(epoch_us(MAX("timestamp")) / 1000000) AS BIGINT) - CAST(floor(epoch_us(MIN("timestamp")) / 1000000) AS BIGINT) AS sessionDurationSeconds
FROM (@annotated_events@) a
GROUP BY userId, videoId, sessionId
