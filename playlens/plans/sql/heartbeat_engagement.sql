WITH v AS (
  SELECT DISTINCT "timestamp", userId, sessionId, videoId, eventName, currentTime FROM playback_events
  WHERE "timestamp" IS NOT NULL AND userId IS NOT NULL AND sessionId IS NOT NULL AND videoId IS NOT NULL
    AND currentTime IS NOT NULL AND NOT isnan(currentTime) AND currentTime >= 0 AND currentTime < 'infinity'::DOUBLE
    AND eventName IN ('video_play', 'video_pause', 'video_resume', 'video_ended', 'heartbeat')
), o AS (
  SELECT *,
    LAST_VALUE(CASE WHEN eventName <> 'heartbeat' THEN eventName END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lastControl,
    LAG(eventName) OVER w AS prevEvent, LAG(currentTime) OVER w AS prevTime, LAG("timestamp") OVER w AS prevTimestamp
  FROM v WINDOW w AS (PARTITION BY userId, videoId, sessionId ORDER BY "timestamp",
    CASE eventName WHEN 'video_pause' THEN 0 WHEN 'video_ended' THEN 1 WHEN 'heartbeat' THEN 2 WHEN 'video_play' THEN 3 ELSE 4 END, currentTime)
), p AS (
  SELECT *, eventName = 'heartbeat' AND COALESCE(lastControl IN ('video_play', 'video_resume'), false) AS playing FROM o
), q AS (
  SELECT *, LAG(playing) OVER (PARTITION BY userId, videoId, sessionId ORDER BY "timestamp",
    CASE eventName WHEN 'video_pause' THEN 0 WHEN 'video_ended' THEN 1 WHEN 'heartbeat' THEN 2 WHEN 'video_play' THEN 3 ELSE 4 END, currentTime) AS prevPlaying,
    currentTime - prevTime AS td,
    CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) - CAST(floor(epoch_us(prevTimestamp) / 1000000) AS BIGINT) AS tsd
  FROM p
), seg AS (
  SELECT userId, videoId,
    CASE WHEN (prevEvent IN ('video_play', 'video_resume') OR COALESCE(prevPlaying, false))
          AND (eventName IN ('video_pause', 'video_ended') OR playing)
          AND td > 0 AND td < 7200 AND td <= tsd + 5 THEN td ELSE 0.0 END AS w
  FROM q
), hb AS (SELECT userId, videoId, CAST(SUM(CAST(w AS DECIMAL(38, 6))) AS DOUBLE) AS heartbeatWatchTime FROM seg GROUP BY ALL),
base AS (SELECT userId, videoId, totalWatchTime FROM (@user_video_metrics@) m)
SELECT hb.userId, hb.videoId, heartbeatWatchTime, COALESCE(base.totalWatchTime, 0.0) AS baselineWatchTime,
  heartbeatWatchTime - COALESCE(base.totalWatchTime, 0.0) AS recoveredSeconds
FROM hb LEFT JOIN base ON hb.userId = base.userId AND hb.videoId = base.videoId
