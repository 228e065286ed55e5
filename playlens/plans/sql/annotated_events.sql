-- Each valid event with its predecessor in the session, deltas, segment validity and skip type.
WITH ordered AS (
  SELECT *,
    LAG(eventName) OVER w AS prevEvent,
    LAG(currentTime) OVER w AS prevTime,
    LAG("timestamp") OVER w AS prevTimestamp
  FROM (@valid_playback_events@) v
  WINDOW w AS (PARTITION BY userId, videoId, sessionId
               ORDER BY "timestamp",
                        CASE eventName WHEN 'video_pause' THEN 0 WHEN 'video_ended' THEN 1 WHEN 'video_play' THEN 2 ELSE 3 END,
                        currentTime)
), deltas AS (
  SELECT *,
    currentTime - prevTime AS timeDelta,
    CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) - CAST(floor(epoch_us(prevTimestamp) / 1000000) AS BIGINT) AS timestampDelta
  FROM ordered
), flagged AS (
  SELECT *,
    COALESCE(prevEvent IN ('video_play', 'video_resume') AND eventName IN ('video_pause', 'video_ended')
             AND timeDelta > 0 AND timeDelta < 7200 AND timeDelta <= timestampDelta + 5, false) AS isValidSegment
  FROM deltas
), jumps AS (
  SELECT *,
    CASE WHEN timeDelta < -2 THEN 'backward' WHEN timeDelta > 5 AND NOT isValidSegment THEN 'forward' ELSE 'none' END AS jumpType
  FROM flagged
)
SELECT "timestamp", userId, sessionId, videoId, eventName, currentTime, prevEvent, prevTime, prevTimestamp,
       timeDelta, timestampDelta, isValidSegment,
       CASE WHEN isValidSegment THEN timeDelta ELSE 0.0 END AS watchedSeconds,
       jumpType <> 'none' AS isJump, jumpType
FROM jumps
