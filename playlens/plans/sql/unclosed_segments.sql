-- Starts that are the last event of their session.
SELECT userId, videoId, sessionId, "timestamp", eventName, currentTime FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY userId, videoId, sessionId ORDER BY "timestamp" DESC,
    CASE eventName WHEN 'video_pause' THEN 0 WHEN 'video_ended' THEN 1 WHEN 'video_play' THEN 2 ELSE 3 END DESC, currentTime DESC) AS rn
  FROM (@annotated_events@) a
) WHERE rn = 1 AND eventName IN ('video_play', 'video_resume')
