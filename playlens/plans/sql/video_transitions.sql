SELECT fromVideoId, toVideoId, CAST(COUNT(*) AS BIGINT) AS transitions FROM (
  SELECT videoId AS fromVideoId, LEAD(videoId) OVER (PARTITION BY userId, sessionId ORDER BY sessionStart, videoId) AS toVideoId
  FROM (@session_metrics@) s
) WHERE toVideoId IS NOT NULL GROUP BY ALL
