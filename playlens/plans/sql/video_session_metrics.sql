SELECT videoId, CAST(COUNT(*) AS BIGINT) AS sessions, CAST(COUNT(*) FILTER (WHERE completed = 1) AS BIGINT) AS completedSessions,
  round((COUNT(*) FILTER (WHERE completed = 1) / COUNT(*) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS sessionCompletionRate,
  CAST(SUM(CAST(watchTime AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(watchTime) AS avgWatchTimePerSession
FROM (@session_metrics@) s GROUP BY videoId
