SELECT CAST(COUNT(*) AS BIGINT) AS sessions, CAST(COUNT(*) FILTER (WHERE sessionDurationSeconds >= 14400) AS BIGINT) AS longSessions,
  AVG(eventCount) AS avgEventsPerSession, COALESCE(AVG(eventCount) BETWEEN 3 AND 5, false) AS eventsPerSessionInRange
FROM (@session_metrics@) s
