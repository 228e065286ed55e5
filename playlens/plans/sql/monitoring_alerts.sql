-- Judged at 2026-05-07 06:00 UTC.
WITH s AS (@session_metrics@),
d AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(sessionStart) / 86400000000) AS INTEGER) AS DATE) AS day,
    CAST(COUNT(*) AS BIGINT) AS sessions, COUNT(*) FILTER (WHERE completed = 1) * 100.0 / COUNT(*) AS completionRate,
    COUNT(*) FILTER (WHERE watchTime = 0) * 100.0 / COUNT(*) AS zeroWatchRate,
    CAST(COUNT(*) FILTER (WHERE watchTime < 0) AS BIGINT) AS negativeWatchSessions
  FROM s GROUP BY 1
), stale AS (SELECT epoch_us(TIMESTAMPTZ '2026-05-07 06:00:00+00') - epoch_us(MAX(sessionEnd)) > 3 * 3600000000 AS st FROM s)
SELECT d.day, d.sessions, d.completionRate, p.completionRate AS prevCompletionRate,
  COALESCE(d.completionRate < 0.8 * p.completionRate, false) AS completionDropAlert,
  d.zeroWatchRate, d.zeroWatchRate > 15 AS zeroWatchAlert, d.negativeWatchSessions, d.negativeWatchSessions > 0 AS negativeWatchAlert,
  COALESCE((SELECT st FROM stale), false) AS staleAlert
FROM d LEFT JOIN d p ON p.day = d.day - 1
