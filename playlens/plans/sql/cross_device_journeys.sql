-- Sessions numbered per viewer and video; each is joined with the one before it.
WITH e AS (
  SELECT userId, videoId, sessionId, eventName, currentTime,
    ROW_NUMBER() OVER w AS n, COUNT(*) OVER (PARTITION BY userId, videoId, sessionId) AS total
  FROM (@annotated_events@) a
  WINDOW w AS (PARTITION BY userId, videoId, sessionId ORDER BY "timestamp",
    CASE eventName WHEN 'video_pause' THEN 0 WHEN 'video_ended' THEN 1 WHEN 'video_play' THEN 2 ELSE 3 END, currentTime)
), d AS (
  SELECT DISTINCT sessionId, lower(trim(deviceType)) AS device FROM viewer_sessions WHERE lower(trim(deviceType)) IN ('desktop', 'mobile', 'tablet')
), s AS (
  SELECT m.userId, m.videoId, m.completed, d.device, f.eventName AS opening, f.currentTime AS openedAt, l.currentTime AS stoppedAt,
    ROW_NUMBER() OVER (PARTITION BY m.userId, m.videoId ORDER BY m.sessionStart, m.sessionId) AS k
  FROM (@session_metrics@) m JOIN d USING (sessionId)
  JOIN e f ON f.userId = m.userId AND f.videoId = m.videoId AND f.sessionId = m.sessionId AND f.n = 1
  JOIN e l ON l.userId = m.userId AND l.videoId = m.videoId AND l.sessionId = m.sessionId AND l.n = l.total
)
SELECT b.userId, b.videoId, arg_min(b.device, b.k) AS firstDevice, arg_max(b.device, b.k) AS lastDevice,
  COUNT(*) FILTER (a.device <> b.device) AS handovers,
  COUNT(*) FILTER (a.device <> b.device AND b.opening IN ('video_play', 'video_resume') AND a.stoppedAt > 0 AND abs(b.openedAt - a.stoppedAt) <= 5) AS seamlessHandovers,
  arg_min(b.device, b.k) FILTER (b.completed = 1) AS completedOn
FROM s b LEFT JOIN s a ON a.userId = b.userId AND a.videoId = b.videoId AND a.k = b.k - 1
GROUP BY b.userId, b.videoId HAVING COUNT(*) FILTER (a.device <> b.device) > 0
