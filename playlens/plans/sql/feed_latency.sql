-- Latencies listed in order; a percentile is the first one whose place reaches its share.
WITH arrivals AS (
  SELECT 'playback_events' AS feed, "timestamp" AS t, MIN(receivedAt) AS r FROM playback_events
  WHERE "timestamp" IS NOT NULL AND userId IS NOT NULL AND sessionId IS NOT NULL AND videoId IS NOT NULL
    AND currentTime >= 0 AND isfinite(currentTime) AND eventName IN ('video_play', 'video_pause', 'video_resume', 'video_ended')
  GROUP BY "timestamp", userId, sessionId, videoId, eventName, currentTime
  UNION ALL SELECT 'portal_events', "timestamp", received_at FROM (@portal_event_ingest@) v
  UNION ALL SELECT 'portal_searches', MIN("timestamp"), MIN(received_at) FROM portal_searches GROUP BY search_id
), placed AS (
  SELECT feed, CAST(t AS DATE) AS day, epoch_us(r) - epoch_us(t) AS late,
    ROW_NUMBER() OVER (PARTITION BY feed, CAST(t AS DATE) ORDER BY epoch_us(r) - epoch_us(t) NULLS LAST) AS place,
    COUNT(r) OVER (PARTITION BY feed, CAST(t AS DATE)) AS n
  FROM arrivals WHERE t IS NOT NULL
)
SELECT feed, day, COUNT(*) AS events, COUNT(*) FILTER (late < 0) AS clockAhead,
  MIN(late) FILTER (100 * place >= 50 * n) / 1e6 AS p50, MIN(late) FILTER (100 * place >= 95 * n) / 1e6 AS p95,
  MIN(late) FILTER (100 * place >= 99 * n) / 1e6 AS p99, MAX(late) / 1e6 AS maxLatency
FROM placed GROUP BY feed, day
