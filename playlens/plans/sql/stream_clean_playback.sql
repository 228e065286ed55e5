SELECT DISTINCT "timestamp", userId, sessionId, videoId, eventName, currentTime FROM playback_events
WHERE "timestamp" IS NOT NULL AND userId IS NOT NULL AND sessionId IS NOT NULL AND videoId IS NOT NULL
  AND currentTime IS NOT NULL AND NOT isnan(currentTime) AND currentTime >= 0 AND currentTime < 'infinity'::DOUBLE
  AND eventName IN ('video_play', 'video_pause', 'video_resume', 'video_ended')
  AND epoch_us(receivedAt) - epoch_us("timestamp") <= 600000000
