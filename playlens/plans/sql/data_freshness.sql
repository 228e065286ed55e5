SELECT lastProcessed,
  CAST(trunc((epoch_us(TIMESTAMPTZ '2026-05-07 06:00:00+00') - epoch_us(lastProcessed)) / 3600000000) AS BIGINT) AS hoursAgo,
  COALESCE(trunc((epoch_us(TIMESTAMPTZ '2026-05-07 06:00:00+00') - epoch_us(lastProcessed)) / 3600000000) > 24, false) AS isStale
FROM (SELECT MAX(processedAt) AS lastProcessed FROM (@user_video_engagement@) f)
