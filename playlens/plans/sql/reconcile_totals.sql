WITH f AS (@user_video_engagement@), s AS (@session_metrics@),
fp AS (SELECT userId, videoId, COUNT(*) AS rows_, SUM(totalWatchTime) AS fw FROM f GROUP BY ALL),
sp AS (SELECT userId, videoId, SUM(watchTime) AS sw FROM s GROUP BY ALL),
j AS (SELECT fp.rows_, fp.fw, sp.sw FROM fp FULL OUTER JOIN sp ON fp.userId = sp.userId AND fp.videoId = sp.videoId)
SELECT CAST(COALESCE(SUM(rows_), 0) AS BIGINT) AS factRows,
  CAST(COALESCE(SUM(rows_), 0) - COUNT(rows_) AS BIGINT) AS duplicateKeys,
  CAST(COUNT(*) FILTER (WHERE fw IS NULL OR sw IS NULL OR abs(fw - sw) > 1e-6 * greatest(abs(fw), abs(sw))) AS BIGINT) AS mismatchedPairs,
  COALESCE(SUM(sw), 0.0) AS sessionWatchTotal, COALESCE(SUM(fw), 0.0) AS factWatchTotal,
  (COALESCE(SUM(rows_), 0) - COUNT(rows_)) = 0 AND COUNT(*) FILTER (WHERE fw IS NULL OR sw IS NULL OR abs(fw - sw) > 1e-6 * greatest(abs(fw), abs(sw))) = 0 AS passed
FROM j
