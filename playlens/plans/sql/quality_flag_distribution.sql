SELECT dataQualityFlag, CAST(COUNT(*) AS BIGINT) AS rowCount, COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS percentage
FROM (@user_video_engagement@) f GROUP BY dataQualityFlag ORDER BY rowCount DESC, dataQualityFlag
