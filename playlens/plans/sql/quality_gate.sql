SELECT rowCount, okShare, negativeWatchRows, nullKeyRows, reversedTimeRows,
  COALESCE(okShare > 95 AND negativeWatchRows = 0 AND nullKeyRows = 0 AND reversedTimeRows = 0, false) AS passed
FROM (
  SELECT CAST(COUNT(*) AS BIGINT) AS rowCount,
    CASE WHEN COUNT(*) > 0 THEN round((COUNT(*) FILTER (WHERE dataQualityFlag = 'ok') / COUNT(*) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS okShare,
    CAST(COUNT(*) FILTER (WHERE totalWatchTime < 0) AS BIGINT) AS negativeWatchRows,
    CAST(COUNT(*) FILTER (WHERE userId IS NULL OR videoId IS NULL) AS BIGINT) AS nullKeyRows,
    CAST(COUNT(*) FILTER (WHERE lastWatchDate < firstWatchDate) AS BIGINT) AS reversedTimeRows
  FROM (@user_video_engagement@) f
)
