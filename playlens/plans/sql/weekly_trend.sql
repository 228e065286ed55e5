SELECT to_timestamp(epoch(wk)) AS week,
  CAST(SUM(CAST(watchPercentage AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(watchPercentage) AS avgWatchPct,
  CAST(SUM(CAST(engagementScore AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(engagementScore) AS avgEngagement,
  CAST(COUNT(DISTINCT userId) AS BIGINT) AS activeUsers
FROM (
  SELECT *, d - CAST(isodow(d) - 1 AS INTEGER) AS wk FROM (
    SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us(firstWatchDate) / 86400000000) AS INTEGER) AS d FROM (@user_video_engagement@) f
  )
) GROUP BY wk
