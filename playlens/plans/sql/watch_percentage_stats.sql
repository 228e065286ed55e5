SELECT CAST(COUNT(watchPercentage) AS BIGINT) AS count, AVG(watchPercentage) AS mean, STDDEV_SAMP(watchPercentage) AS stddev,
  MIN(watchPercentage) AS min, MAX(watchPercentage) AS max
FROM (@user_video_engagement@) f
