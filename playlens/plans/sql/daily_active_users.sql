SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(firstWatchDate) / 86400000000) AS INTEGER) AS DATE) AS day, CAST(COUNT(DISTINCT userId) AS BIGINT) AS activeUsers
FROM (@user_video_engagement@) f GROUP BY 1
