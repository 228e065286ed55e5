SELECT videoId, CAST(floor(maxPositionReached / 30) * 30 AS DOUBLE) AS positionBucket, CAST(COUNT(*) AS BIGINT) AS userCount
FROM (@user_video_engagement@) f WHERE completionCount = 0 GROUP BY ALL
