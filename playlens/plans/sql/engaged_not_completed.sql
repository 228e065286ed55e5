SELECT userId, videoId, videoTitle, watchPercentage, completionPercentage, sessionCount, totalWatchTime
FROM (@user_video_engagement@) f WHERE completionCount = 0 AND watchPercentage > 50
ORDER BY watchPercentage DESC, userId, videoId
