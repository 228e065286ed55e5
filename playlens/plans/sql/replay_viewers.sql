SELECT userId, videoId, videoTitle, sessionCount, totalWatchTime, completionCount, watchPercentage
FROM (@user_video_engagement@) f WHERE isReplay ORDER BY sessionCount DESC, userId, videoId
