SELECT userId, videoId, totalWatchTime, totalUniqueSecondsWatched, sessionCount, completionCount, engagementScore, engagementTier, dataQualityFlag
FROM (@user_video_engagement@) f
