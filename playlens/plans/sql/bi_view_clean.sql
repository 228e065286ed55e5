SELECT userId, videoId, videoTitle, totalWatchTime / 60 AS watchMinutes, watchPercentage, completionPercentage, engagementTier,
  CAST(DATE '1970-01-01' + CAST(floor(epoch_us(firstWatchDate) / 86400000000) AS INTEGER) AS DATE) AS firstWatchDay, sessionCount, isCompletedAtLeastOnce
FROM (@user_video_engagement@) f WHERE dataQualityFlag = 'ok'
