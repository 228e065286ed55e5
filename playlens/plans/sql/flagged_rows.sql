SELECT userId, videoId, dataQualityFlag, totalWatchTime, videoDuration, watchPercentage
FROM (@user_video_engagement@) f WHERE dataQualityFlag <> 'ok' ORDER BY dataQualityFlag, userId, videoId
