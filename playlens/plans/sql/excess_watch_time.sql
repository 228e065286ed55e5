SELECT userId, videoId, totalWatchTime, videoDuration, totalWatchTime - videoDuration AS excess
FROM (@user_video_engagement@) f WHERE totalWatchTime > 1.1 * videoDuration ORDER BY excess DESC, userId, videoId
