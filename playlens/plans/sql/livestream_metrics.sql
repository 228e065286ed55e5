SELECT f.userId, f.videoId, c.isLivestream, f.totalWatchTime, f.totalUniqueSecondsWatched,
  CASE WHEN c.isLivestream THEN NULL ELSE f.videoDuration END AS videoDuration,
  CASE WHEN c.isLivestream THEN NULL ELSE f.watchPercentage END AS watchPercentage,
  CASE WHEN c.isLivestream THEN NULL ELSE f.completionPercentage END AS completionPercentage,
  CASE WHEN c.isLivestream THEN NULL ELSE f.uniqueWatchPercentage END AS uniqueWatchPercentage,
  CASE WHEN c.isLivestream THEN (CASE WHEN f.totalWatchTime < 5 THEN 'very_short_watch' ELSE 'ok' END) ELSE f.dataQualityFlag END AS dataQualityFlag
FROM (@user_video_engagement@) f LEFT JOIN (@video_catalog_current@) c ON f.videoId = c.videoId
