SELECT userId, videoId, completionCount, watchPercentage FROM (@user_video_engagement@) f WHERE completionCount > 0 AND watchPercentage < 75
