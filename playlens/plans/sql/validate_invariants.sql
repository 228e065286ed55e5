WITH f AS (@user_video_engagement@)
SELECT 'negative_watch_time' AS rule, CAST(COUNT(*) FILTER (WHERE totalWatchTime < 0) AS BIGINT) AS violations FROM f
UNION ALL SELECT 'watch_pct_over_500', COUNT(*) FILTER (WHERE watchPercentage > 500) FROM f
UNION ALL SELECT 'watch_pct_over_200', COUNT(*) FILTER (WHERE watchPercentage > 200) FROM f
UNION ALL SELECT 'position_over_110pct', COUNT(*) FILTER (WHERE maxPositionReached > 1.1 * videoDuration) FROM f
UNION ALL SELECT 'position_over_duration', COUNT(*) FILTER (WHERE maxPositionReached > videoDuration) FROM f
UNION ALL SELECT 'session_count_below_1', COUNT(*) FILTER (WHERE sessionCount < 1) FROM f
UNION ALL SELECT 'completed_under_50_unflagged', COUNT(*) FILTER (WHERE isCompletedAtLeastOnce AND watchPercentage < 50 AND dataQualityFlag <> 'completed_without_sufficient_watch') FROM f
UNION ALL SELECT 'completed_under_50_flag_ok', COUNT(*) FILTER (WHERE isCompletedAtLeastOnce AND watchPercentage < 50 AND dataQualityFlag = 'ok') FROM f
UNION ALL SELECT 'null_key', COUNT(*) FILTER (WHERE userId IS NULL OR videoId IS NULL) FROM f
UNION ALL SELECT 'last_before_first', COUNT(*) FILTER (WHERE lastWatchDate < firstWatchDate) FROM f
