-- The course with the most distinct videos (ties by smallest id).
WITH course AS (
  SELECT courseId FROM course_videos WHERE courseId IS NOT NULL GROUP BY courseId
  ORDER BY COUNT(DISTINCT videoId) DESC, courseId LIMIT 1
), vids AS (SELECT DISTINCT videoId FROM course_videos WHERE courseId IN (SELECT courseId FROM course)),
per_user AS (
  SELECT userId, CAST(COUNT(DISTINCT videoId) AS BIGINT) AS videosCompleted
  FROM (@user_video_engagement@) f
  WHERE isCompletedAtLeastOnce AND dataQualityFlag = 'ok' AND videoId IN (SELECT videoId FROM vids)
  GROUP BY userId
)
SELECT videosCompleted, CAST(COUNT(*) AS BIGINT) AS userCount,
  round((COUNT(*) * 100 / SUM(COUNT(*)) OVER ())::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS percentage
FROM per_user GROUP BY videosCompleted ORDER BY videosCompleted DESC
