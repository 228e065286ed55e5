WITH f AS (@user_video_engagement@),
lessons AS (SELECT courseId, videoId, min(lessonNo) AS no FROM course_videos GROUP BY ALL),
begun AS (SELECT DISTINCT f.userId, l.courseId FROM f JOIN lessons l USING (videoId)),
each_lesson AS (
  SELECT b.userId, b.courseId, l.videoId, l.no, f.userId IS NOT NULL AS started, f.lastWatchDate,
    coalesce(f.isCompletedAtLeastOnce AND f.dataQualityFlag = 'ok', false) AS done
  FROM begun b JOIN lessons l ON l.courseId = b.courseId LEFT JOIN f ON f.userId = b.userId AND f.videoId = l.videoId
)
SELECT userId, courseId, count(*) AS lessons, count(*) FILTER (started) AS started, count(*) FILTER (done) AS completed,
  count(*) FILTER (done) * 100.0::DOUBLE / count(*) AS progress,
  first(videoId ORDER BY no NULLS LAST, videoId) FILTER (NOT done) AS nextVideoId,
  bool_and(done) AS finished, max(lastWatchDate) AS lastWatched
FROM each_lesson GROUP BY userId, courseId
