WITH a AS (@annotated_events@),
inside AS (
  SELECT userId, videoId, sessionId, "timestamp",
    CASE WHEN g < 60 THEN 'short_pause' WHEN g < 1800 THEN 'tab_switch' ELSE 'long_break' END AS kind, g AS gapSeconds
  FROM (SELECT *, (epoch_us("timestamp") - epoch_us(prevTimestamp)) / 1000000.0 AS g FROM a WHERE eventName = 'video_resume' AND prevEvent = 'video_pause')
), ranked AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY userId, videoId, sessionId ORDER BY "timestamp",
      CASE eventName WHEN 'video_pause' THEN 0 WHEN 'video_ended' THEN 1 WHEN 'video_play' THEN 2 ELSE 3 END, currentTime) AS rn_first,
    ROW_NUMBER() OVER (PARTITION BY userId, videoId, sessionId ORDER BY "timestamp" DESC,
      CASE eventName WHEN 'video_pause' THEN 0 WHEN 'video_ended' THEN 1 WHEN 'video_play' THEN 2 ELSE 3 END DESC, currentTime DESC) AS rn_last
  FROM a
), sess AS (
  SELECT userId, videoId, sessionId, MIN("timestamp") AS sessionStart, MAX("timestamp") AS sessionEnd,
    MAX(CASE WHEN rn_first = 1 THEN eventName END) AS firstName, MAX(CASE WHEN rn_first = 1 THEN currentTime END) AS firstTime,
    MAX(CASE WHEN rn_last = 1 THEN currentTime END) AS lastTime
  FROM ranked GROUP BY ALL
), linked AS (
  SELECT *, LAG(sessionEnd) OVER w AS prevEnd, LAG(lastTime) OVER w AS prevLast
  FROM sess WINDOW w AS (PARTITION BY userId, videoId ORDER BY sessionStart, sessionId)
), across AS (
  SELECT userId, videoId, sessionId, sessionStart AS "timestamp",
    CASE WHEN g < 60 THEN 'page_refresh'
         WHEN firstName IN ('video_play', 'video_resume') AND prevLast > 0 AND abs(firstTime - prevLast) <= 5 THEN 'resume_from_last_position' END AS kind,
    g AS gapSeconds
  FROM (SELECT *, (epoch_us(sessionStart) - epoch_us(prevEnd)) / 1000000.0 AS g FROM linked WHERE prevEnd IS NOT NULL)
)
SELECT * FROM inside UNION ALL SELECT * FROM across WHERE kind IS NOT NULL
