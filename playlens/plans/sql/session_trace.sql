SELECT userId, videoId, sessionId,
  list({'timestamp': "timestamp", 'eventName': eventName, 'currentTime': currentTime} ORDER BY "timestamp",
       CASE eventName WHEN 'video_pause' THEN 0 WHEN 'video_ended' THEN 1 WHEN 'video_play' THEN 2 ELSE 3 END, currentTime) AS trace
FROM (@annotated_events@) a
GROUP BY userId, videoId, sessionId
HAVING bool_or(eventName = 'video_pause' AND currentTime < prevTime)
