-- Distinct whole media seconds per user and video, by listing the seconds.
WITH seg AS (@watch_segments@),
secs AS (
  SELECT DISTINCT userId, videoId, unnest(range(CAST(floor(segmentStart) AS BIGINT), CAST(floor(segmentEnd) AS BIGINT))) AS s
  FROM seg
)
SELECT p.userId, p.videoId, CAST(COUNT(secs.s) AS BIGINT) AS uniqueWholeSeconds
FROM (SELECT DISTINCT userId, videoId FROM seg) p
LEFT JOIN secs ON p.userId = secs.userId AND p.videoId = secs.videoId
GROUP BY p.userId, p.videoId
