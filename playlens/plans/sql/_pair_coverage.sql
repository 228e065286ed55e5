-- Union length of each pair's watched intervals, by a sweep over interval end points.
WITH seg AS (@watch_segments@),
pts AS (
  SELECT userId, videoId, segmentStart AS x, 1 AS d FROM seg
  UNION ALL
  SELECT userId, videoId, segmentEnd AS x, -1 AS d FROM seg
), swept AS (
  SELECT userId, videoId, x,
    SUM(d) OVER (PARTITION BY userId, videoId ORDER BY x, d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS depth,
    LEAD(x) OVER (PARTITION BY userId, videoId ORDER BY x, d) AS nx
  FROM pts
)
SELECT userId, videoId,
  CAST(SUM(CASE WHEN depth > 0 THEN CAST(nx - x AS DECIMAL(38, 6)) ELSE 0 END) AS DOUBLE) AS uniqueSeconds
FROM swept
GROUP BY userId, videoId
