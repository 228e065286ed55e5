-- Maximal disjoint watched intervals per user and video, by the sweep depth returning to zero.
WITH seg AS (@watch_segments@),
pts AS (
  SELECT userId, videoId, segmentStart AS x, 1 AS d FROM seg
  UNION ALL
  SELECT userId, videoId, segmentEnd AS x, -1 AS d FROM seg
), seq AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY userId, videoId ORDER BY x, d DESC) AS rn FROM pts
), swept AS (
  SELECT *, SUM(d) OVER (PARTITION BY userId, videoId ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS depth FROM seq
), opened AS (
  SELECT *, SUM(CASE WHEN d = 1 AND depth = 1 THEN 1 ELSE 0 END)
    OVER (PARTITION BY userId, videoId ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM swept
)
SELECT userId, videoId, MIN(x) AS mergedStart, MAX(x) AS mergedEnd, CAST(SUM(CASE WHEN d = 1 THEN 1 ELSE 0 END) AS BIGINT) AS segmentCount
FROM opened GROUP BY userId, videoId, grp
