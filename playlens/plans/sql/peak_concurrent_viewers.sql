-- The audience counted anew at every instant at which somebody starts to watch or a day begins.
WITH seg AS (
  SELECT userId, videoId, startTimestamp AS a, endTimestamp AS b FROM (@watch_segments@) w WHERE endTimestamp > startTimestamp
), days AS (
  SELECT userId, videoId, a, b, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d FROM seg
), cut AS (
  SELECT userId, videoId, d, greatest(a, d) AS a, least(b, d + INTERVAL 1 DAY) AS b FROM days
), views AS (
  SELECT userId, videoId, d, a, b FROM cut UNION ALL SELECT userId, NULL, d, a, b FROM cut
), counted AS (
  SELECT p.d, p.videoId, p.a, COUNT(DISTINCT v.userId) AS n
  FROM (SELECT DISTINCT d, videoId, a FROM views) p
  JOIN views v ON v.d = p.d AND coalesce(v.videoId, '') = coalesce(p.videoId, '') AND v.a <= p.a AND v.b > p.a
  GROUP BY p.d, p.videoId, p.a
)
SELECT CAST(d AS DATE) AS day, videoId, n AS peakViewers, a AS peakStart
FROM counted QUALIFY ROW_NUMBER() OVER (PARTITION BY d, videoId ORDER BY n DESC, a) = 1
