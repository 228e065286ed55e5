-- The experiment with the most assigned viewers; control variant 'control'.
WITH e AS (
  SELECT experimentId FROM experiment_assignments WHERE experimentId IS NOT NULL GROUP BY experimentId
  ORDER BY COUNT(DISTINCT userId) DESC, experimentId LIMIT 1
), a AS (
  SELECT userId, MIN(lower(variant)) AS variant FROM experiment_assignments WHERE experimentId IN (SELECT experimentId FROM e)
  GROUP BY userId HAVING COUNT(DISTINCT lower(variant)) = 1
), w AS (SELECT userId, SUM(totalWatchTime) AS watch FROM (@user_video_engagement@) f GROUP BY userId),
v AS (SELECT a.variant, COALESCE(w.watch, 0.0) AS value FROM a LEFT JOIN w ON a.userId = w.userId),
s AS (SELECT variant, CAST(COUNT(*) AS BIGINT) AS users, AVG(value) AS mean, VAR_SAMP(value) AS variance FROM v GROUP BY variant),
c AS (SELECT * FROM s WHERE variant = 'control')
SELECT s.variant, s.users, s.mean, s.variance,
  CASE WHEN s.variant <> 'control' AND c.mean <> 0 THEN (s.mean - c.mean) / c.mean * 100 END AS lift,
  CASE WHEN s.variant <> 'control' AND sqrt(s.variance / s.users + c.variance / c.users) <> 0
       THEN (s.mean - c.mean) / sqrt(s.variance / s.users + c.variance / c.users) END AS welchT
FROM s LEFT JOIN c ON true
