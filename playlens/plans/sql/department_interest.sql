WITH v AS (@portal_event_ingest@),
dep AS (SELECT user_department AS val, COUNT(DISTINCT visitor_id) AS people FROM v WHERE user_department IS NOT NULL GROUP BY 1),
pool AS (SELECT COUNT(DISTINCT visitor_id) AS people FROM v WHERE user_department IN (SELECT val FROM dep WHERE people < 5)),
p AS (
  SELECT CASE WHEN dep.people >= 5 THEN v.user_department WHEN (SELECT people FROM pool) >= 5 THEN 'Other' END AS user_department, resource_category
  FROM v JOIN dep ON v.user_department = dep.val
)
SELECT user_department, resource_category, CAST(COUNT(*) AS BIGINT) AS events,
  COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY user_department) AS share
FROM p WHERE user_department IS NOT NULL GROUP BY 1, 2
