WITH v AS (@portal_event_ingest@),
dep AS (SELECT user_department AS val, COUNT(DISTINCT visitor_id) AS people FROM v WHERE user_department IS NOT NULL GROUP BY 1),
dep_pool AS (SELECT COUNT(DISTINCT visitor_id) AS people FROM v WHERE user_department IN (SELECT val FROM dep WHERE people < 5)),
rol AS (SELECT user_role AS val, COUNT(DISTINCT visitor_id) AS people FROM v WHERE user_role IS NOT NULL GROUP BY 1),
rol_pool AS (SELECT COUNT(DISTINCT visitor_id) AS people FROM v WHERE user_role IN (SELECT val FROM rol WHERE people < 5))
SELECT v.event_id,
  CASE WHEN dep.people >= 5 THEN v.user_department WHEN dep.people IS NOT NULL AND (SELECT people FROM dep_pool) >= 5 THEN 'Other' END AS user_department,
  CASE WHEN rol.people >= 5 THEN v.user_role WHEN rol.people IS NOT NULL AND (SELECT people FROM rol_pool) >= 5 THEN 'Other' END AS user_role
FROM v LEFT JOIN dep ON v.user_department = dep.val LEFT JOIN rol ON v.user_role = rol.val
