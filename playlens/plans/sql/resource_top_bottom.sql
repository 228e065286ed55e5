WITH v AS (@portal_event_ingest@),
r AS (SELECT resource_id FROM portal_resources WHERE resource_id IS NOT NULL UNION SELECT resource_id FROM v),
u AS (SELECT r.resource_id, CAST(COUNT(v.event_id) AS BIGINT) AS events FROM r LEFT JOIN v ON r.resource_id = v.resource_id GROUP BY r.resource_id)
SELECT 'top' AS list, CAST(rk AS INTEGER) AS rank, resource_id, events FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY events DESC, resource_id) AS rk FROM u) WHERE rk <= 10
UNION ALL
SELECT 'bottom', CAST(rk AS INTEGER), resource_id, events FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY events, resource_id) AS rk FROM u) WHERE rk <= 10
