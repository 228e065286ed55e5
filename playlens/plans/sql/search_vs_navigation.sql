SELECT arrivalType, CAST(COUNT(*) AS BIGINT) AS events, COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS share FROM (
  SELECT CASE
    WHEN COALESCE(regexp_matches(search_query, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
      OR COALESCE(starts_with(referrer_url, '/intranet/search'), false) THEN 'search'
    WHEN referrer_url IS NULL THEN 'direct' ELSE 'link' END AS arrivalType
  FROM (@portal_event_ingest@) v
) GROUP BY arrivalType
