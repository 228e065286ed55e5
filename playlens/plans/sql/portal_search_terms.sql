-- The 20 most frequent search terms; RE2 lacks a class for all Unicode white space, so it is listed.
WITH s AS (
  SELECT search_id, ANY_VALUE(search_query) AS q, ANY_VALUE(result_count) AS n FROM portal_searches GROUP BY search_id
), t AS (
  SELECT trim(regexp_replace(lower(q), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS term, n FROM s
), g AS (
  SELECT term, COUNT(*) AS searches, COUNT(*) FILTER (WHERE n = 0) AS zeroResultSearches, COUNT(*) FILTER (WHERE n >= 0) AS answered
  FROM t WHERE term <> '' GROUP BY term
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY searches DESC, term) AS INTEGER) AS rank, term, searches, zeroResultSearches,
  CASE WHEN answered > 0 THEN zeroResultSearches * 100.0 / answered END AS zeroResultShare
FROM g ORDER BY searches DESC, term LIMIT 20
