WITH b AS (
  SELECT videoId, userId, unnest(range(CAST(floor(segmentStart / 10) AS BIGINT), CAST(ceil(segmentEnd / 10) AS BIGINT))) AS bucket
  FROM (@watch_segments@) s
)
SELECT videoId, CAST(bucket * 10 AS DOUBLE) AS bucketStart, CAST(COUNT(*) AS BIGINT) AS segmentViews,
  CAST(COUNT(DISTINCT userId) AS BIGINT) AS uniqueViewers, CAST(COUNT(*) - COUNT(DISTINCT userId) AS BIGINT) AS rewatchViews
FROM b GROUP BY videoId, bucket
