-- One current catalogue row per video: latest publishedAt, then greatest title (nulls last).
SELECT videoId, title, duration, isLivestream, category, publishedAt
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY videoId ORDER BY publishedAt DESC, title DESC NULLS LAST,
                                duration DESC NULLS LAST, isLivestream DESC NULLS LAST, category DESC NULLS LAST) AS rn
  FROM video_catalog WHERE videoId IS NOT NULL
) WHERE rn = 1
