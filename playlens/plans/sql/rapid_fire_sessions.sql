SELECT userId, videoId, sessionId, eventCount, rapidGaps, rapidGaps / (eventCount - 1) AS rapidShare FROM (
  SELECT userId, videoId, sessionId, CAST(COUNT(*) AS BIGINT) AS eventCount,
    CAST(COUNT(*) FILTER (WHERE prevTimestamp IS NOT NULL AND epoch_us("timestamp") - epoch_us(prevTimestamp) < 1000000) AS BIGINT) AS rapidGaps
  FROM (@annotated_events@) a GROUP BY ALL
) WHERE rapidGaps >= 1
