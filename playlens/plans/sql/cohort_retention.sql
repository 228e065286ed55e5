WITH days AS (
  SELECT DISTINCT userId, CAST(DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER) AS DATE) AS day
  FROM (@valid_playback_events@) v
), cohort AS (SELECT userId, MIN(day) AS cohortDay FROM days GROUP BY userId),
last AS (SELECT MAX(day) AS d FROM days),
agg AS (
  SELECT c.cohortDay, CAST(COUNT(DISTINCT c.userId) AS BIGINT) AS cohortSize,
    CAST(COUNT(DISTINCT CASE WHEN d.day = c.cohortDay + 1 THEN c.userId END) AS BIGINT) AS d1,
    CAST(COUNT(DISTINCT CASE WHEN d.day = c.cohortDay + 7 THEN c.userId END) AS BIGINT) AS d7,
    CAST(COUNT(DISTINCT CASE WHEN d.day = c.cohortDay + 30 THEN c.userId END) AS BIGINT) AS d30
  FROM cohort c JOIN days d ON c.userId = d.userId GROUP BY c.cohortDay
)
SELECT cohortDay, cohortSize,
  CASE WHEN cohortDay + 1 <= (SELECT d FROM last) THEN d1 END AS day1Users,
  CASE WHEN cohortDay + 1 <= (SELECT d FROM last) THEN d1 * 100.0 / cohortSize END AS day1Rate,
  CASE WHEN cohortDay + 7 <= (SELECT d FROM last) THEN d7 END AS day7Users,
  CASE WHEN cohortDay + 7 <= (SELECT d FROM last) THEN d7 * 100.0 / cohortSize END AS day7Rate,
  CASE WHEN cohortDay + 30 <= (SELECT d FROM last) THEN d30 END AS day30Users,
  CASE WHEN cohortDay + 30 <= (SELECT d FROM last) THEN d30 * 100.0 / cohortSize END AS day30Rate
FROM agg
