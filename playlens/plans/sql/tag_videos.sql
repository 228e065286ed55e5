SELECT videoId, avgWatchPct, avgCompletionPct, avgEngagement,
  CASE WHEN avgWatchPct IS NULL OR avgCompletionPct IS NULL THEN 'unknown'
       WHEN avgWatchPct >= 60 AND avgCompletionPct >= 60 THEN 'strong'
       WHEN avgCompletionPct >= 60 AND avgWatchPct < 40 THEN 'skipped_through'
       WHEN avgWatchPct < 40 AND avgCompletionPct < 40 THEN 'weak' ELSE 'mixed' END AS tag
FROM (@content_performance@) c
