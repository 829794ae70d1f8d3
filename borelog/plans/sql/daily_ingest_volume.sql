SELECT log_date, count(*) AS rows, count(DISTINCT well_id) AS wells,
  count(*) - count(DISTINCT seq) AS replayed,
  count(*) FILTER (WHERE CASE WHEN depth = -999.25 OR isnan(depth) THEN NULL ELSE depth END IS NULL) AS missing_depth
FROM well_logs GROUP BY log_date
