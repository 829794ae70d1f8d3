WITH m AS (SELECT DISTINCT well_id, seq, log_date, CASE WHEN depth = -999.25 OR isnan(depth) THEN NULL ELSE depth END AS depth FROM well_logs),
h AS (SELECT *, max(depth) OVER (PARTITION BY well_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
      FROM m WHERE depth IS NOT NULL)
SELECT well_id, seq, log_date, depth, high_water FROM h WHERE depth <= high_water
