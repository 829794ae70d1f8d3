SELECT well_id, CAST(rank AS INTEGER) AS rank, seq, depth FROM (
  SELECT well_id, seq, depth, row_number() OVER (PARTITION BY well_id ORDER BY depth ASC NULLS LAST, seq) AS rank
  FROM well_logs WHERE log_date = DATE '2026-03-20'
) WHERE rank <= 1000
