WITH c AS (
  SELECT session_id, well_id, CASE WHEN isnan(cur) THEN NULL ELSE cur END AS cur FROM (
    SELECT session_id, well_id, arg_max(last_depth, updated_at) AS cur FROM page_cursors GROUP BY session_id, well_id)
)
SELECT session_id, well_id, CAST(rank AS INTEGER) AS rank, seq, depth FROM (
  SELECT c.session_id, w.well_id, w.seq, w.depth,
         row_number() OVER (PARTITION BY c.session_id, w.well_id ORDER BY w.depth ASC NULLS LAST, w.seq) AS rank
  FROM well_logs w JOIN c ON c.well_id = w.well_id
  WHERE c.cur IS NULL OR (w.depth IS NOT NULL AND NOT isnan(w.depth) AND w.depth > c.cur)
) WHERE rank <= 1000
