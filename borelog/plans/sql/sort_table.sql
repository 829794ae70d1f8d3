SELECT well_id, seq, r15p, row_number() OVER (ORDER BY r15p DESC NULLS LAST, seq) AS rank
FROM (SELECT well_id, seq, CASE WHEN r15p = -999.25 OR isnan(r15p) THEN NULL ELSE r15p END AS r15p FROM well_logs)
