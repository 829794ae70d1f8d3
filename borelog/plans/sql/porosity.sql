SELECT well_id, seq, CASE WHEN (r15p IS NOT NULL AND r15p <> 0 AND r15p <> -999.25) THEN 1 - r15p / 2.65::DOUBLE END AS phi FROM well_logs
