SELECT well_id, seq, log_date, depth, r09p, r39p FROM well_logs WHERE ((r09p IS NOT NULL AND r09p <> 0 AND r09p <> -999.25) AND (r39p IS NOT NULL AND r39p <> 0 AND r39p <> -999.25) AND 1 + r09p / r39p = 0)
