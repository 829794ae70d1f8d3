SELECT well_id, seq, CASE WHEN (r09p IS NOT NULL AND r09p <> 0 AND r09p <> -999.25) AND (r39p IS NOT NULL AND r39p <> 0 AND r39p <> -999.25) AND 1 + r09p / r39p <> 0 THEN 1 / (1 + r09p / r39p) END AS sw FROM well_logs
