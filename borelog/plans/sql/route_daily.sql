SELECT well_id, seq, DATE '2026-04-01' AS log_date, 'well_logs_20260401' AS raw_table,
       CASE WHEN ((r09p IS NOT NULL AND r09p <> 0 AND r09p <> -999.25) AND (r39p IS NOT NULL AND r39p <> 0 AND r39p <> -999.25) AND 1 + r09p / r39p = 0) THEN NULL ELSE 'petrophysics.petrophysics_20260401' END AS enriched_table
FROM well_logs
