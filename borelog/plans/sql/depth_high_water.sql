SELECT well_id, max(CASE WHEN depth = -999.25 OR isnan(depth) THEN NULL ELSE depth END) AS high_water FROM well_logs GROUP BY well_id
