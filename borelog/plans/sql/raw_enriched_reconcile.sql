SELECT well_id, log_date, count(*) AS raw_rows, count(*) FILTER (WHERE ((r09p IS NOT NULL AND r09p <> 0 AND r09p <> -999.25) AND (r39p IS NOT NULL AND r39p <> 0 AND r39p <> -999.25) AND 1 + r09p / r39p = 0)) AS singular_rows,
  count(*) - count(*) FILTER (WHERE ((r09p IS NOT NULL AND r09p <> 0 AND r09p <> -999.25) AND (r39p IS NOT NULL AND r39p <> 0 AND r39p <> -999.25) AND 1 + r09p / r39p = 0)) AS enriched_rows,
  count(*) FILTER (WHERE depth IS NULL AND dgrc IS NULL AND btvpvs IS NULL AND btcs IS NULL AND btsflag IS NULL AND btcss IS NULL AND r15p IS NULL AND r09p IS NULL AND r39p IS NULL AND r27p IS NULL AND ewxt IS NULL AND alcdlc IS NULL AND tnps IS NULL AND aldclc IS NULL) AS all_null_rows
FROM well_logs GROUP BY well_id, log_date
