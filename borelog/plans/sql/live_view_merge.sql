SELECT DISTINCT well_id, seq, log_date, depth, dgrc, btvpvs, btcs, btsflag, btcss, r15p, r09p, r39p, r27p, ewxt, alcdlc, tnps, aldclc, phi, sw FROM (
  SELECT *, max(seq) OVER (PARTITION BY well_id, depth) AS top FROM (SELECT well_id, seq, log_date, CASE WHEN depth = -999.25 OR isnan(depth) THEN NULL ELSE depth END AS depth, CASE WHEN dgrc = -999.25 OR isnan(dgrc) THEN NULL ELSE dgrc END AS dgrc, CASE WHEN btvpvs = -999.25 OR isnan(btvpvs) THEN NULL ELSE btvpvs END AS btvpvs, CASE WHEN btcs = -999.25 OR isnan(btcs) THEN NULL ELSE btcs END AS btcs, CASE WHEN btsflag = -999.25 OR isnan(btsflag) THEN NULL ELSE btsflag END AS btsflag, CASE WHEN btcss = -999.25 OR isnan(btcss) THEN NULL ELSE btcss END AS btcss, CASE WHEN r15p = -999.25 OR isnan(r15p) THEN NULL ELSE r15p END AS r15p, CASE WHEN r09p = -999.25 OR isnan(r09p) THEN NULL ELSE r09p END AS r09p, CASE WHEN r39p = -999.25 OR isnan(r39p) THEN NULL ELSE r39p END AS r39p, CASE WHEN r27p = -999.25 OR isnan(r27p) THEN NULL ELSE r27p END AS r27p, CASE WHEN ewxt = -999.25 OR isnan(ewxt) THEN NULL ELSE ewxt END AS ewxt, CASE WHEN alcdlc = -999.25 OR isnan(alcdlc) THEN NULL ELSE alcdlc END AS alcdlc, CASE WHEN tnps = -999.25 OR isnan(tnps) THEN NULL ELSE tnps END AS tnps, CASE WHEN aldclc = -999.25 OR isnan(aldclc) THEN NULL ELSE aldclc END AS aldclc, CASE WHEN phi = -999.25 OR isnan(phi) THEN NULL ELSE phi END AS phi, CASE WHEN sw = -999.25 OR isnan(sw) THEN NULL ELSE sw END AS sw FROM (SELECT *, CASE WHEN (r15p IS NOT NULL AND r15p <> 0 AND r15p <> -999.25) THEN 1 - r15p / 2.65::DOUBLE END AS phi, CASE WHEN (r09p IS NOT NULL AND r09p <> 0 AND r09p <> -999.25) AND (r39p IS NOT NULL AND r39p <> 0 AND r39p <> -999.25) AND 1 + r09p / r39p <> 0 THEN 1 / (1 + r09p / r39p) END AS sw FROM well_logs WHERE NOT ((r09p IS NOT NULL AND r09p <> 0 AND r09p <> -999.25) AND (r39p IS NOT NULL AND r39p <> 0 AND r39p <> -999.25) AND 1 + r09p / r39p = 0) AND log_date <= DATE '2026-03-20'))
) WHERE seq = top AND depth BETWEEN 7500 AND 11000
