SELECT well_id, curve, present FROM (SELECT well_id, count(CASE WHEN dgrc = -999.25 OR isnan(dgrc) THEN NULL ELSE dgrc END) > 0 AS dgrc, count(CASE WHEN btvpvs = -999.25 OR isnan(btvpvs) THEN NULL ELSE btvpvs END) > 0 AS btvpvs, count(CASE WHEN btcs = -999.25 OR isnan(btcs) THEN NULL ELSE btcs END) > 0 AS btcs, count(CASE WHEN btsflag = -999.25 OR isnan(btsflag) THEN NULL ELSE btsflag END) > 0 AS btsflag, count(CASE WHEN btcss = -999.25 OR isnan(btcss) THEN NULL ELSE btcss END) > 0 AS btcss, count(CASE WHEN r15p = -999.25 OR isnan(r15p) THEN NULL ELSE r15p END) > 0 AS r15p, count(CASE WHEN r09p = -999.25 OR isnan(r09p) THEN NULL ELSE r09p END) > 0 AS r09p, count(CASE WHEN r39p = -999.25 OR isnan(r39p) THEN NULL ELSE r39p END) > 0 AS r39p, count(CASE WHEN r27p = -999.25 OR isnan(r27p) THEN NULL ELSE r27p END) > 0 AS r27p, count(CASE WHEN ewxt = -999.25 OR isnan(ewxt) THEN NULL ELSE ewxt END) > 0 AS ewxt, count(CASE WHEN alcdlc = -999.25 OR isnan(alcdlc) THEN NULL ELSE alcdlc END) > 0 AS alcdlc, count(CASE WHEN tnps = -999.25 OR isnan(tnps) THEN NULL ELSE tnps END) > 0 AS tnps, count(CASE WHEN aldclc = -999.25 OR isnan(aldclc) THEN NULL ELSE aldclc END) > 0 AS aldclc FROM well_logs GROUP BY well_id) UNPIVOT (present FOR curve IN (dgrc, btvpvs, btcs, btsflag, btcss, r15p, r09p, r39p, r27p, ewxt, alcdlc, tnps, aldclc))
