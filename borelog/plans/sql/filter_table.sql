SELECT well_id, seq, log_date, depth, dgrc, btvpvs, btcs, btsflag, btcss, r15p, r09p, r39p, r27p, ewxt, alcdlc, tnps, aldclc FROM well_logs
WHERE depth >= 8000 AND NOT isnan(depth) AND r15p > 2 AND NOT isnan(r15p) AND contains(well_id, '-H')
