WITH src AS (
SELECT DISTINCT well_id, seq, log_date, depth, dgrc, btvpvs, btcs, btsflag, btcss, r15p, r09p, r39p, r27p, ewxt, alcdlc, tnps, aldclc, phi, sw FROM (
  SELECT *, max(seq) OVER (PARTITION BY well_id, depth) AS top FROM (SELECT well_id, seq, log_date, CASE WHEN depth = -999.25 OR isnan(depth) THEN NULL ELSE depth END AS depth, CASE WHEN dgrc = -999.25 OR isnan(dgrc) THEN NULL ELSE dgrc END AS dgrc, CASE WHEN btvpvs = -999.25 OR isnan(btvpvs) THEN NULL ELSE btvpvs END AS btvpvs, CASE WHEN btcs = -999.25 OR isnan(btcs) THEN NULL ELSE btcs END AS btcs, CASE WHEN btsflag = -999.25 OR isnan(btsflag) THEN NULL ELSE btsflag END AS btsflag, CASE WHEN btcss = -999.25 OR isnan(btcss) THEN NULL ELSE btcss END AS btcss, CASE WHEN r15p = -999.25 OR isnan(r15p) THEN NULL ELSE r15p END AS r15p, CASE WHEN r09p = -999.25 OR isnan(r09p) THEN NULL ELSE r09p END AS r09p, CASE WHEN r39p = -999.25 OR isnan(r39p) THEN NULL ELSE r39p END AS r39p, CASE WHEN r27p = -999.25 OR isnan(r27p) THEN NULL ELSE r27p END AS r27p, CASE WHEN ewxt = -999.25 OR isnan(ewxt) THEN NULL ELSE ewxt END AS ewxt, CASE WHEN alcdlc = -999.25 OR isnan(alcdlc) THEN NULL ELSE alcdlc END AS alcdlc, CASE WHEN tnps = -999.25 OR isnan(tnps) THEN NULL ELSE tnps END AS tnps, CASE WHEN aldclc = -999.25 OR isnan(aldclc) THEN NULL ELSE aldclc END AS aldclc, CASE WHEN phi = -999.25 OR isnan(phi) THEN NULL ELSE phi END AS phi, CASE WHEN sw = -999.25 OR isnan(sw) THEN NULL ELSE sw END AS sw FROM (SELECT *, CASE WHEN (r15p IS NOT NULL AND r15p <> 0 AND r15p <> -999.25) THEN 1 - r15p / 2.65::DOUBLE END AS phi, CASE WHEN (r09p IS NOT NULL AND r09p <> 0 AND r09p <> -999.25) AND (r39p IS NOT NULL AND r39p <> 0 AND r39p <> -999.25) AND 1 + r09p / r39p <> 0 THEN 1 / (1 + r09p / r39p) END AS sw FROM well_logs WHERE NOT ((r09p IS NOT NULL AND r09p <> 0 AND r09p <> -999.25) AND (r39p IS NOT NULL AND r39p <> 0 AND r39p <> -999.25) AND 1 + r09p / r39p = 0) AND log_date = DATE '2026-03-20'))
) WHERE seq = top AND depth BETWEEN 7500 AND 11000
)
SELECT well_id, 'count' AS stat, printf('%.2f', CAST(count(depth) AS DOUBLE)) AS DEPTH, printf('%.2f', CAST(count(dgrc) AS DOUBLE)) AS DGRC, printf('%.2f', CAST(count(btvpvs) AS DOUBLE)) AS BTVPVS, printf('%.2f', CAST(count(btcs) AS DOUBLE)) AS BTCS, printf('%.2f', CAST(count(btsflag) AS DOUBLE)) AS BTSFLAG, printf('%.2f', CAST(count(btcss) AS DOUBLE)) AS BTCSS, printf('%.2f', CAST(count(r15p) AS DOUBLE)) AS R15P, printf('%.2f', CAST(count(r09p) AS DOUBLE)) AS R09P, printf('%.2f', CAST(count(r39p) AS DOUBLE)) AS R39P, printf('%.2f', CAST(count(r27p) AS DOUBLE)) AS R27P, printf('%.2f', CAST(count(ewxt) AS DOUBLE)) AS EWXT, printf('%.2f', CAST(count(alcdlc) AS DOUBLE)) AS ALCDLC, printf('%.2f', CAST(count(tnps) AS DOUBLE)) AS TNPS, printf('%.2f', CAST(count(aldclc) AS DOUBLE)) AS ALDCLC, printf('%.2f', CAST(count(phi) AS DOUBLE)) AS PHI, printf('%.2f', CAST(count(sw) AS DOUBLE)) AS SW FROM src GROUP BY well_id
UNION ALL
SELECT well_id, 'mean' AS stat, printf('%.2f', CAST(avg(depth) AS DOUBLE)) AS DEPTH, printf('%.2f', CAST(avg(dgrc) AS DOUBLE)) AS DGRC, printf('%.2f', CAST(avg(btvpvs) AS DOUBLE)) AS BTVPVS, printf('%.2f', CAST(avg(btcs) AS DOUBLE)) AS BTCS, printf('%.2f', CAST(avg(btsflag) AS DOUBLE)) AS BTSFLAG, printf('%.2f', CAST(avg(btcss) AS DOUBLE)) AS BTCSS, printf('%.2f', CAST(avg(r15p) AS DOUBLE)) AS R15P, printf('%.2f', CAST(avg(r09p) AS DOUBLE)) AS R09P, printf('%.2f', CAST(avg(r39p) AS DOUBLE)) AS R39P, printf('%.2f', CAST(avg(r27p) AS DOUBLE)) AS R27P, printf('%.2f', CAST(avg(ewxt) AS DOUBLE)) AS EWXT, printf('%.2f', CAST(avg(alcdlc) AS DOUBLE)) AS ALCDLC, printf('%.2f', CAST(avg(tnps) AS DOUBLE)) AS TNPS, printf('%.2f', CAST(avg(aldclc) AS DOUBLE)) AS ALDCLC, printf('%.2f', CAST(avg(phi) AS DOUBLE)) AS PHI, printf('%.2f', CAST(avg(sw) AS DOUBLE)) AS SW FROM src GROUP BY well_id
UNION ALL
SELECT well_id, 'std' AS stat, printf('%.2f', CAST(stddev_samp(depth) AS DOUBLE)) AS DEPTH, printf('%.2f', CAST(stddev_samp(dgrc) AS DOUBLE)) AS DGRC, printf('%.2f', CAST(stddev_samp(btvpvs) AS DOUBLE)) AS BTVPVS, printf('%.2f', CAST(stddev_samp(btcs) AS DOUBLE)) AS BTCS, printf('%.2f', CAST(stddev_samp(btsflag) AS DOUBLE)) AS BTSFLAG, printf('%.2f', CAST(stddev_samp(btcss) AS DOUBLE)) AS BTCSS, printf('%.2f', CAST(stddev_samp(r15p) AS DOUBLE)) AS R15P, printf('%.2f', CAST(stddev_samp(r09p) AS DOUBLE)) AS R09P, printf('%.2f', CAST(stddev_samp(r39p) AS DOUBLE)) AS R39P, printf('%.2f', CAST(stddev_samp(r27p) AS DOUBLE)) AS R27P, printf('%.2f', CAST(stddev_samp(ewxt) AS DOUBLE)) AS EWXT, printf('%.2f', CAST(stddev_samp(alcdlc) AS DOUBLE)) AS ALCDLC, printf('%.2f', CAST(stddev_samp(tnps) AS DOUBLE)) AS TNPS, printf('%.2f', CAST(stddev_samp(aldclc) AS DOUBLE)) AS ALDCLC, printf('%.2f', CAST(stddev_samp(phi) AS DOUBLE)) AS PHI, printf('%.2f', CAST(stddev_samp(sw) AS DOUBLE)) AS SW FROM src GROUP BY well_id
UNION ALL
SELECT well_id, 'min' AS stat, printf('%.2f', CAST(min(depth) AS DOUBLE)) AS DEPTH, printf('%.2f', CAST(min(dgrc) AS DOUBLE)) AS DGRC, printf('%.2f', CAST(min(btvpvs) AS DOUBLE)) AS BTVPVS, printf('%.2f', CAST(min(btcs) AS DOUBLE)) AS BTCS, printf('%.2f', CAST(min(btsflag) AS DOUBLE)) AS BTSFLAG, printf('%.2f', CAST(min(btcss) AS DOUBLE)) AS BTCSS, printf('%.2f', CAST(min(r15p) AS DOUBLE)) AS R15P, printf('%.2f', CAST(min(r09p) AS DOUBLE)) AS R09P, printf('%.2f', CAST(min(r39p) AS DOUBLE)) AS R39P, printf('%.2f', CAST(min(r27p) AS DOUBLE)) AS R27P, printf('%.2f', CAST(min(ewxt) AS DOUBLE)) AS EWXT, printf('%.2f', CAST(min(alcdlc) AS DOUBLE)) AS ALCDLC, printf('%.2f', CAST(min(tnps) AS DOUBLE)) AS TNPS, printf('%.2f', CAST(min(aldclc) AS DOUBLE)) AS ALDCLC, printf('%.2f', CAST(min(phi) AS DOUBLE)) AS PHI, printf('%.2f', CAST(min(sw) AS DOUBLE)) AS SW FROM src GROUP BY well_id
UNION ALL
SELECT well_id, '25%' AS stat, printf('%.2f', CAST(quantile_cont(depth, 0.25) AS DOUBLE)) AS DEPTH, printf('%.2f', CAST(quantile_cont(dgrc, 0.25) AS DOUBLE)) AS DGRC, printf('%.2f', CAST(quantile_cont(btvpvs, 0.25) AS DOUBLE)) AS BTVPVS, printf('%.2f', CAST(quantile_cont(btcs, 0.25) AS DOUBLE)) AS BTCS, printf('%.2f', CAST(quantile_cont(btsflag, 0.25) AS DOUBLE)) AS BTSFLAG, printf('%.2f', CAST(quantile_cont(btcss, 0.25) AS DOUBLE)) AS BTCSS, printf('%.2f', CAST(quantile_cont(r15p, 0.25) AS DOUBLE)) AS R15P, printf('%.2f', CAST(quantile_cont(r09p, 0.25) AS DOUBLE)) AS R09P, printf('%.2f', CAST(quantile_cont(r39p, 0.25) AS DOUBLE)) AS R39P, printf('%.2f', CAST(quantile_cont(r27p, 0.25) AS DOUBLE)) AS R27P, printf('%.2f', CAST(quantile_cont(ewxt, 0.25) AS DOUBLE)) AS EWXT, printf('%.2f', CAST(quantile_cont(alcdlc, 0.25) AS DOUBLE)) AS ALCDLC, printf('%.2f', CAST(quantile_cont(tnps, 0.25) AS DOUBLE)) AS TNPS, printf('%.2f', CAST(quantile_cont(aldclc, 0.25) AS DOUBLE)) AS ALDCLC, printf('%.2f', CAST(quantile_cont(phi, 0.25) AS DOUBLE)) AS PHI, printf('%.2f', CAST(quantile_cont(sw, 0.25) AS DOUBLE)) AS SW FROM src GROUP BY well_id
UNION ALL
SELECT well_id, '50%' AS stat, printf('%.2f', CAST(quantile_cont(depth, 0.5) AS DOUBLE)) AS DEPTH, printf('%.2f', CAST(quantile_cont(dgrc, 0.5) AS DOUBLE)) AS DGRC, printf('%.2f', CAST(quantile_cont(btvpvs, 0.5) AS DOUBLE)) AS BTVPVS, printf('%.2f', CAST(quantile_cont(btcs, 0.5) AS DOUBLE)) AS BTCS, printf('%.2f', CAST(quantile_cont(btsflag, 0.5) AS DOUBLE)) AS BTSFLAG, printf('%.2f', CAST(quantile_cont(btcss, 0.5) AS DOUBLE)) AS BTCSS, printf('%.2f', CAST(quantile_cont(r15p, 0.5) AS DOUBLE)) AS R15P, printf('%.2f', CAST(quantile_cont(r09p, 0.5) AS DOUBLE)) AS R09P, printf('%.2f', CAST(quantile_cont(r39p, 0.5) AS DOUBLE)) AS R39P, printf('%.2f', CAST(quantile_cont(r27p, 0.5) AS DOUBLE)) AS R27P, printf('%.2f', CAST(quantile_cont(ewxt, 0.5) AS DOUBLE)) AS EWXT, printf('%.2f', CAST(quantile_cont(alcdlc, 0.5) AS DOUBLE)) AS ALCDLC, printf('%.2f', CAST(quantile_cont(tnps, 0.5) AS DOUBLE)) AS TNPS, printf('%.2f', CAST(quantile_cont(aldclc, 0.5) AS DOUBLE)) AS ALDCLC, printf('%.2f', CAST(quantile_cont(phi, 0.5) AS DOUBLE)) AS PHI, printf('%.2f', CAST(quantile_cont(sw, 0.5) AS DOUBLE)) AS SW FROM src GROUP BY well_id
UNION ALL
SELECT well_id, '75%' AS stat, printf('%.2f', CAST(quantile_cont(depth, 0.75) AS DOUBLE)) AS DEPTH, printf('%.2f', CAST(quantile_cont(dgrc, 0.75) AS DOUBLE)) AS DGRC, printf('%.2f', CAST(quantile_cont(btvpvs, 0.75) AS DOUBLE)) AS BTVPVS, printf('%.2f', CAST(quantile_cont(btcs, 0.75) AS DOUBLE)) AS BTCS, printf('%.2f', CAST(quantile_cont(btsflag, 0.75) AS DOUBLE)) AS BTSFLAG, printf('%.2f', CAST(quantile_cont(btcss, 0.75) AS DOUBLE)) AS BTCSS, printf('%.2f', CAST(quantile_cont(r15p, 0.75) AS DOUBLE)) AS R15P, printf('%.2f', CAST(quantile_cont(r09p, 0.75) AS DOUBLE)) AS R09P, printf('%.2f', CAST(quantile_cont(r39p, 0.75) AS DOUBLE)) AS R39P, printf('%.2f', CAST(quantile_cont(r27p, 0.75) AS DOUBLE)) AS R27P, printf('%.2f', CAST(quantile_cont(ewxt, 0.75) AS DOUBLE)) AS EWXT, printf('%.2f', CAST(quantile_cont(alcdlc, 0.75) AS DOUBLE)) AS ALCDLC, printf('%.2f', CAST(quantile_cont(tnps, 0.75) AS DOUBLE)) AS TNPS, printf('%.2f', CAST(quantile_cont(aldclc, 0.75) AS DOUBLE)) AS ALDCLC, printf('%.2f', CAST(quantile_cont(phi, 0.75) AS DOUBLE)) AS PHI, printf('%.2f', CAST(quantile_cont(sw, 0.75) AS DOUBLE)) AS SW FROM src GROUP BY well_id
UNION ALL
SELECT well_id, 'max' AS stat, printf('%.2f', CAST(max(depth) AS DOUBLE)) AS DEPTH, printf('%.2f', CAST(max(dgrc) AS DOUBLE)) AS DGRC, printf('%.2f', CAST(max(btvpvs) AS DOUBLE)) AS BTVPVS, printf('%.2f', CAST(max(btcs) AS DOUBLE)) AS BTCS, printf('%.2f', CAST(max(btsflag) AS DOUBLE)) AS BTSFLAG, printf('%.2f', CAST(max(btcss) AS DOUBLE)) AS BTCSS, printf('%.2f', CAST(max(r15p) AS DOUBLE)) AS R15P, printf('%.2f', CAST(max(r09p) AS DOUBLE)) AS R09P, printf('%.2f', CAST(max(r39p) AS DOUBLE)) AS R39P, printf('%.2f', CAST(max(r27p) AS DOUBLE)) AS R27P, printf('%.2f', CAST(max(ewxt) AS DOUBLE)) AS EWXT, printf('%.2f', CAST(max(alcdlc) AS DOUBLE)) AS ALCDLC, printf('%.2f', CAST(max(tnps) AS DOUBLE)) AS TNPS, printf('%.2f', CAST(max(aldclc) AS DOUBLE)) AS ALDCLC, printf('%.2f', CAST(max(phi) AS DOUBLE)) AS PHI, printf('%.2f', CAST(max(sw) AS DOUBLE)) AS SW FROM src GROUP BY well_id
