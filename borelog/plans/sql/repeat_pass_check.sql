WITH clean AS (SELECT DISTINCT well_id, seq, CASE WHEN isfinite(depth) AND depth <> -999.25 THEN depth END AS depth, CASE WHEN isfinite(dgrc) AND dgrc <> -999.25 THEN dgrc END AS dgrc, CASE WHEN isfinite(btvpvs) AND btvpvs <> -999.25 THEN btvpvs END AS btvpvs, CASE WHEN isfinite(btcs) AND btcs <> -999.25 THEN btcs END AS btcs, CASE WHEN isfinite(btsflag) AND btsflag <> -999.25 THEN btsflag END AS btsflag, CASE WHEN isfinite(btcss) AND btcss <> -999.25 THEN btcss END AS btcss, CASE WHEN isfinite(r15p) AND r15p <> -999.25 THEN r15p END AS r15p, CASE WHEN isfinite(r09p) AND r09p <> -999.25 THEN r09p END AS r09p, CASE WHEN isfinite(r39p) AND r39p <> -999.25 THEN r39p END AS r39p, CASE WHEN isfinite(r27p) AND r27p <> -999.25 THEN r27p END AS r27p, CASE WHEN isfinite(ewxt) AND ewxt <> -999.25 THEN ewxt END AS ewxt, CASE WHEN isfinite(alcdlc) AND alcdlc <> -999.25 THEN alcdlc END AS alcdlc, CASE WHEN isfinite(tnps) AND tnps <> -999.25 THEN tnps END AS tnps, CASE WHEN isfinite(aldclc) AND aldclc <> -999.25 THEN aldclc END AS aldclc FROM well_logs),
readings AS (
  UNPIVOT (SELECT * FROM clean WHERE depth IS NOT NULL) ON dgrc, btvpvs, btcs, btsflag, btcss, r15p, r09p, r39p, r27p, ewxt, alcdlc, tnps, aldclc INTO NAME curve VALUE reading),
repeats AS (
  SELECT *, abs(reading - lag(reading) OVER (PARTITION BY well_id, depth, curve ORDER BY seq)) AS diff FROM readings)
SELECT well_id, curve, count(*) AS repeats, avg(diff) AS mean_abs_diff, max(diff) AS max_abs_diff, min(depth) AS top, max(depth) AS base
FROM repeats WHERE diff IS NOT NULL GROUP BY well_id, curve
