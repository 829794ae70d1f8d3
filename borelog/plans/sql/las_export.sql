WITH judged AS (
  SELECT *, r15p IS NOT NULL AND r15p NOT IN (0, -999.25) AS ok_phi, r09p IS NOT NULL AND r09p NOT IN (0, -999.25) AND r39p IS NOT NULL AND r39p NOT IN (0, -999.25) AS ok_sw FROM well_logs),
derived AS (
  SELECT *, CASE WHEN ok_phi THEN 1 - r15p / 2.65::DOUBLE END AS phi,
         CASE WHEN ok_sw AND 1 + r09p / r39p <> 0 THEN 1 / (1 + r09p / r39p) END AS sw
  FROM judged WHERE NOT (ok_sw AND 1 + r09p / r39p = 0)),
masked AS (
  SELECT DISTINCT well_id, seq, CASE WHEN NOT isnan(depth) AND depth <> -999.25 THEN depth END AS depth, CASE WHEN NOT isnan(dgrc) AND dgrc <> -999.25 THEN dgrc END AS dgrc, CASE WHEN NOT isnan(btvpvs) AND btvpvs <> -999.25 THEN btvpvs END AS btvpvs, CASE WHEN NOT isnan(btcs) AND btcs <> -999.25 THEN btcs END AS btcs, CASE WHEN NOT isnan(btsflag) AND btsflag <> -999.25 THEN btsflag END AS btsflag, CASE WHEN NOT isnan(btcss) AND btcss <> -999.25 THEN btcss END AS btcss, CASE WHEN NOT isnan(r15p) AND r15p <> -999.25 THEN r15p END AS r15p, CASE WHEN NOT isnan(r09p) AND r09p <> -999.25 THEN r09p END AS r09p, CASE WHEN NOT isnan(r39p) AND r39p <> -999.25 THEN r39p END AS r39p, CASE WHEN NOT isnan(r27p) AND r27p <> -999.25 THEN r27p END AS r27p, CASE WHEN NOT isnan(ewxt) AND ewxt <> -999.25 THEN ewxt END AS ewxt, CASE WHEN NOT isnan(alcdlc) AND alcdlc <> -999.25 THEN alcdlc END AS alcdlc, CASE WHEN NOT isnan(tnps) AND tnps <> -999.25 THEN tnps END AS tnps, CASE WHEN NOT isnan(aldclc) AND aldclc <> -999.25 THEN aldclc END AS aldclc, CASE WHEN NOT isnan(phi) AND phi <> -999.25 THEN phi END AS phi, CASE WHEN NOT isnan(sw) AND sw <> -999.25 THEN sw END AS sw FROM derived),
latest AS (
  SELECT * FROM masked WHERE depth IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY well_id, depth ORDER BY seq DESC) = 1)
SELECT well_id, row_number() OVER (PARTITION BY well_id ORDER BY depth) AS row_no, depth, dgrc, btvpvs, btcs, btsflag, btcss, r15p, r09p, r39p, r27p, ewxt, alcdlc, tnps, aldclc, phi, sw FROM latest
