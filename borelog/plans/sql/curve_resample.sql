WITH clean AS (SELECT DISTINCT well_id, seq, CASE WHEN isfinite(depth) AND depth <> -999.25 THEN depth END AS depth, CASE WHEN isfinite(dgrc) AND dgrc <> -999.25 THEN dgrc END AS dgrc, CASE WHEN isfinite(btvpvs) AND btvpvs <> -999.25 THEN btvpvs END AS btvpvs, CASE WHEN isfinite(btcs) AND btcs <> -999.25 THEN btcs END AS btcs, CASE WHEN isfinite(btsflag) AND btsflag <> -999.25 THEN btsflag END AS btsflag, CASE WHEN isfinite(btcss) AND btcss <> -999.25 THEN btcss END AS btcss, CASE WHEN isfinite(r15p) AND r15p <> -999.25 THEN r15p END AS r15p, CASE WHEN isfinite(r09p) AND r09p <> -999.25 THEN r09p END AS r09p, CASE WHEN isfinite(r39p) AND r39p <> -999.25 THEN r39p END AS r39p, CASE WHEN isfinite(r27p) AND r27p <> -999.25 THEN r27p END AS r27p, CASE WHEN isfinite(ewxt) AND ewxt <> -999.25 THEN ewxt END AS ewxt, CASE WHEN isfinite(alcdlc) AND alcdlc <> -999.25 THEN alcdlc END AS alcdlc, CASE WHEN isfinite(tnps) AND tnps <> -999.25 THEN tnps END AS tnps, CASE WHEN isfinite(aldclc) AND aldclc <> -999.25 THEN aldclc END AS aldclc FROM well_logs),
latest AS (
  SELECT * FROM clean WHERE depth IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY well_id, depth ORDER BY seq DESC) = 1),
readings AS (
  UNPIVOT latest ON dgrc, btvpvs, btcs, btsflag, btcss, r15p, r09p, r39p, r27p, ewxt, alcdlc, tnps, aldclc INTO NAME curve VALUE reading),
pairs AS (
  SELECT *, lead(depth) OVER w AS next_depth, lead(reading) OVER w AS next_reading
  FROM readings WINDOW w AS (PARTITION BY well_id, curve ORDER BY depth)),
between_pairs AS (
  SELECT *, unnest(generate_series(CAST(floor(depth / 0.5) AS BIGINT) + 1, CAST(ceil(next_depth / 0.5) AS BIGINT) - 1)) * 0.5::DOUBLE AS grid
  FROM pairs WHERE next_depth - depth <= 2),
grid_values AS (
  SELECT well_id, curve, depth AS grid, reading AS value FROM readings WHERE depth / 0.5 = floor(depth / 0.5)
  UNION ALL
  SELECT well_id, curve, grid,
         CASE WHEN curve <> 'btsflag' THEN reading + (next_reading - reading) * (grid - depth) / (next_depth - depth)
              WHEN grid - depth <= next_depth - grid THEN reading ELSE next_reading END
  FROM between_pairs)
SELECT well_id, grid AS depth, max(value) FILTER (curve = 'dgrc') AS dgrc, max(value) FILTER (curve = 'btvpvs') AS btvpvs, max(value) FILTER (curve = 'btcs') AS btcs, max(value) FILTER (curve = 'btsflag') AS btsflag, max(value) FILTER (curve = 'btcss') AS btcss, max(value) FILTER (curve = 'r15p') AS r15p, max(value) FILTER (curve = 'r09p') AS r09p, max(value) FILTER (curve = 'r39p') AS r39p, max(value) FILTER (curve = 'r27p') AS r27p, max(value) FILTER (curve = 'ewxt') AS ewxt, max(value) FILTER (curve = 'alcdlc') AS alcdlc, max(value) FILTER (curve = 'tnps') AS tnps, max(value) FILTER (curve = 'aldclc') AS aldclc
FROM grid_values GROUP BY well_id, grid
