WITH d AS (
  SELECT DISTINCT well_id, CASE WHEN depth = -999.25 OR isnan(depth) THEN NULL ELSE depth END AS depth FROM well_logs
), m AS (SELECT * FROM d WHERE depth IS NOT NULL),
s AS (SELECT well_id, round(depth - lag(depth) OVER (PARTITION BY well_id ORDER BY depth), 2) AS gap FROM m),
h AS (SELECT well_id, gap, count(*) AS n FROM s WHERE gap IS NOT NULL GROUP BY well_id, gap),
st AS (SELECT well_id, arg_max(gap, n * 1e9 - gap) AS step FROM h GROUP BY well_id),
g AS (SELECT h.well_id, sum(CASE WHEN h.gap > st.step * 1.5 THEN h.n ELSE 0 END) AS gaps FROM h JOIN st USING (well_id) GROUP BY h.well_id),
w AS (SELECT well_id, count(*) AS depths, min(depth) AS min_depth, max(depth) AS max_depth FROM m GROUP BY well_id)
SELECT w.well_id, w.depths, w.min_depth, w.max_depth, st.step,
  CAST(round((w.max_depth - w.min_depth) / st.step) + 1 AS BIGINT) AS expected,
  CAST(round((w.max_depth - w.min_depth) / st.step) + 1 AS BIGINT) - w.depths AS missing,
  CAST(g.gaps AS BIGINT) AS gaps
FROM w LEFT JOIN st USING (well_id) LEFT JOIN g USING (well_id)
