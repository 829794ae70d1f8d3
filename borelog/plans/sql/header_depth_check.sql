WITH usable AS (
  SELECT well_id, seq, upper(trim(mnemonic, E' \t\r\n')) AS name, value FROM header_loads WHERE isfinite(value) AND value <> -999.25),
header AS (
  SELECT well_id, arg_max(value, seq) FILTER (name = 'STRT') AS header_start, arg_max(value, seq) FILTER (name = 'STOP') AS header_stop,
         arg_max(value, seq) FILTER (name = 'STEP') AS header_step
  FROM usable GROUP BY well_id),
depths AS (SELECT DISTINCT well_id, depth FROM well_logs WHERE isfinite(depth) AND depth <> -999.25),
gaps AS (SELECT *, lead(depth) OVER (PARTITION BY well_id ORDER BY depth) - depth AS gap FROM depths),
logged AS (
  SELECT well_id, min(depth) AS logged_start, max(depth) AS logged_stop, median(gap) AS logged_step FROM gaps GROUP BY well_id),
wells AS (SELECT well_id FROM well_logs UNION SELECT well_id FROM header_loads),
checked AS (
  SELECT *, abs(header_start - logged_start) <= 1.5 * logged_step AS start_ok, abs(header_stop - logged_stop) <= 1.5 * logged_step AS stop_ok,
         abs(header_step - logged_step) <= 0.05::DOUBLE * logged_step AS step_ok
  FROM wells LEFT JOIN header USING (well_id) LEFT JOIN logged USING (well_id))
SELECT well_id, header_start, header_stop, header_step, logged_start, logged_stop, logged_step, start_ok, stop_ok, step_ok,
       coalesce(NOT start_ok, false) OR coalesce(NOT stop_ok, false) OR coalesce(NOT step_ok, false) AS disagrees
FROM checked
