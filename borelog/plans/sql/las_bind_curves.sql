WITH m AS (
  SELECT file_name, min(line_no) AS marker FROM las_lines
  WHERE regexp_matches(line, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*~A') GROUP BY file_name
), c AS (
  SELECT l.file_name, l.line_no, l.line,
         regexp_replace(l.line, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS text,
         (m.marker IS NULL OR l.line_no > m.marker) AS in_section
  FROM las_lines l LEFT JOIN m USING (file_name)
), k AS (
  SELECT *, in_section AND text <> '' AND NOT starts_with(text, '#') AS candidate,
         regexp_extract_all(text, '[^\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS tokens
  FROM c
), s AS (
  SELECT *, candidate AND len(tokens) >= 14
            AND list_bool_and(list_transform(tokens, lambda t: regexp_matches(t, '(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?|nan)$'))) AS sample
  FROM k
)
SELECT file_name, line_no, CASE WHEN regexp_matches(tokens[1], '(?i)^[+-]?nan$') THEN 'nan'::DOUBLE ELSE CAST(tokens[1] AS DOUBLE) END AS depth, CASE WHEN regexp_matches(tokens[2], '(?i)^[+-]?nan$') THEN 'nan'::DOUBLE ELSE CAST(tokens[2] AS DOUBLE) END AS dgrc, CASE WHEN regexp_matches(tokens[3], '(?i)^[+-]?nan$') THEN 'nan'::DOUBLE ELSE CAST(tokens[3] AS DOUBLE) END AS btvpvs, CASE WHEN regexp_matches(tokens[4], '(?i)^[+-]?nan$') THEN 'nan'::DOUBLE ELSE CAST(tokens[4] AS DOUBLE) END AS btcs, CASE WHEN regexp_matches(tokens[5], '(?i)^[+-]?nan$') THEN 'nan'::DOUBLE ELSE CAST(tokens[5] AS DOUBLE) END AS btsflag, CASE WHEN regexp_matches(tokens[6], '(?i)^[+-]?nan$') THEN 'nan'::DOUBLE ELSE CAST(tokens[6] AS DOUBLE) END AS btcss, CASE WHEN regexp_matches(tokens[7], '(?i)^[+-]?nan$') THEN 'nan'::DOUBLE ELSE CAST(tokens[7] AS DOUBLE) END AS r15p, CASE WHEN regexp_matches(tokens[8], '(?i)^[+-]?nan$') THEN 'nan'::DOUBLE ELSE CAST(tokens[8] AS DOUBLE) END AS r09p, CASE WHEN regexp_matches(tokens[9], '(?i)^[+-]?nan$') THEN 'nan'::DOUBLE ELSE CAST(tokens[9] AS DOUBLE) END AS r39p, CASE WHEN regexp_matches(tokens[10], '(?i)^[+-]?nan$') THEN 'nan'::DOUBLE ELSE CAST(tokens[10] AS DOUBLE) END AS r27p, CASE WHEN regexp_matches(tokens[11], '(?i)^[+-]?nan$') THEN 'nan'::DOUBLE ELSE CAST(tokens[11] AS DOUBLE) END AS ewxt, CASE WHEN regexp_matches(tokens[12], '(?i)^[+-]?nan$') THEN 'nan'::DOUBLE ELSE CAST(tokens[12] AS DOUBLE) END AS alcdlc, CASE WHEN regexp_matches(tokens[13], '(?i)^[+-]?nan$') THEN 'nan'::DOUBLE ELSE CAST(tokens[13] AS DOUBLE) END AS tnps, CASE WHEN regexp_matches(tokens[14], '(?i)^[+-]?nan$') THEN 'nan'::DOUBLE ELSE CAST(tokens[14] AS DOUBLE) END AS aldclc FROM s WHERE sample
