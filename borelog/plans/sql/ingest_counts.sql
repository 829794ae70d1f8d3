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
SELECT file_name, split_part(file_name, '_', 1) AS well_id,
       count(*) FILTER (WHERE candidate) AS candidates,
       count(*) FILTER (WHERE sample) AS accepted
FROM s GROUP BY file_name
