WITH m AS (
  SELECT file_name, min(line_no) AS marker FROM las_lines
  WHERE regexp_matches(line, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*~A') GROUP BY file_name
)
SELECT l.file_name, l.line_no, l.line
FROM las_lines l LEFT JOIN m USING (file_name)
WHERE m.marker IS NULL OR l.line_no > m.marker
