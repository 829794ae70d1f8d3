WITH stripped AS (
  SELECT file_name, line_no, trim(line, E' \t\r\n\x0b\x0c') AS text FROM las_lines),
placed AS (
  SELECT *, max(CASE WHEN text LIKE '~%' THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no) AS opened FROM stripped),
parameters AS (
  SELECT p.file_name, p.line_no, upper(substr(o.text, 2, 1)) AS section, p.text, strpos(p.text, '.') AS dot,
         length(p.text) - strpos(reverse(p.text), ':') + 1 AS colon
  FROM placed p JOIN stripped o ON p.file_name = o.file_name AND p.opened = o.line_no
  WHERE p.text NOT LIKE '~%' AND p.text NOT LIKE '#%' AND contains(p.text, '.') AND contains(p.text, ':')),
cut AS (
  SELECT *, substr(text, dot + 1, colon - dot - 1) AS middle FROM parameters WHERE dot < colon AND section IN ('V', 'W', 'C', 'P')),
named AS (
  SELECT file_name, line_no, split_part(file_name, '_', 1) AS well_id, section, trim(substr(text, 1, dot - 1), E' \t\r') AS mnemonic,
         trim(substr(text, colon + 1), E' \t\r') AS descr, regexp_extract(middle, '^\S*') AS unit,
         trim(substr(middle, length(regexp_extract(middle, '^\S*')) + 1), E' \t\r') AS value_text
  FROM cut)
SELECT *, CASE WHEN regexp_full_match(value_text, '(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?') THEN CAST(value_text AS DOUBLE) END AS value FROM named
