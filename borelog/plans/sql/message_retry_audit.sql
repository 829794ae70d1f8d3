WITH m AS (SELECT DISTINCT key, value, "partition", "offset" FROM log_messages)
SELECT CAST(key AS VARCHAR) AS well_id, value, count(*) AS copies, min("offset") AS first_offset
FROM m GROUP BY key, value HAVING count(*) >= 2
