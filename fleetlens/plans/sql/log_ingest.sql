-- The entries of all log files, with their byte offsets and nodes.
WITH lines AS (
    SELECT *,
           sum(strlen(line) + 1) OVER (PARTITION BY folder, source ORDER BY line_no) - strlen(line) - 1 AS byte_offset,
           '(?s)^(\d{4}-\d\d-\d\d)' || CASE
               WHEN source LIKE 'local/%' THEN '\s(\d\d:\d\d:\d\d)(?:\.\d{3})?\s([A-Z]+)\s'
               ELSE 'T(\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\s' || if(
                   source LIKE 'os/%',
                   '([a-z]{3,8}):\s+(?:\d{4}-\d\d-\d\d\s\d\d:\d\d:\d\d(?:[.,]\d{3})?)?(?:\s+\d+\s+)?(?:[A-Z]{3,8})?\s*',
                   '([a-z]{3,7}):\s'
               )
           END AS header
    FROM (SELECT DISTINCT folder, source, line_no, line FROM log_lines)
), split AS (
    SELECT *, string_split(regexp_replace(line, header, '\1 \2' || chr(10) || '\3' || chr(10)), chr(10)) AS parts
    FROM lines
    WHERE line != ''
), entries AS (
    SELECT folder, source, min(byte_offset)::BIGINT AS byte_offset, any_value(parts[-3]) AS time,
           upper(any_value(parts[-2])) AS level, string_agg(parts[-1], chr(10) ORDER BY line_no) AS text,
           count(*)::INT AS line_count
    FROM (SELECT *, count(parts[3]) OVER (PARTITION BY folder, source ORDER BY line_no) AS entry FROM split)
    GROUP BY folder, source, entry
)
SELECT folder, source, byte_offset,
       (SELECT min(id) FROM nodes WHERE if(status = 'discover', ip, fqdn) = folder) AS node_id,
       try_strptime(time, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS ts, level, text, line_count
FROM entries
WHERE ts IS NOT NULL AND time NOT LIKE '0000%'
