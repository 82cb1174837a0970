WITH headed AS (
    SELECT DISTINCT *, regexp_extract(
        line,
        '(?s)^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - [^ ]+ - (DEBUG|INFO|WARNING|ERROR|CRITICAL) - (.*)',
        ['level', 'rest']
    ) AS head
    FROM console_lines
), sections AS (
    SELECT *, count(*) FILTER (head.level <> '' OR starts_with(line, '{') OR contains(line, '%|'))
              OVER (PARTITION BY run_id ORDER BY entry_id) AS section
    FROM headed
)
SELECT min(entry_id) AS entry_id, run_id, arg_min(logged_at, entry_id) AS logged_at,
       arg_min(head.level, entry_id) AS level,
       string_agg(CASE WHEN head.level = '' THEN line ELSE head.rest END, chr(10) ORDER BY entry_id) AS message,
       count(*) AS n_lines
FROM sections
GROUP BY run_id, section
HAVING level IN ('WARNING', 'ERROR', 'CRITICAL')
