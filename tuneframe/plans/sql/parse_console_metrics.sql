WITH dictionaries AS (
    SELECT DISTINCT entry_id, run_id, string_split(regexp_extract(line, '\{([^{]*)\}$', 1), ', ') AS pairs
    FROM console_lines
), printed AS (
    SELECT entry_id, run_id, unnest(pairs) AS pair, unnest(range(len(pairs))) AS place
    FROM dictionaries
    WHERE list_bool_and(list_transform(
        pairs, lambda p: regexp_full_match(p, '''\w+'': (-?\d+(\.\d+)?([eE][-+]?\d+)?|nan|inf|-inf)')
    ))
), last_of_each AS (
    SELECT entry_id, run_id, split_part(pair, '''', 2) AS metric,
           try_cast(arg_max(split_part(pair, ' ', 2), place) AS DOUBLE) AS number
    FROM printed
    GROUP BY entry_id, run_id, metric
)
SELECT entry_id, run_id, metric, row_number() OVER (PARTITION BY run_id, metric ORDER BY entry_id) AS point,
       CASE WHEN isfinite(number) THEN number END AS value
FROM last_of_each
