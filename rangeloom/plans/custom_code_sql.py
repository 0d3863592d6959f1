"""DuckDB reference SQL for the queries in `rangeloom.plans.custom_code`."""

from string import ascii_lowercase, ascii_uppercase

from rangeloom.plans.shared_sql import (
    PAIR_LINES,
    RECORDS,
    REQUESTS,
    TAB,
    dotted,
    parsed_lines_sql,
)

USER_MAPPER = f"""
WITH {RECORDS}
SELECT line_id, generate_subscripts(pieces, 1)::INT AS piece_no, unnest(pieces) AS piece
FROM (
    SELECT line_id, [piece FOR piece IN string_split(rec_value, ' ') IF piece != ''] AS pieces
    FROM records
)
"""

USER_REDUCER = f"""
WITH {REQUESTS}
SELECT address, min(line_id) AS first_line_id, max(line_id) AS last_line_id, web_server,
    count(*) AS n_requests
FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY line_id)
        - row_number() OVER (PARTITION BY address, web_server ORDER BY line_id) AS run
    FROM requests
)
GROUP BY address, web_server, run
"""

USER_COMBINER = f"""
WITH {REQUESTS}
SELECT address, count(*) AS n_requests, sum(strlen(line))::BIGINT AS line_bytes,
    string_agg(DISTINCT web_server, ',' ORDER BY web_server) AS servers
FROM requests
GROUP BY address
"""

CHAINED_STAGES_JOB = f"""
WITH {RECORDS}, lowered AS (
    SELECT DISTINCT number, translate(rec_value, '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM records
    WHERE number IS NOT NULL
)
FROM (SELECT number AS rec_key, unnest(string_split(text, {TAB})) AS rec_value FROM lowered)
WHERE rec_value != ''
"""

CONFIGURED_JOB = f"""
SELECT *, row_number() OVER (PARTITION BY out_file ORDER BY word) AS pos
FROM (
    SELECT piece AS word, count(*) AS n, (strlen(piece) % 4)::INT AS out_file
    FROM ({USER_MAPPER})
    GROUP BY piece
)
"""

LINE_BATCHES_JOB = f"""
SELECT file_name, batch_no, count(*) AS n_lines, n_lines - count(client) AS n_failures,
    count(DISTINCT subnet) AS n_subnets,
    arg_max({dotted("subnet")} || ' ' || rest, line_id) FILTER (client IS NOT NULL) AS last_line,
    CASE n_failures WHEN 0 THEN 'Complete Success' WHEN n_lines THEN 'Total Failure'
        ELSE 'Partial Success' END AS status
FROM (
    SELECT *, client // 256 * 256 AS subnet,
        (row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1) // 100 AS batch_no
    FROM {parsed_lines_sql("access_log")}
)
GROUP BY file_name, batch_no
"""

USER_COUNTERS_JOB = f"""
WITH lines AS MATERIALIZED (
    FROM {parsed_lines_sql("(SELECT line FROM access_log UNION ALL SELECT line FROM range_lines)")}
), keys AS (
    SELECT client, pair_begin, pair_end, count(*) AS size
    FROM lines
    WHERE client IS NOT NULL OR pair_begin <= pair_end
    GROUP BY ALL
), raised(counter_group, counter, amount) AS (
    SELECT 'map', 'TOTAL INPUT', 1 FROM lines
    UNION ALL SELECT 'map', 'TOTAL OUTPUT', size FROM keys
    UNION ALL SELECT 'reduce', 'TOTAL KEYS', 1 FROM keys
    UNION ALL SELECT 'reduce', 'SPACE KEYS', 1 FROM keys WHERE client IS NULL
    UNION ALL SELECT 'reduce', 'SPACE VALUES', size FROM keys WHERE client IS NULL
    UNION ALL SELECT 'histogram', size::VARCHAR, 1 FROM keys
)
SELECT counter_group, counter, sum(amount)::BIGINT AS n FROM raised GROUP BY ALL
"""

COLUMN_BATCHES_JOB = f"""
WITH {PAIR_LINES}
SELECT file_name, coalesce(length(abs(rec_value::HUGEINT)::VARCHAR), 0)::INT AS n_digits,
    count(*) AS n, min(rec_key) AS first_key, min(rec_value) AS min_value,
    max(rec_value) AS max_value, sum(rec_value)::DECIMAL(38, 0) AS total_value
FROM pair_lines
WHERE rec_key IS NOT NULL
GROUP BY ALL
"""
