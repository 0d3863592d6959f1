"""DuckDB reference queries for `rangeloom.plans.quality`."""

from rangeloom.plans.shared_sql import (
    PAIR_LINES,
    RECORDS,
    TAB,
    parse_dotted_address_sql,
    quality_status_sql,
    parsed_lines_sql,
)

QUALITY_GATE = f"""
WITH {RECORDS}
SELECT *, n_total - n_parsed AS n_rejected, {quality_status_sql("n_total", "n_parsed")} AS status
FROM (
    SELECT 'file' AS row_scope, file_name, count(*) AS n_total, count(number) AS n_parsed
    FROM records
    GROUP BY file_name
    UNION ALL SELECT 'all', '', count(*), count(number) FROM records
)
"""

FILE_STATUS_JOB = f"""
SELECT file_name, count(*) AS n_lines, count(*) - count(client) AS n_failures,
    CASE count(client) WHEN 0 THEN 'Total Failure' WHEN count(*) THEN 'Complete Success'
        ELSE 'Partial Success' END AS status
FROM {parsed_lines_sql("access_log")}
GROUP BY file_name
"""

AUDIT_PAIR_FILES = f"""
WITH {PAIR_LINES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT is_good) AS n_bad,
    min(line_no) FILTER (NOT is_good) AS first_bad_line, bool_and(is_good) AS loadable
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
    FROM pair_lines
)
GROUP BY file_name
"""

AUDIT_MATCH_ARCHIVE = f"""
WITH fields AS (
    SELECT *, string_split(line, {TAB}) AS parts
    FROM match_archive
    WHERE regexp_full_match(file_name, 'part-[0-9]+')
), read AS (
    SELECT *, {parse_dotted_address_sql("parts[1]")} AS address, {parse_dotted_address_sql("parts[2]")} AS low,
        {parse_dotted_address_sql("parts[3]")} AS high, address + low + high IS NOT NULL AS is_readable
    FROM fields
), followed AS (
    SELECT *, lag(address) OVER (PARTITION BY folder, file_name, is_readable ORDER BY line_id)
        AS earlier
    FROM read
)
SELECT folder, file_name, count(*) AS n_lines, count(*) FILTER (NOT is_readable) AS n_unreadable,
    count(*) FILTER (is_readable AND address NOT BETWEEN low AND high) AS n_outside_range,
    count(*) FILTER (is_readable AND address < earlier) AS n_out_of_order
FROM followed
GROUP BY ALL
"""

ERROR_SUMMARY = f"""
WITH {RECORDS}, errors AS (
    SELECT 'log' AS stage, if(looks_like_log, 'bad address', 'bad log line') AS reason
    FROM {parsed_lines_sql("access_log")}
    WHERE client IS NULL
    UNION ALL
    SELECT 'ranges', if(pair_begin > pair_end, 'out of order', 'invalid key')
    FROM {parsed_lines_sql("range_lines")}
    WHERE point IS NULL AND (pair_begin <= pair_end) IS NOT TRUE
    UNION ALL
    SELECT 'keys', 'number format' FROM records WHERE number IS NULL
)
SELECT stage, reason, count(*) AS n FROM errors GROUP BY ALL
UNION ALL SELECT stage, 'all', count(*) FROM errors GROUP BY stage
UNION ALL SELECT 'all', 'all', count(*) FROM errors
"""
