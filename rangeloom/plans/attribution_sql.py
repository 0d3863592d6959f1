"""DuckDB reference SQL for the queries in `rangeloom.plans.attribution`."""

from rangeloom.plans.shared_sql import (
    RANGES,
    REQUESTS,
    TAB,
    TIMED_REQUESTS,
    address,
    dotted,
    parse_dotted_address_sql,
    valid_ranges_sql,
    parsed_lines_sql,
    slice_number_sql,
)

_MIXED_INPUT = """(
    SELECT 'access_log' AS source_table, line_id, line FROM access_log
    UNION ALL SELECT 'range_lines', line_id, line FROM range_lines
)"""

_ROUTED = f"""routed AS MATERIALIZED (
    SELECT source_table, line_id, looks_like_log,
        CASE WHEN pair_begin <= pair_end THEN 'range' WHEN point IS NOT NULL THEN 'point'
            WHEN client IS NOT NULL THEN 'log' ELSE 'rejected' END AS kind,
        CASE kind WHEN 'point' THEN point WHEN 'log' THEN client END AS address,
        if(kind = 'range', pair_begin, NULL) AS range_begin,
        if(kind = 'range', pair_end, NULL) AS range_end,
        CASE kind WHEN 'log' THEN rest WHEN 'rejected' THEN NULL ELSE rec_value END AS payload
    FROM {parsed_lines_sql(_MIXED_INPUT)}
), matches AS (
    SELECT p.address, r.range_begin, r.range_end, r.payload AS network, p.payload AS rest
    FROM routed p JOIN routed r ON p.address BETWEEN r.range_begin AND r.range_end
)"""

ATTRIBUTE_LOG_JOB = f"""
WITH {_ROUTED}
SELECT {dotted("address")} AS address, {dotted("range_begin")} AS range_begin,
    {dotted("range_end")} AS range_end, network, rest
FROM matches
"""

ATTRIBUTE_LOG_SLICED_JOB = f"""
WITH {REQUESTS}, {RANGES}
SELECT line_id, range_id, {slice_number_sql("address")} AS slice_no, address,
    range_begin, range_end, network
FROM requests JOIN ranges ON address BETWEEN range_begin AND range_end
"""

WATCHED_RANGE_HITS = f"""
WITH {REQUESTS}
SELECT line_id, address, range_begin, range_end, network
FROM requests JOIN {valid_ranges_sql("watched_ranges")} ON address BETWEEN range_begin AND range_end
"""

NARROWEST_RANGE_ATTRIBUTION = f"""
WITH {REQUESTS}, {RANGES}
SELECT line_id, address, range_id, range_begin, range_end, network
FROM requests LEFT JOIN ranges ON address BETWEEN range_begin AND range_end
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY range_end - range_begin, range_id) = 1
"""

ATTRIBUTION_COUNTERS = f"""
WITH {_ROUTED}
SELECT 'parse' AS counter_group, 'total input' AS counter, count(*) AS n FROM routed
UNION ALL SELECT 'parse', 'prepared keys', count(*) FROM routed WHERE kind IN ('range', 'point')
UNION ALL SELECT 'parse', 'log lines', count(*) FROM routed WHERE kind IN ('log', 'rejected')
UNION ALL SELECT 'parse', 'bad log lines', count(*) FROM routed
    WHERE kind = 'rejected' AND NOT looks_like_log
UNION ALL SELECT 'parse', 'bad addresses', count(*) FROM routed
    WHERE kind = 'rejected' AND looks_like_log
UNION ALL SELECT 'parse', 'valid log lines', count(*) FROM routed WHERE kind = 'log'
UNION ALL SELECT 'validate', 'lookups', count(address) FROM routed
UNION ALL SELECT 'validate', 'ranges', count(range_begin) FROM routed
UNION ALL SELECT 'join', 'matches', count(*) FROM matches
"""


def _result_lines(table: str) -> str:
    return f"""
    SELECT '{table}' AS source_table, folder, coalesce(line, '') AS line,
        string_split(line, {TAB}) AS fields
    FROM {table}
    WHERE regexp_full_match(file_name, 'part-[0-9]+')
    """


def _merge_results_sql(table: str) -> str:
    return f"""
    SELECT row_number() OVER (
        ORDER BY {parse_dotted_address_sql("fields[1]")} NULLS FIRST,
            {parse_dotted_address_sql("fields[2]")} NULLS LAST, {parse_dotted_address_sql("fields[3]")} NULLS LAST,
            fields[4] NULLS LAST, line
    ) AS pos, line
    FROM ({_result_lines(table)})
    """


MERGE_MATCH_FILES_JOB = _merge_results_sql("match_archive")

MERGE_SORTED_RUNS_JOB = _merge_results_sql("legacy_archive")

SORTED_ARCHIVE_JOB = f"""
SELECT range_begin AS watch_begin, range_end AS watch_end, address, source_table, folder, line
FROM (
    SELECT *, {parse_dotted_address_sql("fields[1]")} AS address
    FROM ({_result_lines("match_archive")} UNION ALL {_result_lines("legacy_archive")})
)
JOIN (SELECT DISTINCT range_begin, range_end FROM {valid_ranges_sql("watched_ranges")})
    ON address BETWEEN range_begin AND range_end
"""


def _is_in_covered_cell(table: str) -> str:
    return f"""EXISTS (
        FROM {valid_ranges_sql(table)} WHERE address // 256 BETWEEN range_begin // 256 AND range_end // 256
    )"""


SCREENED_REQUESTS = f"""
WITH {REQUESTS}
SELECT web_server, count(*) AS n_requests,
    count(*) FILTER ({_is_in_covered_cell("range_lines")}) AS n_near_listed,
    count(*) FILTER ({_is_in_covered_cell("watched_ranges")}) AS n_near_watched
FROM requests
GROUP BY web_server
"""

PARSE_ACCESS_LOG = f"""
SELECT line_id, client AS address, if(client IS NULL, NULL, rest) AS rest,
    CASE WHEN NOT looks_like_log THEN 'bad log line' WHEN client IS NULL THEN 'bad address' END
        AS reject_reason
FROM {parsed_lines_sql("access_log")}
"""

ROUTE_RECORDS = f"WITH {_ROUTED} SELECT * EXCLUDE looks_like_log FROM routed"

NORMALIZE_ADDRESSES = f"""
SELECT client_text, n_lines,
    CASE WHEN address IS NULL THEN 'invalid' WHEN contains(client_text, '.') THEN 'dotted'
        ELSE 'hex' END AS notation,
    address, {dotted("address")} AS dotted
FROM (
    SELECT client_text, count(*) AS n_lines, {address("client_text")} AS address
    FROM {parsed_lines_sql("access_log")}
    GROUP BY client_text
)
"""

PARTITION_LOG_BY_SLICE = f"""
WITH {REQUESTS}
SELECT line_id, {slice_number_sql("address")} AS slice_no,
    row_number() OVER (PARTITION BY slice_no ORDER BY address, line_id) AS pos, address, rest
FROM requests
"""

SORT_BY_ADDRESS = f"""
SELECT line_id,
    row_number() OVER (ORDER BY {parse_dotted_address_sql("client_text")} NULLS FIRST, line_id) AS pos,
    client_text
FROM {parsed_lines_sql("access_log")}
"""

PUBLISH_AND_ATTRIBUTE_JOB = f"""
WITH listed AS MATERIALIZED {parsed_lines_sql("range_lines")}, lookups AS (
    SELECT point AS number, rec_value AS rest FROM listed
    UNION ALL SELECT {address("client_text")}, rest FROM {parsed_lines_sql("access_log")}
), published AS (
    SELECT least(pair_begin, pair_end) AS low, greatest(pair_begin, pair_end) AS high, rec_value
    FROM listed
    WHERE pair_begin + pair_end IS NOT NULL
)
SELECT {dotted("number")} AS address, printf('%08x^%08x', low, high) AS range_key,
    rec_value AS network, rest
FROM lookups JOIN published ON number BETWEEN low AND high
"""

_COMBINED_FORMAT = (
    r'^[^ ]+ +[^ "]+ +[^ "]+ +\[([^\]]*)\] +"([^ "]+) +([^ "]+) +([^ "]+)" +([0-9]{3})'
    r' +(-|[0-9]{1,12}) +"([^"]*)" +"([^"]*)"(?:\t.*)?$'
)

REQUEST_TABLE_JOB = f"""
WITH {REQUESTS}, {TIMED_REQUESTS}, parsed AS (
    SELECT line_id, request_time, stamp, regexp_extract(line, '{_COMBINED_FORMAT}',
        ['stamp', 'method', 'path', 'protocol', 'status', 'size', 'referrer', 'agent']) AS part
    FROM timed
)
SELECT line_id, request_time::DATE AS request_day, request_time, address, network,
    part.method AS method, part.path AS path, part.protocol AS protocol,
    part.status::INT AS status, try_cast(nullif(part.size, '-') AS BIGINT) AS size_bytes,
    nullif(part.referrer, '-') AS referrer, nullif(part.agent, '-') AS agent
FROM parsed JOIN ({NARROWEST_RANGE_ATTRIBUTION}) USING (line_id)
WHERE part.stamp = stamp
"""
