"""DuckDB reference queries for `rangeloom.plans.streams`, run as one batch over all input."""

from rangeloom.plans.shared_sql import (
    BUCKET_COLUMNS,
    MEMBERSHIPS,
    PAIR_LINES,
    RANGES,
    REQUESTS,
    TIMED_REQUESTS,
    dotted,
    quality_status_sql,
    valid_ranges_sql,
    parsed_lines_sql,
)

STREAM_ATTRIBUTE_LOG = f"""
WITH {REQUESTS}, {RANGES}
SELECT line_id, range_id, {dotted("p.address")} AS address,
    {dotted("r.range_begin")} AS range_begin, {dotted("r.range_end")} AS range_end, network, rest
FROM requests p JOIN ranges r ON p.address BETWEEN r.range_begin AND r.range_end
"""

STREAM_NETWORK_HOURLY_HITS = f"""
WITH {REQUESTS}, {RANGES}, {MEMBERSHIPS}, {TIMED_REQUESTS}
SELECT network, date_trunc('hour', request_time) AS hour_start, count(*) AS n_requests
FROM timed JOIN memberships USING (address)
GROUP BY ALL
"""

STREAM_CLIENT_VISITS = f"""
WITH {REQUESTS}, {TIMED_REQUESTS}, paused AS (
    SELECT *, request_time - lag(request_time) OVER (PARTITION BY address ORDER BY request_time)
        AS pause
    FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECONDS)
        OVER (PARTITION BY address ORDER BY request_time) AS visit
    FROM paused
)
SELECT address, min(request_time) AS visit_start, max(request_time) AS visit_end,
    count(*) AS n_requests
FROM numbered
GROUP BY address, visit
"""

STREAM_LOG_QUALITY = f"""
SELECT web_server, count(*) AS n_lines, count(client) AS n_valid,
    max(received_at) AS last_received, {quality_status_sql("n_lines", "n_valid")} AS status
FROM {parsed_lines_sql("access_log")}
GROUP BY web_server
"""

STREAM_OVERRIDE_UPSERT = f"""
SELECT range_begin, range_end, network, edition, count(*) AS n_lines
FROM {valid_ranges_sql("range_updates", "edition")}
GROUP BY range_begin, range_end, network, edition
QUALIFY edition = max(edition) OVER (PARTITION BY range_begin, range_end)
"""

STREAM_BUCKET_STATS = f"""
WITH {PAIR_LINES}
SELECT rec_key // 10 AS bucket_no, {BUCKET_COLUMNS} FROM pair_lines WHERE is_good GROUP BY bucket_no
"""
