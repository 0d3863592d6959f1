"""DuckDB reference queries for `rangeloom.plans.traffic`."""

from rangeloom.plans.shared_sql import (
    MEMBERSHIPS,
    RANGES,
    REQUESTS,
    TIMED_REQUESTS,
    UPDATED_RANGES,
    dotted,
)

_CLIENTS = (
    "clients AS (SELECT address, count(*) AS n_requests FROM requests GROUP BY address)"
)

NETWORK_TRAFFIC_SUMMARY = f"""
WITH {REQUESTS}, {RANGES}, {MEMBERSHIPS}
SELECT network, count(*) AS n_requests, count(DISTINCT address) AS n_clients,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM requests JOIN memberships USING (address)
GROUP BY network
"""

NETWORK_DAILY_TRAFFIC = f"""
WITH {REQUESTS}, {RANGES}, {MEMBERSHIPS}, {TIMED_REQUESTS}, answered AS (
    SELECT *, regexp_extract(line, '" ([0-9]{{3}}) (-|[0-9]{{1,12}})( |$)', ['status', 'size'])
        AS response
    FROM timed
)
SELECT network, request_time::DATE AS request_day, count(*) AS n_requests,
    count(*) FILTER (try_cast(response.status AS INT) >= 400) AS n_errors,
    sum(coalesce(try_cast(response.size AS BIGINT), 0))::BIGINT AS total_bytes
FROM answered JOIN memberships USING (address)
GROUP BY ALL
"""

TOP_CLIENTS_PER_NETWORK = f"""
WITH {REQUESTS}, {RANGES}, {MEMBERSHIPS}, {_CLIENTS}
SELECT network,
    row_number() OVER (PARTITION BY network ORDER BY n_requests DESC, address)::INT AS place,
    address, n_requests
FROM clients JOIN memberships USING (address)
QUALIFY place <= 5
"""

UNATTRIBUTED_CLIENTS = f"""
WITH {REQUESTS}, {RANGES}, {MEMBERSHIPS}, {_CLIENTS}
SELECT address, {dotted("address")} AS dotted, n_requests
FROM clients ANTI JOIN memberships USING (address)
"""

RANGE_USAGE = f"""
WITH {REQUESTS}, {RANGES}
SELECT range_id, network, range_end - range_begin + 1 AS n_addresses, count(address) AS n_requests,
    count(DISTINCT address) AS n_clients, n_clients / n_addresses AS used_share
FROM ranges LEFT JOIN requests ON address BETWEEN range_begin AND range_end
GROUP BY range_id, network, range_begin, range_end
"""

REATTRIBUTE_AFTER_UPDATES = f"""
WITH {REQUESTS}, {RANGES}, {MEMBERSHIPS}, {_CLIENTS}, {UPDATED_RANGES}, new_memberships AS (
    SELECT DISTINCT address, network
    FROM clients JOIN updated ON address BETWEEN range_begin AND range_end
)
FROM (
    SELECT *, 'gained' AS change_kind FROM (FROM new_memberships EXCEPT FROM memberships)
    UNION ALL SELECT *, 'lost' FROM (FROM memberships EXCEPT FROM new_memberships)
) JOIN clients USING (address)
"""

SLICE_LOAD = f"""
WITH {REQUESTS}, {RANGES}, slices AS (
    SELECT i::INT AS slice_no, if(i = 0, 0, i * 429496729 + 1) AS first_address,
        if(i = 9, 4294967295, (i + 1) * 429496729) AS last_address
    FROM range(10) numbers(i)
)
SELECT *,
    (SELECT count(*) FROM ranges WHERE range_begin <= last_address AND range_end >= first_address)
        AS n_fragments,
    (SELECT count(*) FROM requests WHERE address BETWEEN first_address AND last_address)
        AS n_requests
FROM slices
"""

BALANCED_ADDRESS_SLICES = f"""
WITH {REQUESTS}, placed AS (
    SELECT address, row_number() OVER (ORDER BY address) AS pos, count(*) OVER () AS n
    FROM requests
), cuts AS (
    SELECT i::INT AS slice_no, if(i = 9, 4294967295, address) AS last_address
    FROM range(10) numbers(i) JOIN placed ON pos = ((i + 1) * n + 9) // 10
), homes AS (
    SELECT pos, min(slice_no) AS slice_no FROM placed JOIN cuts ON address <= last_address
    GROUP BY pos
)
SELECT slice_no, last_address, count(pos) AS n_requests
FROM cuts LEFT JOIN homes USING (slice_no)
GROUP BY ALL
"""
