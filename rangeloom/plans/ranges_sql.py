"""DuckDB reference queries for `rangeloom.plans.ranges`."""

from rangeloom.plans.shared_sql import (
    RANGES,
    REQUESTS,
    UPDATED_RANGES,
    dotted,
    valid_ranges_sql,
    parsed_lines_sql,
    slice_number_sql,
)

_LINES = parsed_lines_sql("range_lines")

DECODE_RANGE_KEYS = f"""
SELECT line_id,
    CASE WHEN point IS NOT NULL THEN 'point' WHEN pair_begin + pair_end IS NOT NULL THEN 'range'
        WHEN fragment IS NOT NULL THEN 'fragment' ELSE 'invalid' END AS kind,
    point AS address,
    if(kind = 'range', pair_begin, fragment[3]) AS range_begin,
    if(kind = 'range', pair_end, fragment[4]) AS range_end,
    fragment[1] AS span_begin, fragment[2] AS span_end, rec_value AS payload
FROM {_LINES}
"""

ENCODE_RANGE_KEYS = f"""
WITH {REQUESTS}, {RANGES}
SELECT 'access_log' AS source_table, line_id, printf('%08x;', address) AS out_key,
    rest AS out_value
FROM requests
UNION ALL
SELECT 'range_lines', range_id, printf('%08x:%08x', range_begin, range_end), network FROM ranges
"""

REPAIR_RANGES = f"""
SELECT line_id,
    CASE WHEN len(parts) = 2 THEN
            CASE WHEN pair_begin IS NULL THEN 'bad begin' WHEN pair_end IS NULL THEN 'bad end'
                WHEN pair_begin > pair_end THEN 'swapped' ELSE 'ok' END
        WHEN suffix(rec_key, ';') THEN if(point IS NULL, 'bad point', 'point')
        ELSE 'invalid key' END AS status,
    if(status IN ('ok', 'swapped'), least(pair_begin, pair_end), NULL) AS range_begin,
    if(status IN ('ok', 'swapped'), greatest(pair_begin, pair_end), NULL) AS range_end,
    if(status IN ('ok', 'swapped'), rec_value, NULL) AS network
FROM {_LINES}
"""

SPAN_RANGES_JOB = f"""
WITH lines AS MATERIALIZED (
    SELECT *, coalesce(fragment[3], pair_begin) AS low, coalesce(fragment[4], pair_end) AS high
    FROM {_LINES}
), slices AS (
    SELECT i::INT AS slice_no, if(i = 0, 0, i * 429496729 + 1) AS slice_low,
        if(i = 9, 4294967295, (i + 1) * 429496729) AS slice_high
    FROM range(10) numbers(i)
)
SELECT line_id, slice_no,
    printf('%08x:%08x:%08x:%08x', greatest(low, slice_low), least(high, slice_high), low, high)
        AS out_key,
    rec_value
FROM lines JOIN slices ON low <= high AND low <= slice_high AND high >= slice_low
UNION ALL
SELECT line_id, {slice_number_sql("point")}, rec_key, rec_value FROM lines WHERE point IS NOT NULL
"""

SIDE_LOOKUP_JOB = f"""
WITH {RANGES}
SELECT range_id AS line_id, ranges.network, owner_name, kind, known.network IS NOT NULL AS found
FROM ranges LEFT JOIN known_networks known ON ranges.network = known.network
"""

UPSERT_RANGE_TABLE = f"WITH {RANGES}, {UPDATED_RANGES} FROM updated"

RANGE_OVERLAP_DEPTH = f"""
WITH {RANGES}, placed AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY range_begin, range_end) AS pos FROM ranges
), depths AS (
    SELECT count(*) AS depth
    FROM placed own JOIN placed other ON other.pos <= own.pos AND other.range_end >= own.range_begin
    GROUP BY own.pos
)
SELECT depth, count(*) AS n_ranges FROM depths GROUP BY depth
"""

RANGE_CONFLICTS = f"""
WITH {RANGES}
SELECT l.range_id AS left_id, r.range_id AS right_id,
    greatest(l.range_begin, r.range_begin) AS overlap_begin,
    least(l.range_end, r.range_end) AS overlap_end,
    CASE WHEN l.range_begin = r.range_begin AND l.range_end = r.range_end THEN 'equal'
        WHEN l.range_begin <= r.range_begin AND l.range_end >= r.range_end THEN 'nested'
        WHEN r.range_begin <= l.range_begin AND r.range_end >= l.range_end THEN 'nested'
        ELSE 'crossing' END AS relation
FROM ranges l JOIN ranges r ON l.range_begin <= r.range_end AND r.range_begin <= l.range_end
WHERE l.range_id < r.range_id AND l.network != r.network
"""

COALESCE_NETWORK_RANGES = f"""
WITH {RANGES}, openers AS (
    SELECT DISTINCT network, range_begin AS stretch_begin
    FROM ranges own
    WHERE NOT EXISTS (
        FROM ranges other
        WHERE other.network = own.network AND own.range_begin - 1
            BETWEEN other.range_begin AND other.range_end
    )
)
SELECT ranges.network, stretch_begin AS range_begin, max(range_end) AS range_end,
    count(*) AS n_ranges
FROM ranges ASOF JOIN openers ON ranges.network = openers.network AND range_begin >= stretch_begin
GROUP BY ranges.network, stretch_begin
"""

NETWORK_CIDR_BLOCKS = f"""
WITH RECURSIVE halves AS (
    SELECT network, range_begin, range_end, 0::BIGINT AS low, 4294967296 AS size, 0 AS bits
    FROM ({COALESCE_NETWORK_RANGES})
    UNION ALL
    SELECT network, range_begin, range_end, unnest([low, low + size // 2]), size // 2, bits + 1
    FROM halves
    WHERE low <= range_end AND low + size > range_begin
        AND (low < range_begin OR low + size - 1 > range_end)
)
SELECT network, {dotted("low")} || '/' || bits AS cidr, low AS block_begin, size AS n_addresses
FROM halves
WHERE low >= range_begin AND low + size - 1 <= range_end
"""

DISJOINT_ADDRESS_MAP = f"""
WITH {RANGES}, cuts AS (
    SELECT 0::BIGINT AS cut
    UNION SELECT range_begin FROM ranges
    UNION SELECT range_end + 1 FROM ranges WHERE range_end < 4294967295
), winners AS (
    SELECT cut, range_id, network
    FROM cuts LEFT JOIN ranges ON cut BETWEEN range_begin AND range_end
    QUALIFY row_number() OVER (PARTITION BY cut ORDER BY range_end - range_begin, range_id) = 1
), turns AS (
    FROM winners QUALIFY cut = 0 OR range_id IS DISTINCT FROM lag(range_id) OVER (ORDER BY cut)
)
SELECT cut AS segment_begin, lead(cut, 1, 4294967296) OVER (ORDER BY cut) - 1 AS segment_end,
    range_id, network
FROM turns
"""

RANGE_HIERARCHY = f"""
WITH RECURSIVE {RANGES}, bounds AS (SELECT DISTINCT range_begin, range_end FROM ranges),
parents AS MATERIALIZED (
    SELECT own.*, other.range_begin AS parent_begin, other.range_end AS parent_end
    FROM bounds own JOIN bounds other
        ON other.range_begin <= own.range_begin AND other.range_end >= own.range_end
    QUALIFY row_number() OVER (
        PARTITION BY own.range_begin, own.range_end ORDER BY parent_end - parent_begin, parent_begin
    ) = 2
), tree AS (
    SELECT range_begin, range_end, NULL::BIGINT AS parent_begin, NULL::BIGINT AS parent_end,
        0 AS depth, range_begin AS root_begin, range_end AS root_end
    FROM bounds ANTI JOIN parents USING (range_begin, range_end)
    UNION ALL
    SELECT parents.*, depth + 1, root_begin, root_end
    FROM parents JOIN tree
        ON parents.parent_begin = tree.range_begin AND parents.parent_end = tree.range_end
)
FROM tree
"""

LINKED_NETWORK_GROUPS = f"""
WITH RECURSIVE {RANGES}, links AS MATERIALIZED (
    SELECT DISTINCT l.network AS one, r.network AS other
    FROM ranges l JOIN ranges r ON l.range_begin <= r.range_end AND r.range_begin <= l.range_end
), reached AS (
    SELECT network, network AS name FROM ranges
    UNION
    SELECT other, name FROM reached JOIN links ON one = network WHERE name < other
)
SELECT network, min(name) AS group_name, count(*) OVER (PARTITION BY group_name) AS group_size
FROM reached
GROUP BY network
"""

RANGE_HISTORY_JOB = f"""
WITH {RANGES}, listings AS MATERIALIZED (
    SELECT range_begin, range_end, network, NULL::INT AS edition FROM ranges
    UNION FROM {valid_ranges_sql("range_updates", "edition")}
), editions AS (
    SELECT range_begin, range_end, edition, list(network) AS holders FROM listings GROUP BY ALL
), ended AS (
    SELECT range_begin, range_end, network, own.edition, min(later.edition) FILTER (
        coalesce(later.edition > own.edition, true) AND NOT list_contains(holders, network)
    ) AS to_edition
    FROM listings own JOIN editions later USING (range_begin, range_end)
    GROUP BY ALL
)
SELECT range_begin, range_end, network, row_number() OVER (
        PARTITION BY range_begin, range_end, network ORDER BY to_edition NULLS LAST
    )::INT AS spell_no,
    if(count(edition) = count(*), min(edition), NULL) AS from_edition, to_edition
FROM ended
GROUP BY range_begin, range_end, network, to_edition
"""
