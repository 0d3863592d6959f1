"""DuckDB reference queries for `rangeloom.plans.feeds`."""

from rangeloom.plans.shared_sql import TAB

UNION_FEEDS = """
SELECT 'a' AS feed, rec_key, rec_value FROM feed_a
UNION ALL SELECT 'b', rec_key, rec_value FROM feed_b
UNION ALL SELECT 'c', rec_key, rec_value FROM feed_c
"""


def _flattened_join_sql(how: str) -> str:
    return f"""
    WITH joined AS (
        SELECT rec_key, a_value, b_value, c_value
        FROM (SELECT rec_key, coalesce(rec_value, '') AS a_value FROM feed_a)
        {how} JOIN (SELECT rec_key, coalesce(rec_value, '') AS b_value FROM feed_b) USING (rec_key)
        {how} JOIN (SELECT rec_key, coalesce(rec_value, '') AS c_value FROM feed_c) USING (rec_key)
    ), numbered AS (
        SELECT *,
            if(rec_key IS NULL, 1,
                row_number() OVER (PARTITION BY rec_key ORDER BY a_value, b_value, c_value)) AS i,
            if(rec_key IS NULL, 1, count(*) OVER (PARTITION BY rec_key)) AS n,
            repeat({TAB}, len(string_split(coalesce(a_value, b_value, c_value), {TAB})) - 1) AS gap
        FROM joined
    )
    SELECT rec_key, i, n, a_value, b_value, c_value,
        concat_ws({TAB}, coalesce(a_value, gap), coalesce(b_value, gap), coalesce(c_value, gap),
            if(n > 1, printf('[%d of %d]', i, n), NULL)) AS out_value
    FROM numbered
    """


INNER_JOIN_JOB = _flattened_join_sql("INNER")

OUTER_JOIN_JOB = _flattened_join_sql("FULL")

OVERRIDE_JOIN_JOB = f"""
SELECT rec_key, feed, coalesce(rec_value, '') AS rec_value
FROM ({UNION_FEEDS})
QUALIFY rec_key IS NULL OR feed = max(feed) OVER (PARTITION BY rec_key)
"""

JOIN_SUITE_JOB = f"""
SELECT 'inner' AS join_kind, count(DISTINCT rec_key) AS n_keys, count(*) AS n_rows
FROM ({INNER_JOIN_JOB})
UNION ALL SELECT 'outer', count(DISTINCT rec_key), count(*) FROM ({OUTER_JOIN_JOB})
UNION ALL SELECT 'override', count(DISTINCT rec_key), count(*) FROM ({OVERRIDE_JOIN_JOB})
"""

STORED_REJOIN_JOB = """
SELECT rec_key, coalesce(ab_value, '') AS ab_value, coalesce(rec_value, '') AS c_value
FROM (
    SELECT rec_key, unnest([feed_a.rec_value, feed_b.rec_value]) AS ab_value
    FROM feed_a JOIN feed_b USING (rec_key)
) JOIN feed_c USING (rec_key)
"""

COPARTITIONED_JOIN = (
    f"SELECT rec_key, a_value, b_value, c_value FROM ({OUTER_JOIN_JOB})"
)

UNPIVOT_JOIN = f"""
FROM (
    SELECT rec_key, unnest(['a', 'b', 'c']) AS feed,
        unnest([a_value, b_value, c_value]) AS rec_value
    FROM ({OUTER_JOIN_JOB})
)
WHERE rec_value IS NOT NULL
"""

JOIN_COVERAGE = f"""
SELECT rec_key, max(list_count([a_value, b_value, c_value]))::INT AS n_sources, count(*) AS n_rows
FROM ({OUTER_JOIN_JOB})
WHERE rec_key IS NOT NULL
GROUP BY rec_key
"""

RECONCILE_FEEDS = f"""
WITH bags AS (
    SELECT rec_key, feed, count(*) AS n, list_sort(list(coalesce(rec_value, ''))) AS bag
    FROM ({UNION_FEEDS})
    WHERE rec_key IS NOT NULL
    GROUP BY rec_key, feed
)
SELECT rec_key, max(feed) AS winner, arg_max(n, feed) AS n_kept,
    (sum(n) - n_kept)::BIGINT AS n_replaced,
    CASE WHEN count(*) = 1 THEN 'only' WHEN count(DISTINCT bag) = 1 THEN 'same' ELSE 'changed' END
        AS outcome
FROM bags
GROUP BY rec_key
"""

GROWING_STORE_JOIN_JOB = """
SELECT rec_key, coalesce(feed_a.rec_value, '') AS a_value, partner_feed,
    coalesce(partners.rec_value, '') AS partner_value
FROM feed_a JOIN (
    SELECT *, 'c' AS partner_feed FROM feed_c
    UNION ALL SELECT *, 'b' FROM feed_b ANTI JOIN feed_c USING (rec_key)
) AS partners USING (rec_key)
"""
