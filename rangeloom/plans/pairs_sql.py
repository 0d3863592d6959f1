"""DuckDB reference queries for the deterministic results of `rangeloom.plans.pairs`."""

from rangeloom.plans.shared_sql import BUCKET_COLUMNS, PAIR_LINES

SORTED_PAIRS = f"""
WITH {PAIR_LINES}
SELECT row_number() OVER (ORDER BY rec_key, rec_value) AS pos, rec_key, rec_value
FROM pair_lines
WHERE file_name NOT IN (SELECT file_name FROM pair_lines WHERE NOT is_good)
"""

BUCKET_STATISTICS = f"""
SELECT first_key, mean_value, n, min_value, max_value,
    (max_value::HUGEINT - min_value)::DECIMAL(20, 0) AS spread
FROM (SELECT {BUCKET_COLUMNS} FROM ({SORTED_PAIRS}) GROUP BY rec_key // 10)
"""

BUCKET_REPORT_JOB = f"""
SELECT first_key, printf('%4d', first_key) AS report_key,
    printf('%12d %3d %12d %12d %12s', mean_value, n, min_value, max_value, spread::VARCHAR)
        AS report_value
FROM ({BUCKET_STATISTICS})
"""
