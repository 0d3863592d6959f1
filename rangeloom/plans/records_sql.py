"""DuckDB reference queries for `rangeloom.plans.records`."""

from rangeloom.plans.shared_sql import RECORDS, TAB

COPY_RECORDS_JOB = f"WITH {RECORDS} SELECT rec_key, rec_value FROM records"

SEQUENCE_FILE_ROUND_TRIP = f"""
WITH {RECORDS} SELECT number AS rec_key, rec_value FROM records WHERE number IS NOT NULL
"""

READ_LINE_OFFSETS = """
SELECT file_name, (sum(strlen(line) + 1) OVER so_far - strlen(line) - 1)::BIGINT AS byte_offset,
    (row_number() OVER so_far - 1) // 100 AS batch_no, line
FROM (SELECT * REPLACE (coalesce(line, '') AS line) FROM text_records)
WINDOW so_far AS (PARTITION BY file_name ORDER BY line_id)
"""

SORT_TEXT_KEYS_JOB = f"""
WITH {RECORDS}
SELECT row_number() OVER (ORDER BY rec_key, rec_value) AS pos, rec_key, rec_value FROM records
"""

SORT_LONG_KEYS_JOB = f"""
WITH {RECORDS}
SELECT row_number() OVER (ORDER BY number, rec_value) AS pos, number AS rec_key, rec_value
FROM records
WHERE number IS NOT NULL
"""

MERGE_VALUES_CSV_JOB = f"""
WITH {RECORDS}
SELECT number AS rec_key,
    string_agg('"' || replace(rec_value, '"', '""') || '"', ',' ORDER BY rec_value) AS csv,
    count(*) AS n_values
FROM records
WHERE number IS NOT NULL
GROUP BY number
"""

RECORD_COUNTERS_JOB = f"""
WITH {RECORDS}
SELECT 'Map' AS counter_group, 'Input Count' AS counter, count(*) AS n FROM records
UNION ALL SELECT 'Combiner', 'Input Keys', count(DISTINCT (file_name, rec_key)) FROM records
UNION ALL SELECT 'Combiner', 'Input Values', count(*) FROM records
UNION ALL SELECT 'Reducer', 'Input Keys', count(DISTINCT rec_key) FROM records
UNION ALL SELECT 'Reducer', 'Input Values', count(*) FROM records
"""

NUMBER_DUPLICATES = f"""
WITH {RECORDS}
SELECT rec_key, i, n,
    rec_value || if(n = 1, '', {TAB} || printf('[%d of %d]', i, n)) AS out_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY rec_key ORDER BY rec_value) AS i,
        count(*) OVER (PARTITION BY rec_key) AS n
    FROM records
)
"""

GROUP_SIZE_PROFILE = f"""
WITH {RECORDS}
SELECT count(*) AS total_keys, coalesce(sum(n), 0)::BIGINT AS total_values,
    coalesce(max(n), 0) AS max_values
FROM (SELECT count(*) AS n FROM records WHERE number IS NOT NULL GROUP BY number)
"""
