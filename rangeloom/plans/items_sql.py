"""DuckDB reference queries for the deterministic results of `rangeloom.plans.items`."""

from rangeloom.plans.shared_sql import WHITE_SPACE

_ITEMS = f"""items AS (
    SELECT *, string_split(rec_key, ' ') AS fields, coalesce(fields[2], '') AS group_field,
        regexp_extract(rec_key, '^[^ ]* (.*)', 1) AS from_second,
        regexp_extract(rec_key, '^[^ ]* [^ ]* (.*)', 1) AS from_third,
        try_cast(regexp_extract(rec_key, '(^|{WHITE_SPACE})(-?[0-9]+)$', 2) AS BIGINT)
            AS key_number,
        nullif(regexp_extract(rec_value, '{WHITE_SPACE}(-?[0-9]+)', 1), '') AS item_text
    FROM (
        SELECT coalesce(rec_key, '') AS rec_key, coalesce(rec_value, '') AS rec_value
        FROM item_records
    )
)"""

EXTRACT_KEY_FIELDS = f"""
WITH {_ITEMS}
SELECT rec_key,
    if(rec_key = '', NULL, fields[1]) AS first_field,
    if(from_second = '', NULL, array_to_string(fields[2:4], ' ')) AS middle_fields,
    if(from_second = '', NULL, from_second[:2]) AS group_prefix,
    if(length(rec_key) < 2, NULL, rec_key[2:length(fields[1]) + 4]) AS cross_slice,
    nullif(from_third, '') AS tail_fields
FROM items
"""

EXTRACT_ITEM_NUMBERS = f"""
WITH {_ITEMS}
SELECT rec_key, rec_value, key_number, try_cast(item_text AS BIGINT) AS item_number FROM items
"""


def _scaled_decimal_sql(field: str) -> str:
    """Build SQL that parses a field's leading decimal as a BIGNUM scaled by ``10 ** places``."""
    integer_part = f"regexp_extract({field}, '^-?([0-9]*)', 1)"
    fractional_part = rf"regexp_extract({field}, '^-?[0-9]*\.([0-9]*)', 1)"
    digits = f"ltrim({integer_part} || rpad({fractional_part}, places, '0'), '0')"
    return (
        f"if({digits} = '', '0', if(prefix({field}, '-'), '-', '') || {digits})::BIGNUM"
    )


SORT_BY_KEY_FIELDS = f"""
WITH {_ITEMS}
SELECT row_number() OVER (
    ORDER BY present[1] DESC NULLS LAST, {_scaled_decimal_sql("present[3]")} DESC NULLS LAST,
        {_scaled_decimal_sql("present[2]")} NULLS FIRST, rec_key, rec_value
) AS pos, rec_key, rec_value
FROM (
    SELECT *, if(fields[-1] = '', array_pop_back(fields), fields) AS present,
        max(length(rec_key)) OVER ()::INT AS places
    FROM items
)
"""

KEY_FIELD_SORT_JOB = f"""
WITH {_ITEMS}
SELECT row_number() OVER (ORDER BY key_slice DESC NULLS LAST, rec_key, rec_value) AS pos, *
FROM (
    SELECT if(length(from_second) < 2, NULL, from_second[2:length(fields[2]) + 5]) AS key_slice,
        rec_key, rec_value
    FROM items
)
"""

LEADING_KEY_FIELDS = f"""
WITH {_ITEMS} SELECT array_to_string(fields[:2], ' ') AS key_slice, rec_key, rec_value FROM items
"""

SECONDARY_SORT = f"""
WITH {_ITEMS}
SELECT group_field,
    row_number() OVER (PARTITION BY group_field ORDER BY rec_key, rec_value) AS pos,
    rec_key, rec_value
FROM items
"""

ITEM_GROUPS_JOB = f"""
WITH {_ITEMS}
SELECT min(rec_key) AS first_key,
    coalesce(string_agg(item_text, ', ' ORDER BY rec_key, rec_value) || ': ', '')
        || string_agg(rec_value, ', ' ORDER BY rec_key, rec_value) AS summary
FROM items
GROUP BY group_field, key_number // 5, if(key_number IS NULL, rec_key, NULL)
"""

ADJACENT_KEY_RUNS = f"""
WITH {_ITEMS}, marked AS (
    SELECT *, coalesce(
        rec_key = lag(rec_key) OVER by_key OR key_number // 5 = lag(key_number) OVER by_key // 5,
        false
    ) AS continues
    FROM items
    WINDOW by_key AS (PARTITION BY group_field ORDER BY rec_key)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY group_field ORDER BY rec_key)
        AS run_no
    FROM marked
)
SELECT group_field, run_no, min(rec_key) AS first_key, max(rec_key) AS last_key,
    count(*) AS n_records
FROM numbered
GROUP BY ALL
"""
