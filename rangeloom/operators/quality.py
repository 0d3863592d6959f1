"""Data quality checks: count rejected input and evaluate loads against a quality threshold.

All counts are aggregates over the data, so they stay exact when Spark retries tasks. Files are
identified by ``file_path`` if that column is present, and by ``file_name`` otherwise.
"""

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    every,
    expr,
    inline,
    lit,
    struct,
    when,
)

from rangeloom.functions.columns import total
from rangeloom.functions.log_fields import extract_client, get_rejection_reason
from rangeloom.operators.access_log import (
    is_request,
    routing_counters,
    with_match_fields,
)
from rangeloom.operators.range_join import BOUNDS
from rangeloom.operators.range_lists import decode_keys
from rangeloom.operators.records import has_integer_key, is_integer_pair
from rangeloom.operators.skew import HotKeys, LookupTable, lookup_join
from rangeloom.operators.traffic import sum_weights_in_ranges
from rangeloom.operators.windows import OrderedGroups, previous_non_null
from rangeloom.workspace import materialize

PASS_THRESHOLD = Fraction(9, 10)


def _file(df: DataFrame) -> list[str]:
    return [name for name in ("file_name", "file_path") if name in df.columns]


def counter_table(
    df: DataFrame, counters: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Evaluate named aggregates in one pass, as rows (``counter_group``, ``counter``, ``n``)."""
    entries = [
        struct(
            lit(group).alias("counter_group"), lit(name).alias("counter"), n.alias("n")
        )
        for (group, name), n in counters.items()
    ]
    return df.agg(array(*entries).alias("counters")).select(inline("counters"))


def compute_attribution_counters(routed: DataFrame) -> DataFrame:
    """Compute attribution counters from routed lines without generating the matched rows."""
    counts = materialize(
        routed.groupBy("kind", "reject_reason", "address", *BOUNDS).count()
    )
    lookups = counts.where("address is not null").selectExpr(
        "address", "count as lookups"
    )
    ranges = sum_weights_in_ranges(
        counts.where("kind = 'range'").select(*BOUNDS, "count"), lookups
    )
    match_counters = {("join", "matches"): total(col("count") * col("lookups"))}
    line_counters = counter_table(counts, routing_counters(col("count")))
    return line_counters.union(counter_table(ranges, match_counters))


def grouping_counters(records: DataFrame) -> DataFrame:
    """Count the input keys and values of per-file (combiner) and global (reducer) grouping."""
    per_file = records.groupBy(*_file(records), "rec_key").count()
    per_key = per_file.groupBy("rec_key").agg(
        count("*").alias("files"), F.sum("count").alias("records")
    )
    return counter_table(
        per_key,
        {
            ("Map", "Input Count"): total("records"),
            ("Combiner", "Input Keys"): total("files"),
            ("Combiner", "Input Values"): total("records"),
            ("Reducer", "Input Keys"): count("*"),
            ("Reducer", "Input Values"): total("records"),
        },
    )


def grade(
    total_col: str, valid_col: str, threshold: Fraction | float = PASS_THRESHOLD
) -> Column:
    """Return ``clean`` (all rows valid), ``degraded`` (valid ratio >= threshold) or ``failed``.

    The comparison is exact: at 0.9, 90 of 100 is degraded and 89 is failed.
    """
    min_ratio = Fraction(str(threshold))
    if not 0 <= min_ratio <= 1:
        raise ValueError(f"the threshold must be from 0 to 1, not {threshold}")
    n_total, n_valid = (
        col(name).cast("decimal(19, 0)") for name in (total_col, valid_col)
    )
    meets_threshold = n_valid * min_ratio.denominator >= n_total * min_ratio.numerator
    return (
        when(n_valid == n_total, "clean")
        .when(meets_threshold, "degraded")
        .otherwise("failed")
    )


def grade_keys(
    records: DataFrame, threshold: Fraction | float = PASS_THRESHOLD
) -> DataFrame:
    """Apply `grade` to each file and to the whole input, based on the ratio of integer keys.

    ``row_scope`` is ``file`` or ``all``; the row for the whole input has an empty file name.
    """
    file_stats = records.groupBy(*_file(records)).agg(
        count("*").alias("n_total"), count_if(has_integer_key()).alias("n_parsed")
    )
    empty_file_cols = [lit("")] * len(_file(records))
    totals = file_stats.agg(
        lit("all"), *empty_file_cols, total("n_total"), total("n_parsed")
    )
    stats = file_stats.select(lit("file").alias("row_scope"), "*").union(totals)
    return stats.withColumns(
        {
            "n_rejected": col("n_total") - col("n_parsed"),
            "status": grade("n_total", "n_parsed", threshold),
        }
    )


def grade_log_files(log: DataFrame) -> DataFrame:
    """Return ``n_lines``, ``n_failures`` (non-request lines) and ``status`` for each file."""
    file_stats = log.groupBy(*_file(log)).agg(
        count("*").alias("n_lines"), count_if(~is_request()).alias("n_failures")
    )
    status = (
        when(col("n_failures") == 0, "Complete Success")
        .when(col("n_failures") < col("n_lines"), "Partial Success")
        .otherwise("Total Failure")
    )
    return file_stats.withColumn("status", status)


def log_rejections(log: DataFrame) -> DataFrame:
    """Return each log line's rejection ``reason``, or null for a valid request."""
    return log.select(
        get_rejection_reason(extract_client("line"), is_request()).alias("reason")
    )


def range_rejections(lines: DataFrame) -> DataFrame:
    """Return each range list line's rejection ``reason``, or null for a valid range or point."""
    reason = when(expr("kind not in ('range', 'point')"), "invalid key").when(
        expr("range_begin > range_end"), "out of order"
    )
    return decode_keys(lines).select(reason.alias("reason"))


def key_rejections(records: DataFrame) -> DataFrame:
    """Return each record's rejection ``reason``, or null if its key is an integer."""
    return records.select(when(~has_integer_key(), "number format").alias("reason"))


def summarize_errors(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count the non-null ``reason`` values of each named stage.

    Stage subtotals and the grand total are labeled ``all``. The grand total is included even if 0.
    """
    reasons = reduce(
        DataFrame.union,
        [
            df.select(lit(stage).alias("stage"), "reason")
            for stage, df in stages.items()
        ],
    )
    errors = (
        reasons.groupBy("stage", "reason")
        .agg(count("reason").alias("n"))
        .where("n > 0")
    )
    all_label = lit("all")
    stage_totals = errors.groupBy("stage").agg(all_label, total("n"))
    return errors.union(stage_totals).union(
        errors.agg(all_label, all_label, total("n"))
    )


def audit_pairs(records: DataFrame) -> DataFrame:
    """Report whether each file is ``loadable`` as strictly typed integer pairs.

    ``first_bad_line`` is 1-based in ``line_id`` order. It is computed by counting the lines up to
    the smallest invalid ID, which avoids sorting the files.
    """
    file_cols = _file(records)
    flagged = records.select(
        *file_cols, when(~is_integer_pair(), col("line_id")).alias("bad_id")
    )
    file_stats = materialize(
        flagged.groupBy(*file_cols).agg(
            count("*").alias("n_lines"),
            count("bad_id").alias("n_bad"),
            F.min("bad_id").alias("bad_id"),
        )
    )
    invalid_files = file_stats.where("n_bad > 0").select(*file_cols, "bad_id")
    first_bad_lines = (
        lookup_join(records.select(*file_cols, "line_id"), invalid_files, file_cols)
        .where("line_id <= bad_id")
        .groupBy(*file_cols)
        .agg(count("*").alias("first_bad_line"))
    )
    return file_stats.join(first_bad_lines, file_cols, "left").selectExpr(
        *file_cols, "n_lines", "n_bad", "first_bad_line", "n_bad = 0 as loadable"
    )


def audit_matches(lines: DataFrame) -> DataFrame:
    """Validate attribution output lines, per ``folder`` and ``file_name``.

    Counts the lines without three dotted addresses (``n_unreadable``), those whose address is
    outside their range (``n_outside_range``), and those whose address is lower than that of the
    previous parseable line (``n_out_of_order``).
    """
    file_cols = ["folder", "file_name"]
    parsed = with_match_fields(lines).selectExpr(
        *file_cols,
        "line_id",
        "if(range_begin is null or range_end is null, null, address) as address",
        "address not between range_begin and range_end as is_outside",
    )
    is_parseable = col("address").isNotNull()
    ordered = OrderedGroups.of(parsed, file_cols, ["line_id"])
    with_previous = ordered.with_values(last=previous_non_null("address"))
    return with_previous.rows.groupBy(*file_cols).agg(
        count("*").alias("n_lines"),
        count_if(~is_parseable).alias("n_unreadable"),
        count_if(is_parseable & col("is_outside")).alias("n_outside_range"),
        count_if(col("address") < col("last")).alias("n_out_of_order"),
    )


def separate_loadable_files(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records from files containing only integer pairs, and the invalid files."""
    file_cols = _file(records)
    file_stats = materialize(
        records.groupBy(*file_cols).agg(
            array(count("*")).alias("sizes"), every(is_integer_pair()).alias("loadable")
        )
    )
    invalid_files = LookupTable(file_stats.where("not loadable").select(*file_cols))
    if invalid_files.fits_broadcast:
        return invalid_files.join(records, file_cols, "left_anti"), invalid_files.rows
    hot_keys = HotKeys.among(file_stats, file_cols, "sizes")
    return hot_keys.join(records, invalid_files.rows, "left_anti"), invalid_files.rows
