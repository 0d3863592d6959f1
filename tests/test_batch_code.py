"""Tests for user-defined functions on columnar batches."""

from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import PythonException

from rangeloom.jobs.custom import run_column_batches
from rangeloom.operators import batch_code
from rangeloom.operators.batch_code import BatchFunction, combine_batches, map_batches
from rangeloom.operators.counters import Counters, count
from rangeloom.operators.user_code import map_records
from rangeloom.plans import custom_code
from tests.support import to_multiset


@pytest.fixture
def small_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def test_map_batches_matches_map_records(small_batches):
    def setup(factor):
        return {"factor": factor + 1, "seen": []}

    def scale_record(record, factor, seen):
        seen.append(1)
        return [(record.id * factor,)] * 2 * (record.id >= 20)

    def scale_batch(batch, factor, seen):
        seen.append(len(batch))
        if len(filtered := batch.filter(pc.field("id") >= 20)):
            scaled = pa.table({"n": pc.multiply(filtered["id"], factor)})
            return [scaled, *scaled.to_batches()]
        return None

    df = small_batches.range(0, 90, 1, 3)
    options = {"params": {"factor": 9}, "setup": setup}
    expected_df = map_records(
        df, scale_record, "n long", close=lambda seen, **_: [(sum(seen),)], **options
    )
    batch_fn = BatchFunction(
        scale_batch, close=lambda seen, **_: pa.table({"n": [sum(seen)]}), **options
    )
    assert to_multiset(map_batches(df, batch_fn, "n long")) == to_multiset(expected_df)
    assert to_multiset(expected_df)[30,] == 3


@pytest.mark.parametrize(
    "columns",
    [{"n": [1.0]}, {"n": ["1"]}, {"other": [1]}, {"n": [1], "more": [1]}, None],
)
def test_batch_schema_mismatch_raises(spark, columns):
    batch_fn = BatchFunction(lambda _: pa.table(columns) if columns else [(1,)])
    with pytest.raises(PythonException, match="does not fit"):
        map_batches(spark.range(0, 1, 1, 1), batch_fn, "n long").collect()


def test_mapper_error_fails_job_after_close_and_leaves_no_output(
    spark, text, tmp_path, out
):
    options = {
        "mapper": lambda _: 1 / 0,
        "close": (tmp_path / "closed").touch,
        "schema": "n long",
    }
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        run_column_batches(spark, [text(["1\t2"])], out, **options)
    assert (tmp_path / "closed").exists() and not out.exists()


@pytest.mark.parametrize("buffer_bytes", [200, 10**6])
def test_combine_returns_one_row_per_key_for_any_buffer_size(
    small_batches, monkeypatch, buffer_bytes
):
    def sum_by_key(table):
        return (
            table.group_by("key").aggregate([("n", "sum")]).rename_columns(["key", "n"])
        )

    monkeypatch.setattr(batch_code, "_COMBINE_BUFFER_BYTES", buffer_bytes)
    key_expr = "if(id % 3 = 0, 'hot', if(id % 5 = 0, null, string(id % 41))) as key"
    df = small_batches.range(0, 1500, 1, 12).selectExpr(key_expr, "id as n")
    assert to_multiset(
        combine_batches(df, ["key"], BatchFunction(sum_by_key))
    ) == to_multiset(df.groupBy("key").sum("n"))


def test_hot_key_is_preaggregated_to_one_row_per_task(spark):
    def sum_by_key(table, unit):
        count("rows", len(table), unit)
        return (
            table.group_by("key").aggregate([("n", "sum")]).rename_columns(["key", "n"])
        )

    df = spark.range(0, 4000, 1, 4).selectExpr("0 as key", "1L as n")
    counters = Counters(spark)
    combined_df = combine_batches(
        df, ["key"], BatchFunction(sum_by_key, {"unit": 1}), counting=True
    )
    assert counters.take(combined_df).collect() == [(0, 4000)]
    assert sorted(counters.totals().collect()) == [
        ("rows", "1000", 4),
        ("rows", "4", 1),
    ]


def test_large_integers_keep_precision_in_columns_with_nulls(spark, text, out):
    max_long = 2**63 - 1
    lines = [
        f"5\t{max_long}",
        f"{max_long}\t{max_long - 1}",
        "3\tnone",
        "x\t1",
        "4\t-007",
        "9\t0",
        "",
    ]
    report = run_column_batches(
        spark,
        [text(lines)],
        out,
        input_types=("bigint", "bigint"),
        mapper=custom_code.with_magnitudes,
        schema=custom_code.MAGNITUDE_SCHEMA,
        combiner=custom_code.merge_magnitudes,
        key=custom_code.MAGNITUDE_KEY,
    )
    assert to_multiset(report.rows.drop("file_name")) == Counter(
        [
            (19, 2, 5, max_long - 1, max_long, Decimal(2 * max_long - 1)),
            (0, 1, 3, None, None, None),
            (1, 2, 4, -7, 0, Decimal(-7)),
        ]
    )
