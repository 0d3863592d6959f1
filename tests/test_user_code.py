"""Tests for user-supplied functions, defined inside each test so they are pickled by value."""

from collections import Counter

import pytest
from pyspark.errors import PythonException

from rangeloom.operators import user_code
from rangeloom.operators.user_code import combine_locally, map_records, reduce_groups
from rangeloom.sources.side_files import SideFile
from tests.support import to_multiset, values, write_text


def test_setup_and_close_run_once_per_task(spark, tmp_path):
    def setup(side_file, factor):
        return {"label": side_file.read_text().strip(), "factor": factor, "seen": []}

    def mapper(record, label, factor, seen):
        seen.append(record)
        return [(label, record.id * factor)] * (record.id % 3)

    def close(seen, **_):
        return [("closed", len(seen))]

    params = {
        "side_file": SideFile(spark, write_text(tmp_path / "label", ["é"])),
        "factor": 10,
    }
    df = spark.range(0, 6, 1, 2)
    mapped_df = map_records(
        df, mapper, "k string, v long", params=params, setup=setup, close=close
    )
    expected = {
        ("é", 10): 1,
        ("é", 20): 2,
        ("é", 40): 1,
        ("é", 50): 2,
        ("closed", 3): 2,
    }
    assert to_multiset(mapped_df) == expected


def test_rejects_side_file_over_size_limit(spark, tmp_path):
    with pytest.raises(ValueError, match="join it"):
        SideFile(spark, write_text(tmp_path / "side", ["0123456789"]), limit=5)


@pytest.mark.parametrize("result", [("text",), (1.5,), (2**63,), (1, 2), ()])
def test_map_records_fails_on_schema_mismatch(spark, result):
    with pytest.raises(PythonException, match="does not fit"):
        map_records(spark.range(1), lambda record: [result], "n long").collect()


def test_user_code_exceptions_fail_the_job(spark):
    def raise_error(*_):
        raise KeyError("broken on purpose")

    df = spark.range(0, 4, 1, 1).selectExpr("0 as key")
    for failing_df in (
        map_records(df, raise_error, "n long"),
        reduce_groups(df, ["key"], raise_error, "n long"),
        combine_locally(df, ["key"], raise_error),
    ):
        with pytest.raises(PythonException, match="broken on purpose"):
            failing_df.collect()


def test_group_spanning_multiple_batches_is_streamed_in_order(spark):
    def count_in_order(key, records):
        yield *key, sum(record.id == index for index, record in enumerate(records))

    df = (
        spark.range(50_000)
        .selectExpr("id", "'k' as a", "int(null) as b")
        .repartition(7, "id")
    )
    schema = "a string, b int, n long"
    counts_df = reduce_groups(df, ["a", "b"], count_in_order, schema, order=["id"])
    assert counts_df.collect() == [("k", None, 50_000)]


def test_hot_key_is_split_and_partial_results_are_merged_in_order(strained):
    def concat_ids(key, records):
        yield key, ",".join(str(record.id) for record in records), 1

    def merge_partials(left, right):
        return left.key, f"{left.ids},{right.ids}", left.pieces + right.pieces

    df = strained.range(300).selectExpr("id", "if(id < 298, 'hot', 'cold') as key")
    schema = "key string, ids string, pieces int"
    reduced_df = reduce_groups(
        df, ["key"], concat_ids, schema, order=["id"], stitch=merge_partials
    )
    cold, hot = sorted(reduced_df.collect())
    assert cold == ("cold", "298,299", 1)
    assert hot.ids == ",".join(map(str, range(298)))
    assert hot.pieces > 1


def test_combiner_aggregates_per_task_and_handles_full_buffer(spark, monkeypatch):
    def sum_counts(key, records):
        yield key, sum(record.n for record in records)

    df = spark.range(0, 3000, 1, 2).selectExpr(
        "if(id % 2 = 0, 0, id % 401) as key", "1L as n"
    )
    assert combine_locally(df, ["key"], sum_counts).where("key = 0").count() == 2
    monkeypatch.setattr(user_code, "_COMBINE_BUFFER_ROWS", 50)
    totals_df = combine_locally(df, ["key"], sum_counts).groupBy("key").sum("n")
    assert dict(totals_df.collect()) == Counter(values(df))
