"""Tests for file formats, output publishing and stored tables."""

import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from rangeloom import workspace
from rangeloom.operators.skew import LookupTable
from rangeloom.sources import datasets, text_files
from rangeloom.sources.datasets import Dataset
from rangeloom.sources.filesystem import Location
from rangeloom.sources.line_offsets import read_lines_with_offsets
from rangeloom.sources.publishing import publishing
from rangeloom.sources.sequence_files import read_sequence_files, write_sequence_files
from rangeloom.sources.stored_table import StoredTable
from rangeloom.workspace import create_scratch_folder, scratch_tables, get_shared_folder
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import to_multiset, make_df, values, write_text


@pytest.mark.parametrize("compression", [None, "bzip2", "deflate", "lz4", "snappy"])
def test_sequence_file_round_trip_preserves_types_and_values(
    spark, tmp_path, compression
):
    keys = [0, 1, -(2**63), 2**63 - 1] * 4
    df = make_df(spark, zip(keys, EDGE_CASE_TEXTS), "k long, v string").coalesce(2)
    write_sequence_files(df, tmp_path / "out", compression)
    assert b"LongWritable" in (tmp_path / "out" / "part-00000").read_bytes()
    assert to_multiset(
        read_sequence_files(spark, [tmp_path / "out"], ("bigint", "string"))
    ) == to_multiset(df)


def test_read_sequence_files_fails_on_type_mismatch(spark, tmp_path):
    write_sequence_files(
        make_df(spark, [("1", "x")], "k string, v string"), tmp_path / "out"
    )
    with pytest.raises(Py4JJavaError, match="ClassCastException"):
        read_sequence_files(spark, [tmp_path / "out"], ("bigint", "string")).collect()


def test_mixed_format_read_tracks_source_and_skips_unmatched_files(
    spark, tmp_path, caplog
):
    write_text(tmp_path / "run 1+" / "part-00003", ["k\tv\tw", "bare"])
    pair_df = make_df(spark, [("binary", "value")], "k string, v string")
    write_sequence_files(pair_df.coalesce(1), tmp_path / "run 2%")
    for folder in ("run 1+", "run 2%"):
        write_text(tmp_path / folder / "part-00003.tmp", ["stray"])
    inputs = [tmp_path / "run 1+", tmp_path / "gone", f"sequence={tmp_path / 'run 2%'}"]
    existing_inputs = datasets.filter_existing_datasets(spark, inputs)
    records_df = datasets.read_records(
        spark, existing_inputs, only=datasets.NUMBERED_FILES
    )
    assert sorted(records_df.drop("file_path", "file_split").collect()) == [
        ("run 1+", "part-00003", "bare", ""),
        ("run 1+", "part-00003", "k", "v\tw"),
        ("run 2%", "part-00000", "binary", "value"),
    ]
    assert values(datasets.with_line_ids(records_df).select("line_id")) == [1, 2, 3]
    assert "gone, which does not exist" in caplog.text


def test_equals_sign_in_path_is_not_parsed_as_format_prefix():
    assert Dataset.of("logs/day=1") == Dataset("logs/day=1", "text")
    assert Dataset.of("parquet=logs/day=1") == Dataset("logs/day=1", "parquet")


def test_line_offsets_are_correct_across_input_splits(tiny_splits, tmp_path):
    lines = [
        f"{'é' * (number % 17)}\t{number}\r" * (number % 3) for number in range(400)
    ]
    for folder in ("one", "two"):
        content = Path(write_text(tmp_path / folder / "same name", lines)).read_bytes()
    rows = read_lines_with_offsets(tiny_splits, [tmp_path], 30).collect()
    assert len(rows) == 2 * len(lines)
    for row in rows:
        assert row.line == lines[row.line_no - 1]
        assert content[: row.byte_offset].count(b"\n") == row.line_no - 1
        assert content[row.byte_offset :].startswith(f"{row.line}\n".encode())
        assert row.batch_no == (row.line_no - 1) // 30


def test_output_is_numbered_in_file_order_across_input_splits(tiny_splits, tmp_path):
    lines_df = tiny_splits.range(0, 3000, 1, 4).selectExpr("string(id) as line")
    text_files.write_lines(lines_df, tmp_path / "out")
    numbered_df = text_files.read_output_in_order(tiny_splits, tmp_path / "out")
    assert numbered_df.where("pos = bigint(line) + 1").count() == 3000


def test_failed_publish_preserves_existing_output_and_removes_staging(spark, tmp_path):
    write_text(tmp_path / "out" / "part-0", ["old"])
    with pytest.raises(KeyboardInterrupt), publishing(
        spark, tmp_path / "out", True
    ) as staging:
        (Location(spark, staging) / "part-0").write_text("half")
        raise KeyboardInterrupt
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert (tmp_path / "out" / "part-0").read_text() == "old\n"


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    write_text(tmp_path / "out" / "part-0", ["old"])
    with publishing(spark, tmp_path / "out", overwrite=True) as staging:
        (Location(spark, staging) / "part-1").write_text("new")
    assert [path.read_text() for path in tmp_path.glob("out/part-*")] == ["new"]
    assert [path.read_text() for path in tmp_path.glob(".out.replaced-*/part-*")] == [
        "old\n"
    ]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "id long", expr("id div 10"))
    table.merge(spark.range(30), DataFrame.union, {"step": 1})
    before = {part: table.read([part]).inputFiles() for part in table.parts}
    table.merge(spark.range(15, 16), DataFrame.union, {"step": 2})

    reopened = StoredTable(spark, tmp_path, "id long", expr("id div 10"))
    assert reopened.note == {"step": 2}
    assert sorted(values(reopened.read())) == sorted([*range(30), 15])
    assert [
        part for part in before if reopened.read([part]).inputFiles() != before[part]
    ] == [1]


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first, second = (StoredTable(spark, tmp_path, "id long", lit(0)) for _ in range(2))
    first.merge(spark.range(1), DataFrame.union)
    with pytest.raises(FileExistsError):
        second.merge(spark.range(5), DataFrame.union)
    assert values(StoredTable(spark, tmp_path, "id long", lit(0)).read()) == [0]


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    folder = create_scratch_folder(spark)
    assert folder.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in folder


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        materialized_df = materialize(spark.range(9).selectExpr("id % 3").distinct())
        assert sorted(values(materialized_df)) == [0, 1, 2]
    assert not any(
        Location(spark, file).exists() for file in materialized_df.inputFiles()
    )


def test_scratch_context_removes_only_its_own_checkpoints(spark):
    def list_checkpoints():
        return set(Location(spark, get_shared_folder(spark)).child_names())

    existing_lookup = LookupTable(spark.range(1))
    checkpoints_before = list_checkpoints()
    with scratch_tables(spark), ThreadPoolExecutor() as pool:
        outer_lookup = LookupTable(spark.range(2))
        with scratch_tables(spark):
            LookupTable(spark.range(3))
            other_thread_lookup = pool.submit(LookupTable, spark.range(4)).result()
        assert outer_lookup.rows.count() == 2
    assert len(list_checkpoints() - checkpoints_before) == 1
    assert (existing_lookup.rows.count(), other_thread_lookup.rows.count()) == (1, 4)


def test_overlapping_materializations_restore_spark_conf(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    first = ExitStack()
    second = ExitStack()
    original_value = spark.conf.get(conf_key)
    for stack in (first, second):
        stack.enter_context(workspace._use_materialize_conf(spark))
    first.close()
    assert spark.conf.get(conf_key) != original_value
    second.close()
    assert spark.conf.get(conf_key) == original_value


def test_cli_run_removes_only_its_own_checkpoints(text, tmp_path, out):
    other_file = write_text(tmp_path / "shared" / "someone else's", ["stays"])
    options = ["--conf", f"spark.checkpoint.dir={tmp_path / 'shared'}"]
    job_args = ["keep-requests", "--inputs", text(["1.2.3.4 x"]), "--output", out]
    command = [sys.executable, "-m", "rangeloom", *options, *job_args]
    subprocess.run(
        command, cwd=Path(__file__).parents[1], check=True, capture_output=True
    )
    assert [
        str(path) for path in (tmp_path / "shared").rglob("*") if path.is_file()
    ] == [other_file]


def test_checkpoint_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
