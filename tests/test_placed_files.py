"""Sorts run across many tasks even when writing only a few output files."""

import pytest
from pyspark.sql.functions import desc, expr

from rangeloom.jobs import pairs
from rangeloom.sources import placed_files
from rangeloom.sources.placed_files import sorted_into_files
from tests.support import physical_plan, read_part_files


@pytest.fixture
def sorting_tasks(monkeypatch):
    """Record the task count of each sort whose partitions are concatenated into files."""
    task_counts = []
    original_chain = placed_files.chain_partitions

    def record_task_count(sorted_df, spans):
        task_counts.append(sorted_df.rdd.getNumPartitions())
        return original_chain(sorted_df, spans)

    monkeypatch.setattr(placed_files, "chain_partitions", record_task_count)
    return task_counts


def test_writer_streams_sorted_partitions_without_sort_or_shuffle(strained):
    df = strained.range(3000).selectExpr("id * 7 % 3000 as n")
    file_id = expr("if(n % 10 = 0, 0, if(n % 10 = 1, 3, 2))")
    sorted_df = sorted_into_files(df, file_id, 5, [desc("n")])
    assert "Sort" not in physical_plan(sorted_df) and "Exchange" not in physical_plan(
        sorted_df
    )
    expected = sorted(({0: 0, 1: 3}.get(n % 10, 2), -n) for n in range(3000))
    assert sorted_df.selectExpr("spark_partition_id()", "-n").collect() == expected


@pytest.mark.parametrize("files", [1, 3])
def test_total_order_sort_uses_more_tasks_than_files(
    strained, sorting_tasks, text, out, files
):
    keys = [2**62 + n * 7 % 1500 for n in range(3000)]
    pairs.sort_pairs(strained, [text(f"{key}\t1" for key in keys)], out, files=files)
    part_files = read_part_files(out)
    assert sum(part_files.values(), []) == [f"{key}\t1" for key in sorted(keys)]
    assert [len(lines) for lines in part_files.values()] == [3000 // files] * files
    assert sorting_tasks == [5]
