"""Tests for custom counters. User functions are nested so they are pickled by value with tasks."""

import json
from collections import Counter
from time import sleep

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from rangeloom.jobs import report as reports
from rangeloom.jobs.custom import (
    StageChain,
    Stage,
    run_chain,
    run_configured,
    run_line_batches,
)
from rangeloom.jobs.report import read_custom_counters
from rangeloom.operators.counters import Counters, count
from rangeloom.operators.user_code import map_records, reduce_groups
from tests.support import to_multiset, losing_executors, read_part_lines

LINES = [f"k{n % 7}\tvalue {n}" for n in range(300)]
EXPECTED_COUNTERS = {
    "lengths": dict(Counter(str(len(line) - 3) for line in LINES)),
    "reduce": {"keys": 7, "debt": -300},
    "sizes": {"42": 1, "43": 6},
}


def make_counting_chain(inject_failure=lambda: None, between=()):
    def mapper(record):
        count("lengths", len(record.rec_value))
        inject_failure()
        yield record.rec_key, 1

    def combiner(key, records):
        yield key, sum(record.rec_value for record in records)

    def reducer(key, records):
        ((_, size),) = combiner(key, records)
        count("reduce", "keys")
        count("reduce", "debt", -size)
        yield key, size

    def update_histogram(record):
        count("sizes", record.rec_value)
        inject_failure()
        yield record

    types = ("string", "bigint")
    return StageChain(
        [Stage.per_record("map", mapper, types), *between[:1]],
        Stage.per_key("reduce", reducer, types, combiner=combiner),
        [*between[1:], Stage.per_record("histogram", update_histogram, types)],
    )


def assert_exact_counts(report, out):
    assert (
        report.raised
        == json.loads((out / "_report.json").read_text())["raised"]
        == EXPECTED_COUNTERS
    )
    assert report.counters["reduce"] == {"input": 300, "output": 7}
    assert sorted(read_part_lines(out)) == [f"k{n}\t{43 - n // 6}" for n in range(7)]


def test_counters_are_exact_after_task_retries(tiny_splits, text, out):
    def fail_first_attempt():
        if not TaskContext.get().attemptNumber():
            raise OSError("failed on purpose")

    chain = make_counting_chain(fail_first_attempt)
    assert_exact_counts(
        report := run_chain(tiny_splits, [text(LINES)], out, chain=chain), out
    )
    assert "sizes\n  42: 1\n  43: 6" in str(report)
    with pytest.raises(FileExistsError):
        run_chain(tiny_splits, [text(LINES)], out, chain=chain)


def test_counters_are_preserved_across_expression_stages(spark, text, out):
    filter_stages = [
        Stage(name, lambda df: df.where("rec_value > 0")) for name in ("one", "two")
    ]
    assert_exact_counts(
        run_chain(
            spark, [text(LINES)], out, chain=make_counting_chain(between=filter_stages)
        ),
        out,
    )


def test_recomputation_after_executor_loss_does_not_double_count(strained):
    calls = strained.sparkContext.accumulator(0)

    def mapper(record):
        calls.add(1)
        count("map", "records")
        yield record.id % 5, record.id

    # Run several waves of slow tasks so executor loss can be injected after some have finished.
    df = strained.range(0, 2400, 1, 3 * strained.sparkContext.defaultParallelism)
    mapped_df = map_records(
        df, mapper, "k long, v long", close=lambda: sleep(0.6), counting=True
    )
    reduced_df = reduce_groups(
        mapped_df, ["k"], lambda _, records: [min(records)], "k long, v long"
    )
    counters = Counters(strained)
    with losing_executors(strained, after_tasks=1):
        result_df = counters.take(reduced_df)
    assert sorted(result_df.collect()) == [(n, n) for n in range(5)]
    assert counters.totals().collect() == [("map", "records", 2400)]
    assert calls.value > 2400


def test_all_configured_job_callbacks_can_increment_counters(strained, text, out):
    def mapper(record):
        count("calls", "mapper")
        yield "hot", 1

    def reducer(key, records):
        size = sum(record.rec_value for record in records)
        count("calls", "reducer")
        yield key, size

    def merge_partials(left, right):
        count("calls", "stitch")
        return left.rec_key, left.rec_value + right.rec_value

    options = {"mapper": mapper, "reducer": reducer, "stitch": merge_partials}
    options |= {
        "close": lambda: count("calls", "nothing", 0),
        "mapped_types": ("string", "bigint"),
    }
    calls = run_configured(strained, [text(LINES), text(LINES)], out, **options).raised[
        "calls"
    ]
    assert read_part_lines(out) == ["hot\t600"]
    assert (calls["mapper"], calls["nothing"], calls["stitch"]) == (
        600,
        0,
        calls["reducer"] - 1,
    )


def test_all_counters_are_persisted_when_report_is_truncated(
    spark, text, out, monkeypatch
):
    monkeypatch.setattr(reports, "MOST_REPORTED_COUNTERS", 10)
    options = {"lines_per_batch": 50, "mapper": lambda line: count("lines", line) or ()}
    report = run_line_batches(spark, [text(LINES)], out, **options)
    assert (len(report.raised["lines"]), len(report.warnings)) == (10, 1)
    assert to_multiset(read_custom_counters(spark, out)) == Counter(
        ("lines", line, 1) for line in LINES
    )


@pytest.mark.parametrize(("counting", "amount"), [(False, 1), (True, 0.5)])
def test_count_raises_when_disabled_or_amount_is_not_integer(spark, counting, amount):
    df = spark.range(0, 1, 1, 1)
    with pytest.raises(PythonException, match="that is counting|as an integer"):
        map_records(
            df, lambda _: count("a", "b", amount), "n long", counting=counting
        ).collect()
