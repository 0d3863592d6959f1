"""Test an incrementally built JoinStore against pure-Python reference joins."""

import shutil
from collections import Counter
from itertools import product

import pytest

from rangeloom import settings
from rangeloom.jobs.joins import add_to_store, join_stored
from rangeloom.sources import join_store
from rangeloom.sources.join_store import JoinStore
from tests.support import to_multiset, snapshot_files, make_df, count_shuffles

SIZES = {
    "a": {
        "first": 60,
        "later": 2,
        "twice": 14,
        "all": 2,
        "": 1,
        None: 2,
        "only a": 1,
        "ab": 1,
    },
    "b": {
        "first": 2,
        "later": 1,
        "twice": 1,
        "all": 1,
        "": 20,
        None: 1,
        "bc": 1,
        "ab": 2,
    },
    "c": {"first": 1, "later": 90, "all": 2, "": 2, None: 30, "bc": 2, "only c": 15},
    "d": {"first": 3, "twice": 70, "all": 1},
}
RECORDS = {
    name: [
        (key, f"{name}{n}" if n else None)
        for key, size in sizes.items()
        for n in range(size)
    ]
    for name, sizes in SIZES.items()
}


def add(session, path, name, **options):
    records_df = make_df(session, RECORDS[name], "rec_key string, rec_value string")
    JoinStore(session, path).add(name, records_df, **options)


def reference_join(how, *operands):
    """Return the expected join rows as dicts. Operands are dataset names or nested joins."""
    tables = [
        (
            [{"key": key, operand: value or ""} for key, value in RECORDS[operand]]
            if isinstance(operand, str)
            else reference_join(*operand)
        )
        for operand in operands
    ]
    joined = [
        row for rows in tables for row in rows if row["key"] is None and how != "inner"
    ]
    for key in {row["key"] for rows in tables for row in rows} - {None}:
        groups = [
            matches
            for rows in tables
            if (matches := [row for row in rows if row["key"] == key])
        ]
        if how != "inner" or len(groups) == len(tables):
            combinations = product(*(groups[-1:] if how == "override" else groups))
            joined += [
                {k: v for row in rows for k, v in row.items()} for rows in combinations
            ]
    return joined


def join_and_verify(store, expression):
    def build_join(how, *operands):
        return store.join(
            how,
            [
                operand if isinstance(operand, str) else build_join(*operand)
                for operand in operands
            ],
        )

    joined_df = build_join(*expression).rows()
    names = [
        "key",
        *(column.removesuffix("_value") for column in joined_df.columns[1:]),
    ]
    assert to_multiset(joined_df) == Counter(
        tuple(map(row.get, names)) for row in reference_join(*expression)
    )
    return joined_df


@pytest.fixture(scope="module")
def session(spark):
    """Return a new session with the hot-key threshold set to 12 rows."""
    session = spark.newSession()
    session.conf.set(settings.HOT_GROUP_ROWS, "12")
    return session


@pytest.fixture(scope="module", params=["abcd", "dcba"])
def store(request, session, tmp_path_factory):
    path = tmp_path_factory.mktemp("the store")
    snapshot = {}
    for name in request.param:
        add(session, path, name, buckets=None if snapshot else 7)
        assert snapshot_files(path).items() > snapshot.items()
        snapshot = snapshot_files(path)
    return JoinStore(session, path)


@pytest.mark.parametrize(
    "expression",
    [
        ("inner", "a", "b", "c"),
        ("outer", "a", "b", "c"),
        ("outer", "b", "d"),
        ("override", "c", "d", "b", "a"),
        ("inner", "a", ("override", "b", "c")),
        ("override", "d", ("inner", "b", "c")),
    ],
    ids=str,
)
def test_join_avoids_shuffle_regardless_of_which_dataset_is_skewed(store, expression):
    assert not count_shuffles(join_and_verify(store, expression))


@pytest.mark.parametrize(
    "expression", [("outer", "a", "d"), ("inner", ("outer", "d", "b"), "a")]
)
def test_hot_key_in_two_datasets_yields_full_cartesian_product(store, expression):
    join_and_verify(store, expression)


def test_hot_key_join_is_distributed_across_tasks(store):
    for key in ("first", "later"):
        joined_df = (
            store.join("inner", ["a", "c"])
            .rows()
            .selectExpr("*", "spark_partition_id() task")
        )
        rows_per_task = to_multiset(
            joined_df.where(joined_df.rec_key == key).select("task")
        )
        assert max(rows_per_task.values()) < rows_per_task.total() / 2


def test_rejects_layout_mismatch_and_replacement_without_overwrite(
    spark, text, tmp_path, out
):
    first_store = tmp_path / "one"
    second_store = tmp_path / "other"
    add_to_store(spark, [text(["k\told"])], store=first_store, name="a", files=2)
    for name in ("a", "b"):
        add_to_store(spark, [text([f"k\t{name}"])], store=second_store, name=name)
    with pytest.raises(FileExistsError):
        add_to_store(spark, [text(["k\tnew"])], store=second_store, name="a")
    with pytest.raises(ValueError, match="layout"):
        add_to_store(spark, [text(["k\tb"])], store=first_store, name="b", files=3)
    shutil.copytree(second_store / "addition-000002", first_store / "addition-000002")
    with pytest.raises(ValueError, match="layout"):
        join_stored(spark, out, store=first_store, how="inner")
    add_to_store(
        spark, [text(["k\tnew"])], store=second_store, name="a", overwrite=True
    )
    assert join_stored(spark, out, store=second_store, how="inner").rows.collect() == [
        ("k", "new", "b")
    ]


def test_failed_add_or_overwrite_preserves_other_datasets(
    session, tmp_path, monkeypatch
):
    add(session, tmp_path, "b")
    snapshot = snapshot_files(tmp_path)
    stale_dataset = JoinStore(session, tmp_path).dataset("b")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(join_store.JoinStore, "_supplement", lambda *_: 1 / 0)
        add(session, tmp_path, "a")
    assert snapshot_files(tmp_path) == snapshot
    hot_key_df = session.range(99).selectExpr(
        "'all' as rec_key", "string(id) as rec_value"
    )
    JoinStore(session, tmp_path).add("a", hot_key_df)
    add(session, tmp_path, "a", overwrite=True)
    join_and_verify(JoinStore(session, tmp_path), ("outer", "a", "b"))
    with pytest.raises(ValueError, match="layout"):
        JoinStore(session, tmp_path).join("inner", ["a", stale_dataset])
