"""Tests for side files and archives that are distributed to executors and opened by path."""

import shutil
import sqlite3
from contextlib import closing

import pytest
from pyspark.errors import PythonException

from rangeloom.jobs.custom import run_with_side_items
from rangeloom.plans.custom_code import KINDS, tag_watched_requests
from rangeloom.sources.side_items import SideItems
from tests.support import range_line, write_text


def create_archive(base_dir, entries, archive_format="zip"):
    for entry, lines in entries.items():
        write_text(base_dir / "content" / entry, lines)
    return shutil.make_archive(
        base_dir / "same name", archive_format, base_dir / "content"
    )


def test_side_items_with_same_file_name_resolve_in_every_task(
    tiny_splits, text, tmp_path, out
):
    def setup(side, joint):
        items = ["one", "two", "zipped/deep/entry", "tarred/deep/entry"]
        return {
            "words": joint.join(side.path(item).read_text().strip() for item in items)
        }

    files = {
        name: write_text(tmp_path / name / "same #name%", [name])
        for name in ("one", "two")
    }
    archives = {
        name: create_archive(tmp_path / name, {"deep/entry": [name]}, archive_format)
        for name, archive_format in (("zipped", "zip"), ("tarred", "gztar"))
    }
    report = run_with_side_items(
        tiny_splits,
        [text(["x" * 99] * 30)],
        out,
        side_files=files | {"gone": tmp_path / "gone"},
        side_archives=archives,
        expected=["zipped/deep/entry", "tarred/absent"],
        params={"joint": "+"},
        setup=setup,
        mapper=lambda record, words: [(record.line_id, words)],
        schema="line_id long, words string",
    )
    assert sorted(report.rows.collect()) == [
        (n, "one+two+zipped+tarred") for n in range(1, 31)
    ]
    assert len(list(out.glob("part-*"))) > 1
    assert list(report.counters["side items found"]) == [
        *files,
        *archives,
        "zipped/deep/entry",
    ]
    assert list(report.counters["side items missing"]) == ["gone", "tarred/absent"]
    assert len(report.warnings) == 2


def test_each_run_reads_current_snapshot_of_database_file(spark, text, tmp_path, out):
    def mapper(record, side):
        with closing(
            sqlite3.connect(f"file:{side.path('names')}?mode=ro", uri=True)
        ) as conn:
            return conn.execute("select count(*) from sqlite_master").fetchall()

    options = {
        "side_files": {"names": tmp_path / "names.db"},
        "mapper": mapper,
        "schema": "n long",
    }
    for n_tables in (1, 2):
        with closing(sqlite3.connect(tmp_path / "names.db")) as conn:
            conn.execute(f"create table t{n_tables} (x)")
        report = run_with_side_items(
            spark, [text(["x"])], out, overwrite=True, **options
        )
        assert report.rows.collect() == [(n_tables,)]
    with pytest.raises(FileExistsError):
        run_with_side_items(spark, [text(["x"])], out, **options)


def test_accessing_missing_side_item_fails_job(spark, text, out):
    options = {
        "mapper": lambda _, side: [(side.path("gone").read_text(),)],
        "schema": "s string",
    }
    with pytest.raises(PythonException, match="no side item 'gone'"):
        run_with_side_items(spark, [text(["x"])], out, **options)
    assert not out.exists()


def test_invalid_side_items_are_rejected(spark, text):
    file = text(["0123456789"])
    for options in (
        {"files": {"large": file}, "limit": 5},
        {"files": {"a/b": file}},
        {"files": {"twice": file}, "archives": {"twice": file}},
        {"archives": {"not packed": file}},
    ):
        with pytest.raises(ValueError):
            SideItems.ship(spark, **options)


def test_requests_are_tagged_with_watchlist_network_kinds(spark, text, tmp_path, out):
    ranges = [(10, 20, "a"), (15, 30, "a"), (20, 25, "b"), (40, 40, "B"), (60, 50, "a")]
    networks_by_kind = dict.fromkeys(KINDS, ()) | {
        "mobile": ["a"],
        "hosting": ["b", "a "],
        "business": ["a"],
    }
    archive = create_archive(
        tmp_path, {f"kinds/{kind}": names for kind, names in networks_by_kind.items()}
    )
    log_file = text([*(f"0.0.0.{n} x" for n in (9, 15, 20, 40, 55)), "no request"])
    watchlist = text(range_line(*row) for row in ranges)
    tagged_df = tag_watched_requests(
        spark, log_file, out, watched=watchlist, lists=archive
    ).rows
    assert sorted(tagged_df.collect()) == [
        (1, 9, 0, ""),
        (2, 15, 1, "business,mobile"),
        (3, 20, 2, "business,hosting,mobile"),
        (4, 40, 1, ""),
        (5, 55, 0, ""),
    ]
