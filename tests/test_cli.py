"""Tests for the CLI, run in the shared test Spark session."""

import pyarrow.parquet as pq
import pytest

from rangeloom import cli
from rangeloom.functions.key_fields import KeySlice
from tests.support import write_text, read_part_lines

pytestmark = pytest.mark.usefixtures("spark")


def run(job, *flags, **options):
    option_args = [
        arg for name, value in options.items() for arg in (f"--{name}", str(value))
    ]
    return cli.main([job, *option_args, *flags])


def test_every_job_prints_help(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([job.__name__.replace("_", "-"), "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_prints_counters_and_exits_nonzero_on_failure(tmp_path, capsys, caplog):
    source = write_text(tmp_path / "mixed", ["0.0.0.5 rest", "00000000:00000009\tnet"])
    paths = {"inputs": source, "output": tmp_path / "out"}
    assert run("attribute-log", **paths) == 0
    assert "matches: 1" in capsys.readouterr().out
    assert run("attribute-log", **paths) == 1
    assert "exists already" in caplog.text
    assert run("attribute-log", "--overwrite", **paths) == 0
    assert read_part_lines(tmp_path / "out") == ["0.0.0.5\t0.0.0.0\t0.0.0.9\tnet\trest"]
    assert (
        run("sort-text-keys", inputs=tmp_path / "missing", output=tmp_path / "sorted")
        == 1
    )


def test_exit_code_reflects_validation_result(tmp_path):
    source = write_text(tmp_path / "records", ["1\ta", "x\tb"])
    assert run("check-keys", inputs=source, output=tmp_path / "strict") == 1
    assert run("check-keys", inputs=source, output=tmp_path / "lax", threshold=0.5) == 0


def test_runs_query_by_name(tmp_path, small_dir):
    query = "rangeloom.plans.traffic:slice_load"
    output = tmp_path / "out"
    assert run("run-query", "--data-dir", small_dir, query=query, output=output) == 0
    assert pq.read_table(output).num_rows == 10


def test_stream_resumes_from_previous_run(tmp_path, capsys):
    ranges = write_text(tmp_path / "ranges", ["00000000:00000009\tnet"])
    options = {
        "inbox": tmp_path / "inbox",
        "table": tmp_path / "table",
        "ranges": ranges,
    }
    for batch_number in (1, 2):
        write_text(
            tmp_path / "inbox" / f"{batch_number}.log", ["0.0.0.5 rest", "no request"]
        )
        assert run("follow", stream="attribution", **options) == 0
        assert f"rows: {batch_number}" in capsys.readouterr().out
    assert run("follow", stream="visits", **options) == 1


def test_tables_load_range_updates_and_log_files_incrementally(
    tmp_path, odd_dir, capsys
):
    initial_ranges = write_text(
        tmp_path / "first", ["0a000000:0a0000ff\told", "00000000:00000001\tstays"]
    )
    range_updates = write_text(tmp_path / "edition", ["10.0.0.0:10.0.0.255\tnew"] * 2)
    assert run("update-ranges", inputs=initial_ranges, table=tmp_path / "ranges") == 0
    assert (
        run("update-ranges", inputs=range_updates, table=tmp_path / "ranges", edition=1)
        == 0
    )
    assert "ranges: 3" in capsys.readouterr().out
    log = f"{odd_dir}/access_log.parquet"
    for n_new_files in (9, 0):
        assert (
            run(
                "load-log-files",
                inputs=log,
                table=tmp_path / "clients",
                ranges=initial_ranges,
            )
            == 0
        )
        assert f"new files: {n_new_files}" in capsys.readouterr().out


def test_parses_key_slice_spec():
    parsed = cli.key_slice("field=2,end_field=3,end_char=4,reverse")
    assert parsed == KeySlice(2, 3, end_char=4, reverse=True)
