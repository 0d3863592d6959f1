"""Queries built from user-defined code. They also serve as usage examples."""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from ipaddress import IPv4Address
from itertools import groupby
from operator import attrgetter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    left,
    length,
    octet_length,
    split,
    substring_index,
    translate,
)

from rangeloom.jobs.custom import (
    StageChain,
    Stage,
    run_chain,
    run_column_batches,
    run_configured,
    run_line_batches,
    run_with_side_items,
)
from rangeloom.jobs.report import JobReport, read_custom_counters
from rangeloom.operators.access_log import requests
from rangeloom.operators.counters import count
from rangeloom.operators.records import split_records, with_integer_keys
from rangeloom.operators.user_code import (
    Record,
    combine_and_reduce,
    map_records,
    reduce_groups,
)
from rangeloom.plans.inputs import (
    export_named_files,
    export_text_files,
    read_log,
    read_text_records,
)
from rangeloom.sources.datasets import Source
from rangeloom.sources.filesystem import Location
from rangeloom.sources.side_files import SideFile
from rangeloom.sources.side_items import SideItems
from rangeloom.sources.tables import table_dataset
from rangeloom.sources.text_files import read_output, read_output_in_order
from rangeloom.workspace import new_scratch_path


def _load_separator(side_file: SideFile) -> dict[str, str]:
    return {"separator": side_file.read_text()}


def _split_and_number_value(record: Record, separator: str) -> Iterator[Record]:
    for position, token in enumerate(
        filter(None, record.rec_value.split(separator)), start=1
    ):
        yield record.line_id, position, token


def user_mapper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each value using a separator that every task loads from a side file."""
    separator_path = new_scratch_path(spark, "separator.txt")
    Location(spark, separator_path).write_text(" ")
    return map_records(
        read_text_records(spark, data_dir).select("line_id", "rec_value"),
        _split_and_number_value,
        "line_id long, piece_no int, piece string",
        params={"side_file": SideFile(spark, separator_path)},
        setup=_load_separator,
    )


def _server_runs(address: int, records: Iterator[Record]) -> Iterator[Record]:
    for server, run in groupby(records, attrgetter("web_server")):
        first = last = next(run)
        run_length = 1
        for record in run:
            last, run_length = record, run_length + 1
        yield address, first.line_id, last.line_id, server, run_length


def _merge_runs(earlier: Record, later: Record) -> Record | None:
    if earlier.web_server != later.web_server:
        return None
    run_length = earlier.n_requests + later.n_requests
    return earlier._replace(last_line_id=later.last_line_id, n_requests=run_length)


def user_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs of consecutive requests that each client sent to the same server."""
    return reduce_groups(
        requests(read_log(spark, data_dir)).select("address", "line_id", "web_server"),
        ["address"],
        _server_runs,
        "address long, first_line_id long, last_line_id long, web_server string, n_requests long",
        order=["line_id"],
        stitch=_merge_runs,
    )


def _totals_per_server(address: int, partials: Iterator[Record]) -> Iterator[Record]:
    n_requests = defaultdict(int)
    line_bytes = defaultdict(int)
    for partial in partials:
        n_requests[partial.web_server] += partial.n_requests
        line_bytes[partial.web_server] += partial.line_bytes
    for server in n_requests:
        yield address, server, n_requests[server], line_bytes[server]


def _client_totals(address: int, partials: Iterator[Record]) -> Iterator[Record]:
    _, servers, n_requests, line_bytes = zip(*_totals_per_server(address, partials))
    yield address, sum(n_requests), sum(line_bytes), ",".join(sorted(servers))


def user_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, bytes and servers per client, combining map-side before the shuffle."""
    partials_df = requests(read_log(spark, data_dir)).selectExpr(
        "address",
        "web_server",
        "1L as n_requests",
        "bigint(octet_length(line)) as line_bytes",
    )
    schema = "address long, n_requests long, line_bytes long, servers string"
    return combine_and_reduce(
        partials_df, ["address"], _totals_per_server, _client_totals, schema
    )


def _translate_values(records: DataFrame, letters: str, replacements: str) -> DataFrame:
    return records.withColumn(
        "rec_value", translate("rec_value", letters, replacements)
    )


def _split_values(records: DataFrame, pattern: str) -> DataFrame:
    return records.withColumn("rec_value", explode(split("rec_value", pattern)))


def _drop_values(records: DataFrame, unwanted: str) -> DataFrame:
    return records.where(col("rec_value") != unwanted)


CLEAN_VALUES = StageChain(
    before=[
        Stage("integer keys", with_integer_keys),
        Stage(
            "lower case",
            _translate_values,
            {"letters": ascii_uppercase, "replacements": ascii_lowercase},
        ),
    ],
    per_key=Stage("distinct values", lambda records: records.distinct()),
    after=[
        Stage("split at tabs", _split_values, {"pattern": "\t"}),
        Stage("drop empty", _drop_values, {"unwanted": ""}),
    ],
)


def chained_stages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five chained stages that normalize, deduplicate and tab-split each key's values."""
    output_path = new_scratch_path(spark, "tidy")
    run_chain(
        spark,
        [table_dataset(data_dir, "text_records")],
        output_path,
        chain=CLEAN_VALUES,
    )
    output_df = split_records(read_output(spark, output_path))
    return output_df.selectExpr("bigint(rec_key) as rec_key", "rec_value")


def words(record: Record) -> Iterator[Record]:
    """Emit ``(word, 1)`` for each space-separated word in the record's value."""
    return ((word, 1) for word in record.rec_value.split(" ") if word)


def add_counts(word: str, counts: Iterator[Record]) -> Iterator[Record]:
    """Sum a word's counts. Used as both combiner and reducer."""
    yield word, sum(record.rec_value for record in counts)


def by_length(word: Column, files: int) -> Column:
    """Assign a word to an output partition by its length in bytes."""
    return octet_length(word) % files


def configured_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts to four sorted files and return each with its file and position."""
    output_path = new_scratch_path(spark, "words")
    run_configured(
        spark,
        [export_text_files(spark, data_dir, "text_records")],
        output_path,
        mapper=words,
        mapped_types=("string", "bigint"),
        combiner=add_counts,
        reducer=add_counts,
        place=by_length,
        files=4,
    )
    # A word may contain tabs, so read the count from after the last tab.
    count_text = substring_index("line", "\t", -1)
    word = left("line", length("line") - length(count_text) - 1)
    output_df = read_output_in_order(spark, output_path, per_file=True)
    return output_df.select(
        word.alias("word"), count_text.cast("long").alias("n"), "out_file", "pos"
    )


_ADDRESS = re.compile(r"([0-9a-fA-F]{7,8})|((?:[0-9]{1,3}\.){3}[0-9]{1,3})")


@dataclass
class _MaskingStats:
    lines: int = 0
    failures: int = 0
    subnets: set[int] = field(default_factory=set)
    last_line: str | None = None


def _address(text: str) -> int | None:
    if not (match := _ADDRESS.fullmatch(text)):
        return None
    if match[1]:
        return int(match[1], 16)
    octets = list(map(int, match[2].split(".")))
    return int.from_bytes(bytes(octets)) if max(octets) < 256 else None


def _client(line: str) -> int | None:
    client_text, separator, _ = line.partition(" ")
    return _address(client_text) if separator else None


def _bounds(key: str) -> tuple[int, int] | None:
    begin, end = map(_address, key.partition(":")[::2])
    return None if begin is None or end is None or begin > end else (begin, end)


def _setup_masking(prefix_length: int) -> dict:
    return {"mask": -1 << (32 - prefix_length), "tally": _MaskingStats()}


def _mask_client(line: str, mask: int, tally: _MaskingStats) -> Iterator[str]:
    tally.lines += 1
    if (client := _client(line)) is None:
        tally.failures += 1
        return
    tally.subnets.add(client & mask)
    tally.last_line = f"{IPv4Address(client & mask)} {line.partition(' ')[2]}"
    yield tally.last_line


def _report_masking(mask: int, tally: _MaskingStats) -> Record:
    status_by_failures = {0: "Complete Success", tally.lines: "Total Failure"}
    counts = tally.lines, tally.failures, len(tally.subnets)
    return (
        *counts,
        tally.last_line,
        status_by_failures.get(tally.failures, "Partial Success"),
    )


def line_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask client addresses to their /24 subnet and return a report per batch of 100 log lines."""
    report = run_line_batches(
        spark,
        [export_named_files(spark, data_dir, "access_log", verbatim=True)],
        new_scratch_path(spark, "masked"),
        lines_per_batch=100,
        params={"prefix_length": 24},
        setup=_setup_masking,
        mapper=_mask_client,
        close=_report_masking,
        report_schema=(
            "n_lines long, n_failures long, n_subnets long, last_line string, status string"
        ),
    )
    return report.rows.drop("file_path")


def _emit_numeric_key(record: Record) -> Iterator[Record]:
    count("map", "TOTAL INPUT")
    if (client := _client(record.rec_key)) is not None:
        key = str(client)
    elif bounds := _bounds(record.rec_key):
        key = ":".join(map(str, bounds))
    else:
        return
    count("map", "TOTAL OUTPUT")
    yield key, 1


def _count_key_records(key: str, counts: Iterator[Record]) -> Iterator[Record]:
    n_records = sum(record.rec_value for record in counts)
    count("reduce", "TOTAL KEYS")
    if ":" in key:
        count("reduce", "SPACE KEYS")
        count("reduce", "SPACE VALUES", n_records)
    yield key, n_records


def _update_histogram(record: Record) -> Iterator[Record]:
    count("histogram", record.rec_value)
    yield record


_KEY_COUNT_TYPES = ("string", "bigint")

COUNT_KEYS = StageChain(
    before=[Stage.per_record("numeric keys", _emit_numeric_key, _KEY_COUNT_TYPES)],
    per_key=Stage.per_key(
        "records per key", _count_key_records, _KEY_COUNT_TYPES, combiner=add_counts
    ),
    after=[Stage.per_record("sizes of keys", _update_histogram, _KEY_COUNT_TYPES)],
)


def user_counters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per range and per client in three stages and return their custom counters."""
    inputs = [table_dataset(data_dir, name) for name in ("access_log", "range_lines")]
    output_path = new_scratch_path(spark, "counts")
    run_chain(spark, inputs, output_path, chain=COUNT_KEYS)
    return read_custom_counters(spark, output_path)


MAGNITUDE_SCHEMA = (
    "file_name string, n_digits int, n bigint, first_key bigint, "
    "min_value bigint, max_value bigint, total_value decimal(38,0)"
)
MAGNITUDE_KEY = ["file_name", "n_digits"]


def with_magnitudes(readings: pa.Table) -> pa.Table:
    """Map each reading with a non-null key to a partial aggregate keyed by file and digit count."""
    readings = readings.filter(readings["rec_key"].is_valid())
    values = readings["rec_value"]
    return pa.table(
        {
            "file_name": readings["file_name"],
            "n_digits": pc.utf8_length(
                pc.ascii_ltrim(values.cast(pa.string()), "-")
            ).fill_null(0),
            "n": pa.repeat(1, len(readings)),
            "first_key": readings["rec_key"],
            "min_value": values,
            "max_value": values,
            "total_value": values.cast(pa.decimal128(38, 0)),
        }
    )


def merge_magnitudes(summaries: pa.Table) -> pa.Table:
    """Merge partial aggregates into one row per file and digit count."""
    aggs = list(zip(summaries.column_names[2:], ["sum", "min", "min", "max", "sum"]))
    merged = summaries.group_by(MAGNITUDE_KEY, use_threads=False).aggregate(aggs)
    return merged.rename_columns(summaries.column_names)


def column_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each file's readings by digit count, using columnar Arrow batches."""
    return run_column_batches(
        spark,
        [table_dataset(data_dir, "number_pairs")],
        new_scratch_path(spark, "magnitudes"),
        input_types=("bigint", "bigint"),
        mapper=with_magnitudes,
        schema=MAGNITUDE_SCHEMA,
        combiner=merge_magnitudes,
        key=MAGNITUDE_KEY,
    ).rows


KINDS = ("business", "hosting", "mobile", "residential")


def _load_watch_list(side: SideItems) -> dict:
    """Split the address space at every watched range boundary and compute each segment's tag."""

    def read_lines(item: str) -> list[str]:
        return side.path(item).read_bytes().decode().split("\n")[:-1]

    networks_by_kind = {kind: set(read_lines(f"lists/kinds/{kind}")) for kind in KINDS}
    split_lines = (line.partition("\t") for line in read_lines("watched"))
    ranges = [
        (*bounds, network)
        for key, _, network in split_lines
        if (bounds := _bounds(key))
    ]
    starts = sorted(
        {0, *(bound for begin, end, _ in ranges for bound in (begin, end + 1))}
    )
    tags = []
    for start in starts:
        networks = {network for begin, end, network in ranges if begin <= start <= end}
        tags.append(
            (
                len(networks),
                ",".join(kind for kind in KINDS if networks & networks_by_kind[kind]),
            )
        )
    return {"starts": starts, "tags": tags}


def _tag_request(
    record: Record, starts: list[int], tags: list[tuple]
) -> Iterator[Record]:
    if (client := _client(record.line or "")) is not None:
        yield record.line_id, client, *tags[bisect_right(starts, client) - 1]


def tag_watched_requests(
    spark: SparkSession, log: Source, output_path: str, *, watched: str, lists: str
) -> JobReport:
    """Tag each request with the count and kinds of watched networks containing its client address.

    ``watched`` is a file of ranges. ``lists`` is an archive with one ``kinds/<kind>`` entry for
    each of the `KINDS`, listing the networks of that kind.
    """
    return run_with_side_items(
        spark,
        [log],
        output_path,
        side_files={"watched": watched},
        side_archives={"lists": lists},
        expected=[f"lists/kinds/{kind}" for kind in KINDS],
        setup=_load_watch_list,
        mapper=_tag_request,
        schema="line_id bigint, address bigint, n_networks bigint, kinds string",
    )
