"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from fractions import Fraction
from pkgutil import resolve_name

from rangeloom.functions.key_fields import KeySlice
from rangeloom.jobs import (
    archive,
    attribution,
    custom,
    incremental,
    items,
    joins,
    models,
    pairs,
    range_lists,
    records,
)
from rangeloom.jobs.report import JobReport
from rangeloom.settings import session_builder
from rangeloom.sources.datasets import FORMATS
from rangeloom.streaming.follow import STREAMS, follow

logger = logging.getLogger(__name__)

Job = Callable[..., JobReport]

JOBS: Sequence[Job] = (
    attribution.attribute_log,
    attribution.attribute_log_sliced,
    attribution.publish_and_attribute,
    attribution.load_requests,
    attribution.partition_log,
    attribution.merge_match_files,
    attribution.keep_requests,
    archive.archive_runs,
    archive.fetch_archived,
    range_lists.span_ranges,
    range_lists.publish_ranges,
    range_lists.store_range_history,
    range_lists.restore_ranges,
    range_lists.export_keys,
    range_lists.look_up_networks,
    incremental.load_log_files,
    incremental.update_ranges,
    records.copy_records,
    records.store_typed_records,
    records.sort_text_keys,
    records.sort_integer_keys,
    records.merge_values,
    records.group_records,
    records.check_keys,
    pairs.audit_pair_files,
    pairs.report_buckets,
    pairs.find_split_points,
    pairs.sort_pairs,
    pairs.generate_load_table,
    joins.inner_join,
    joins.outer_join,
    joins.override_join,
    joins.join_suite,
    joins.store_joinable,
    joins.store_for_rejoin,
    joins.add_to_store,
    joins.join_stored,
    items.summarize_items,
    items.sort_by_key_slices,
    items.place_by_key_slices,
    items.sort_within_groups,
    custom.run_chain,
    custom.run_configured,
    custom.run_line_batches,
    custom.run_column_batches,
    custom.run_with_side_items,
    custom.run_query,
    models.learn_network_kinds,
    models.predict_network_kinds,
    follow,
)


def key_slice(text: str) -> KeySlice:
    """A `KeySlice` from its fields, as in ``field=2,end_field=3,end_char=4,reverse``."""
    settings = (setting.partition("=") for setting in text.split(","))
    return KeySlice(
        **{name: int(value) if value else True for name, _, value in settings}
    )


def key_block(text: str) -> tuple[int, int]:
    """Parse a key block from ``START:COUNT``."""
    start, count = text.split(":")
    return int(start), int(count)


_PATHS_ARG = {"nargs": "+", "metavar": "[FORMAT=]PATH"}
_SLICES_ARG = {"nargs": "+", "type": key_slice, "metavar": "SLICE"}
_CALLABLE_ARG = {"type": resolve_name, "metavar": "MODULE:NAME"}
_TYPES_ARG = {"nargs": 2, "metavar": ("KEY", "VALUE")}
_JSON_ARG = {"type": json.loads, "metavar": "JSON"}
_FLAG_ARG = {"action": "store_true"}

_OPTIONS = {
    "inputs": {
        **_PATHS_ARG,
        "help": f"files, folders or patterns; formats: {', '.join(FORMATS)}",
    },
    "output": {"metavar": "PATH", "help": "the folder to write"},
    "overwrite": {**_FLAG_ARG, "help": "replace existing output"},
    "keep_existing": {**_FLAG_ARG, "help": "fail rather than replace existing output"},
    "files": {"type": int, "help": "the number of output files"},
    "in_parts": {
        **_FLAG_ARG,
        "help": "write every file as a folder of parts, by many tasks",
    },
    "output_format": {"choices": FORMATS, "help": "how to store the result"},
    "compression": {"help": "bzip2, deflate, lz4 or snappy"},
    "separator": {"help": "what divides key and value in text input"},
    "only": {
        "metavar": "PATTERN",
        "help": "a regular expression for the file names to read",
    },
    "presorted": {
        **_FLAG_ARG,
        "help": "sort only the files that are out of order or overlap",
    },
    "compress": {**_FLAG_ARG, "help": "write the result files with gzip"},
    "archive": {"metavar": "PATH", "help": "the folder of the archive"},
    "source": {
        "help": "where the runs come from; their names must be unique within it"
    },
    "lines_per_file": {"type": int, "help": "the most lines that a stored file holds"},
    "ranges": {**_PATHS_ARG, "help": "the range list"},
    "slices": {"type": int, "help": "the number of address slices"},
    "range_separator": {"help": "the character between the bounds of a range"},
    "point_suffix": {"help": "the character after a single address"},
    "read_as": {
        "nargs": 2,
        "metavar": ("SEPARATOR", "SUFFIX"),
        "help": "those of the input",
    },
    "swap_reversed": {
        **_FLAG_ARG,
        "help": "put reversed bounds in order instead of dropping them",
    },
    "split_logs": {**_PATHS_ARG, "help": "logs whose records are a client and a rest"},
    "updates": {"metavar": "PATH", "help": "a Parquet table of later editions"},
    "compact": {**_FLAG_ARG, "help": "fold the table's layers into one afterwards"},
    "side_data": {"metavar": "PATH", "help": "a Parquet table of known networks"},
    "table": {"metavar": "PATH", "help": "the folder of the stored table"},
    "edition": {
        "type": int,
        "help": "the number of this edition; none for the first state",
    },
    "threshold": {"type": Fraction, "help": "the share of keys that must be integers"},
    "values_per_line": {"type": int, "help": "continue longer lists on further lines"},
    "width": {"type": int, "help": "how many consecutive numbers make a group"},
    "skip_unloadable": {
        **_FLAG_ARG,
        "help": "leave out files with a bad line instead of failing",
    },
    "pieces": {"nargs": "+", "type": int, "help": "the numbers of pieces to plan for"},
    "cut_at": {"metavar": "PATH", "help": "the output of find-split-points"},
    "seed": {"type": int, "help": "the same seed gives the same result"},
    "blocks": {
        "nargs": "+",
        "type": key_block,
        "metavar": "START:COUNT",
        "help": "runs of keys",
    },
    "partner": {"metavar": "[FORMAT=]PATH", "help": "the dataset for the second join"},
    "store": {"metavar": "PATH", "help": "the folder of the store"},
    "name": {"help": "what the store calls the dataset"},
    "names": {"nargs": "+", "help": "stored datasets; in an override, later ones win"},
    "how": {"choices": list(joins.JOINS), "help": "the kind of join"},
    "sort_by": {**_SLICES_ARG, "help": "such as field=2,end_field=2,numeric,reverse"},
    "place_by": {**_SLICES_ARG, "help": "such as field=1,end_field=2"},
    "field_separator": {"help": "what divides the fields of a key"},
    "numeric": {
        **_FLAG_ARG,
        "help": "compare slices without flags of their own as numbers",
    },
    "reverse": {
        **_FLAG_ARG,
        "help": "reverse the order of slices without flags of their own",
    },
    "chain": {**_CALLABLE_ARG, "help": "a Chain of stages"},
    "mapper": {**_CALLABLE_ARG, "help": "code for each record"},
    "params": {**_JSON_ARG, "help": "the parameters of that code"},
    "setup": {
        **_CALLABLE_ARG,
        "help": "code that runs first and returns the mapper's arguments",
    },
    "close": {**_CALLABLE_ARG, "help": "code that runs after the last record"},
    "lines_per_batch": {
        "type": int,
        "help": "how many lines lie between setup and close",
    },
    "report_schema": {
        "metavar": "COLUMNS",
        "help": "what close returns, such as 'n long'",
    },
    "stitch": {
        **_CALLABLE_ARG,
        "help": "code that joins a key's results from two tasks",
    },
    "combiner": {
        **_CALLABLE_ARG,
        "help": "code for a key's records before the shuffle",
    },
    "reducer": {**_CALLABLE_ARG, "help": "code for all of a key's records"},
    "place": {**_CALLABLE_ARG, "help": "code that picks each key's file"},
    "mapped_types": {**_TYPES_ARG, "help": "the SQL types that the mapper yields"},
    "output_types": {**_TYPES_ARG, "help": "the SQL types that the reducer yields"},
    "input_types": {**_TYPES_ARG, "help": "string, or bigint to parse integers"},
    "schema": {"metavar": "COLUMNS", "help": "what the mapper gives, such as 'n long'"},
    "key": {"nargs": "+", "metavar": "COLUMN", "help": "what the combiner groups by"},
    "side_files": {
        **_JSON_ARG,
        "help": "names for the code to use, each with the path of a file",
    },
    "side_archives": {
        **_JSON_ARG,
        "help": "the same for zip or tar archives, which are unpacked",
    },
    "expected": {
        "nargs": "+",
        "metavar": "NAME/ENTRY",
        "help": "entries to look for first",
    },
    "query": {**_CALLABLE_ARG, "help": "such as rangeloom.plans.traffic:range_usage"},
    "data_dir": {"metavar": "PATH", "help": "the folder of tables"},
    "stream": {"choices": STREAMS, "help": "the result to keep up to date"},
    "inbox": {"metavar": "[FORMAT=]PATH", "help": "where text or Parquet files arrive"},
    "files_per_batch": {"type": int, "help": "the most files to take at a time"},
    "every": {"metavar": "INTERVAL", "help": "keep running, such as '1 minute'"},
    "model": {
        "metavar": "PATH",
        "help": "the folder model in the output of learn-network-kinds",
    },
}


def _add_job_subcommand(subparsers: argparse._SubParsersAction, job: Job) -> None:
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    subparser.set_defaults(job=job)
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.name == "keep_rows":
            continue
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            **_OPTIONS[parameter.name],
        )


def build_argument_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="rangeloom", description="Run one job on Spark."
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log progress and full errors"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_job_subcommand(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its counters and return its exit code, or 1 if it raises an exception."""
    arguments = vars(build_argument_parser().parse_args(argv))
    job = arguments.pop("job")
    verbose = arguments.pop("verbose")
    spark_conf = dict(setting.split("=", 1) for setting in arguments.pop("conf"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rangeloom").setLevel(
        logging.INFO if verbose else logging.WARNING
    )
    spark = (
        session_builder(f"rangeloom {job.__name__}")
        .config(map=spark_conf)
        .getOrCreate()
    )
    try:
        report = job(spark, **arguments)
    except Exception as error:
        logger.error("%s failed: %s", job.__name__, error, exc_info=verbose)
        return 1
    print(report)
    return report.exit_code
