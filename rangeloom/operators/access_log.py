"""Parse raw log lines, in a ``line`` column, into requests and clients.

A *request* is a line that starts with an address and a space. ``rest`` is the text after the space.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    split,
    substring,
    when,
)

from rangeloom.functions.addresses import (
    detect_address_notation,
    dotted,
    parse_address,
    parse_dotted,
)
from rangeloom.functions.columns import ColumnOrName, evaluate_once, total
from rangeloom.functions.log_fields import (
    extract_client,
    epoch_seconds,
    get_rejection_reason,
    extract_timestamp,
)
from rangeloom.functions.range_keys import (
    MAX_PAIR_KEY_LENGTH,
    DEFAULT_KEY_FORMAT,
    KeyFormat,
)
from rangeloom.functions.text import TAB, after, before


def is_request(line: ColumnOrName = "line") -> Column:
    """Return whether a line starts with an address and a space. The result is never null."""
    return detect_address_notation(extract_client(line)).isNotNull()


def parse_log(log: DataFrame) -> DataFrame:
    """Add ``address`` and ``rest`` to requests, and a ``reject_reason`` to all other lines."""
    with_client = log.withColumn("_client", extract_client("line"))
    parsed = evaluate_once(with_client, address=parse_address("_client"))
    is_accepted = col("address").isNotNull()
    return parsed.select(
        *log.columns,
        "address",
        when(is_accepted, after("line", " ")).alias("rest"),
        get_rejection_reason("_client", is_accepted).alias("reject_reason"),
    )


def parse_split_log(
    records: DataFrame, client_col: str = "rec_key", rest_col: str = "rec_value"
) -> DataFrame:
    """Parse lines that are already split at their first space, like `parse_log`.

    The length of the client text is not checked, so the only reject reason is ``bad address``.
    """
    is_accepted = col("address").isNotNull()
    return evaluate_once(records, address=parse_address(client_col)).withColumns(
        {
            "rest": when(is_accepted, col(rest_col)),
            "reject_reason": when(~is_accepted, "bad address"),
        }
    )


def requests(log: DataFrame) -> DataFrame:
    """Filter a log to its requests and add their ``address`` and ``rest``."""
    return parse_log(log).where("address is not null").drop("reject_reason")


def parse_timed_requests(log: DataFrame) -> DataFrame:
    """Return the requests with a valid timestamp, adding ``request_time`` in epoch seconds."""
    with_timestamp = requests(log).withColumn("_stamp", extract_timestamp("line"))
    parsed = evaluate_once(with_timestamp, request_time=epoch_seconds("_stamp"))
    return parsed.where("request_time is not null").drop("_stamp")


def clients(
    log: DataFrame, **measures: tuple[Callable[[ColumnOrName], Column], ColumnOrName]
) -> DataFrame:
    """Aggregate requests to one row per ``address``, with its ``n_requests``.

    Each additional measure is an (aggregate function, input column) pair. The function must be safe
    to reapply to partial results, as ``F.max`` is. Lines are pre-aggregated by raw client text, so
    an address is parsed once per distinct string instead of once per line.
    """
    measures = {"n_requests": (F.sum, lit(1)), **measures}
    partial_aggregates = log.groupBy(extract_client("line").alias("_client")).agg(
        *[aggregate(value).alias(name) for name, (aggregate, value) in measures.items()]
    )
    return (
        evaluate_once(partial_aggregates, address=parse_address("_client"))
        .where("address is not null")
        .groupBy("address")
        .agg(
            *[aggregate(name).alias(name) for name, (aggregate, _) in measures.items()]
        )
    )


def normalize_client_addresses(log: DataFrame) -> DataFrame:
    """Return each distinct first field with its notation, numeric address and dotted form."""
    client_counts = log.groupBy(before("line", " ").alias("client_text")).agg(
        count("*").alias("n_lines")
    )
    return (
        client_counts.withColumn(
            "notation", coalesce(detect_address_notation("client_text"), lit("invalid"))
        )
        .withColumn("address", parse_address("client_text"))
        .withColumn("dotted", dotted("address"))
    )


def route_lines(
    lines: DataFrame,
    key_format: KeyFormat = DEFAULT_KEY_FORMAT,
    *,
    swap_reversed: bool = False
) -> DataFrame:
    """Classify the lines of an input that mixes logs and range lists.

    Adds ``kind`` and the columns listed for that kind; the others are null:

    ========  ==================================  ============================================
    range     a pair key that is not reversed     ``range_begin``, ``range_end``, ``payload``
    point     a point key                         ``address``, ``payload``
    log       a request                           ``address``, ``payload`` (its ``rest``)
    rejected  anything else                       ``reject_reason``
    ========  ==================================  ============================================

    With ``swap_reversed``, a reversed pair is also accepted as a range, with its bounds swapped.
    """
    # Search only the start of the line for a tab: a later one would make the key too long.
    key = before(substring("line", 1, MAX_PAIR_KEY_LENGTH + 1))
    may_be_key = length("_key") <= MAX_PAIR_KEY_LENGTH
    parsed = evaluate_once(
        lines.withColumns({"_key": key, "_client": extract_client("line")}),
        _begin=when(may_be_key, key_format.begin("_key")),
        _end=when(may_be_key, key_format.end("_key")),
        _point=when(may_be_key, key_format.point("_key")),
        _sender=parse_address("_client"),
    )
    is_range = expr("_begin + _end is not null" if swap_reversed else "_begin <= _end")
    kind = (
        when(is_range, "range")
        .when(col("_point").isNotNull(), "point")
        .when(col("_sender").isNotNull(), "log")
        .otherwise("rejected")
    )
    is_log = col("kind") == "log"
    is_accepted = col("kind") != "rejected"
    return parsed.withColumn("kind", kind).select(
        *lines.columns,
        "kind",
        coalesce("_point", "_sender").alias("address"),
        when(is_range, least("_begin", "_end")).alias("range_begin"),
        when(is_range, greatest("_begin", "_end")).alias("range_end"),
        when(is_log, after("line", " "))
        .when(is_accepted, after("line"))
        .alias("payload"),
        get_rejection_reason("_client", is_accepted).alias("reject_reason"),
    )


def route_split_log(records: DataFrame) -> DataFrame:
    """Parse records with `parse_split_log` into the columns `route_lines` sets for log lines."""
    return parse_split_log(records).selectExpr(
        "if(address is null, 'rejected', 'log') as kind",
        "address",
        "rest as payload",
        "reject_reason",
    )


def routed_ranges(routed: DataFrame) -> DataFrame:
    """Select the ranges from routed lines as ``range_begin``, ``range_end`` and ``network``."""
    ranges = routed.where("kind = 'range'")
    return ranges.select("range_begin", "range_end", col("payload").alias("network"))


def routed_lookups(routed: DataFrame) -> DataFrame:
    """Select the points and requests from routed lines as ``address`` and ``rest``."""
    lookups = routed.where("address is not null")
    return lookups.select("address", col("payload").alias("rest"))


def routing_counters(lines_per_row: Column | int = 1) -> dict[tuple[str, str], Column]:
    """Return aggregates that account for every routed line, keyed by counter group and name."""

    def count_lines_where(condition: str) -> Column:
        return total(when(expr(condition), lines_per_row))

    return {
        ("parse", "total input"): count_lines_where("true"),
        ("parse", "prepared keys"): count_lines_where("kind in ('range', 'point')"),
        ("parse", "log lines"): count_lines_where("kind in ('log', 'rejected')"),
        ("parse", "bad log lines"): count_lines_where("reject_reason = 'bad log line'"),
        ("parse", "bad addresses"): count_lines_where("reject_reason = 'bad address'"),
        ("parse", "valid log lines"): count_lines_where("kind = 'log'"),
        ("validate", "lookups"): count_lines_where("kind in ('point', 'log')"),
        ("validate", "ranges"): count_lines_where("kind = 'range'"),
    }


def log_counters() -> dict[tuple[str, str], Column]:
    """Return aggregates that count total and rejected lines in the output of `parse_log`."""
    return {
        ("log", "lines"): count("*"),
        ("log", "rejected"): count_if(isnull("address")),
    }


def with_match_fields(lines: DataFrame) -> DataFrame:
    """Add ``address``, ``range_begin``, ``range_end`` and ``network`` to attribution output.

    Missing fields are null. Addresses are parsed to integers, or null if not in dotted notation.
    """
    *address_cols, network_col = field_names = (
        "address",
        "range_begin",
        "range_end",
        "network",
    )
    split_lines = lines.withColumn("_fields", split("line", TAB, len(field_names) + 1))
    with_fields = split_lines.withColumns(
        {name: get("_fields", idx) for idx, name in enumerate(field_names)}
    )
    parsed_addresses = [parse_dotted(name).alias(name) for name in address_cols]
    return with_fields.select(*lines.columns, *parsed_addresses, network_col)
