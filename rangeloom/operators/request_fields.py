"""Parse access log lines in the combined log format into typed columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    isnull,
    lit,
    nullif,
    regexp_replace,
    split,
    timestamp_seconds,
    when,
)

from rangeloom.functions.columns import evaluate_once
from rangeloom.functions.log_fields import epoch_day, epoch_seconds, extract_timestamp
from rangeloom.operators.access_log import parse_log

REQUEST_COLUMNS = (
    *("request_day", "request_time", "address", "method", "path", "protocol"),
    *("status", "size_bytes", "referrer", "agent"),
)

# client ident user [time] "method path protocol" status size "referrer" "agent" TAB anything
_LINE = (
    r'(?s)^[^ ]++ ++[^ "\[]++ ++[^ "\[]++ ++\[[^\]]*+\] ++'
    r'"([^ "]++) ++([^ "]++) ++([^ "]++)" ++([0-9]{3}) ++(-|[0-9]{1,12}) ++'
    r'"([^"]*+)" ++"([^"]*+)"(?:\t.*)?\z'
)
# Fields cannot contain quotes, so one regex match can emit them all quote-delimited for a cheap
# split.
_FIELDS = '$1"$2"$3"$4"$5"$6"$7'


def with_request_fields(log: DataFrame) -> DataFrame:
    """Parse each ``line`` into `REQUEST_COLUMNS`, with a rejection ``reason`` if it is malformed.

    The reason is one from `parse_log`, ``bad fields`` or ``bad time``. A ``-`` for size, referrer
    or agent becomes null; all other text is preserved without decoding.
    """
    fields = split(regexp_replace("line", _LINE, _FIELDS), '"')
    parsed_df = evaluate_once(
        parse_log(log),
        _fields=when(col("line").rlike(_LINE), fields),
        _stamp=extract_timestamp("line"),
    )
    timestamped_df = evaluate_once(parsed_df, _seconds=epoch_seconds("_stamp"))
    method, path, protocol, status, *optional = (
        col("_fields")[index] for index in range(7)
    )
    size, referrer, agent = (nullif(field, lit("-")) for field in optional)
    parse_error = when(isnull("_fields"), "bad fields").when(
        isnull("_seconds"), "bad time"
    )
    values = (
        *(date_from_unix_date(epoch_day("_seconds")), timestamp_seconds("_seconds")),
        *(col("address"), method, path, protocol),
        *(status.cast("int"), size.cast("long"), referrer, agent),
    )
    return timestamped_df.select(
        *log.columns,
        *(
            value.alias(name)
            for name, value in zip(REQUEST_COLUMNS, values, strict=True)
        ),
        coalesce("reject_reason", parse_error).alias("reason"),
    )
