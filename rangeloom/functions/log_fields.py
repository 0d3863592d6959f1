"""Parse access log lines: ``client - user [time] "request" status size "referrer" "agent"``.

Times are Unix epoch seconds (UTC), so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    floor,
    instr,
    last_day,
    lit,
    make_date,
    pmod,
    regexp_extract,
    shiftright,
    substr,
    substring,
    substring_index,
    unix_date,
    when,
)

from rangeloom.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
# Captures the timestamp in a line's first square brackets, e.g. 05/Mar/2024:17:40:38 +0530.
_TIMESTAMP_PATTERN = (
    r"^[^\[]*+\[("
    rf"(?:0[1-9]|[12][0-9]|3[01])/(?:{_MONTHS})/(?:19[7-9][0-9]|2[0-9]{{3}})"
    r":(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r" [+-](?:0[0-9]|1[0-4])[0-5][0-9]"
    r")\]"
)
_RESPONSE_PATTERN = r'" ([0-9]{3} (?:-|[0-9]{1,12}))(?: |\z)'


def extract_client(line: ColumnOrName) -> Column:
    """Extract the client field before the first space, or null if the line has no space."""
    return when(as_column(line).contains(" "), substring_index(line, " ", 1))


def get_rejection_reason(client: ColumnOrName, is_address: Column) -> Column:
    """Return the rejection reason for an `extract_client` result, or null for a valid request.

    A client shorter than ``1.1.1.1`` or longer than ``255.255.255.255`` is reported as a
    malformed log line rather than an invalid address.
    """
    has_address_length = F.length(client).between(7, 15)
    return when(
        ~is_address, when(has_address_length, "bad address").otherwise("bad log line")
    )


def extract_timestamp(line: ColumnOrName) -> Column:
    """Extract the timestamp, or an empty string if it is missing or malformed."""
    return regexp_extract(line, _TIMESTAMP_PATTERN, 1)


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert an `extract_timestamp` result to epoch seconds; null if empty or an invalid date."""
    # Timestamps are ASCII, so slicing bytes avoids counting characters for every substring.
    ascii_bytes = as_column(timestamp).cast("binary")

    def substring_at(start: int, length: int) -> Column:
        return substring(ascii_bytes, start, length).cast("string")

    def int_at(start: int, length: int = 2) -> Column:
        return substring_at(start, length).try_cast("int")

    month = shiftright(instr(lit(_MONTHS), substring_at(4, 3)), 2) + 1
    first_of_month = make_date(int_at(8, 4), month, lit(1))
    day = int_at(1)
    days = (unix_date(first_of_month) + day - 1).cast("long")
    sign = when(substring_at(22, 1) == "-", -1).otherwise(1)
    minutes = int_at(13) * 60 + int_at(16) - sign * (int_at(23) * 60 + int_at(25))
    is_valid_day = (day <= 28) | (day <= dayofmonth(last_day(first_of_month)))
    seconds = days * SECONDS_PER_DAY + minutes * 60 + int_at(19)
    return when((as_column(timestamp) != "") & is_valid_day, seconds)


def epoch_hour(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to hours since the epoch, rounded down."""
    return floor(as_column(seconds) / SECONDS_PER_HOUR)


def epoch_day(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to UTC days since the epoch, rounded down."""
    return floor(as_column(seconds) / SECONDS_PER_DAY).cast("int")


def hour_of_day(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to the UTC hour of day, from 0 to 23."""
    return pmod(epoch_hour(seconds), lit(24)).cast("int")


def extract_response(line: ColumnOrName) -> Column:
    """Extract the first ``status size`` after a closing quote, or an empty string if absent."""
    return regexp_extract(line, _RESPONSE_PATTERN, 1)


def response_status(response: ColumnOrName) -> Column:
    """Return the HTTP status code from an `extract_response` result, or null if missing."""
    return when(as_column(response) != "", substring(response, 1, 3).try_cast("int"))


def response_size(response: ColumnOrName) -> Column:
    """Return the size in bytes from an `extract_response` result, or 0 if missing."""
    size = substr(response, lit(5))
    return when(size.isin("", "-"), 0).otherwise(size.try_cast("long"))


def extract_user_agent_family(line: ColumnOrName) -> Column:
    """Extract the user agent's product name, without its version, from the last quoted field."""
    user_agent = substring_index(substring_index(line, '"', -2), '"', 1)
    return when(as_column(line).endswith('"'), substring_index(user_agent, "/", 1))
