"""Line splitting and integer parsing. Input is never trimmed, case-folded or normalised."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    substr,
    substring_index,
    when,
)

from rangeloom.functions.columns import ColumnOrName, as_column

TAB = "\t"

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Whitespace here means space, tab, vertical tab or form feed.
_TRAILING_NUMBER_PATTERN = r"(?:^|[ \t\x0B\f])(-?[0-9]+)\z"
_NUMBER_AFTER_SPACE_PATTERN = r"[ \t\x0B\f](-?[0-9]+)"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def before(text: ColumnOrName, separator: str = TAB) -> Column:
    """Return the text before the first separator (all of it if absent), treating null as empty."""
    return substring_index(null_to_empty(text), separator, 1)


def after(text: ColumnOrName, separator: str = TAB) -> Column:
    """Return the text after the first separator (empty if absent), treating null as empty."""
    return substr(
        null_to_empty(text), length(before(text, separator)) + (len(separator) + 1)
    )


def join_with_tabs(*fields: ColumnOrName) -> Column:
    """Join fields with tabs, writing nulls as empty strings to preserve field positions."""
    return concat_ws(
        TAB, *[null_to_empty(as_column(field).cast("string")) for field in fields]
    )


def pad_left(value: ColumnOrName, width: int) -> Column:
    """Left-pad a value with spaces to ``width`` without truncating longer values."""
    text = as_column(value).cast("string")
    return lpad(text, greatest(length(text), lit(width)), " ")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign as a long; return null for anything else.

    A plain cast is too lenient because it also accepts surrounding whitespace.
    """
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def extract_trailing_number(text: ColumnOrName) -> Column:
    """Parse the last whitespace-delimited token as a long, or return null if invalid."""
    return parse_integer(regexp_extract(text, _TRAILING_NUMBER_PATTERN, 1))


def extract_item_number_text(text: ColumnOrName) -> Column:
    """Extract the first digit string after whitespace, with any minus sign, or null if absent."""
    return nullif(regexp_extract(text, _NUMBER_AFTER_SPACE_PATTERN, 1), lit(""))


def append_position_label(
    value: ColumnOrName, index: ColumnOrName, size: ColumnOrName
) -> Column:
    """Append a tab and ``[i of n]`` to the value if its group has more than one row."""
    label = concat(lit("["), index, lit(" of "), size, lit("]"))
    return concat_ws(TAB, value, when(as_column(size) > 1, label))
