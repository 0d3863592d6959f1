"""Expressions for slicing composite keys and building sort keys from the slices."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    split,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from rangeloom.functions.columns import ColumnOrName, as_column

# Capture the significant digits before and after the decimal point of a leading number.
_INTEGER_DIGITS_PATTERN = r"^-?0*([0-9]*)"
_FRACTION_DIGITS_PATTERN = r"^-?[0-9]*\.([0-9]*[1-9])"


@dataclass(frozen=True)
class KeySlice:
    """A substring of a key, defined by inclusive start and end field and character positions.

    Positions are 1-based. A character position is relative to the start of its field and may
    extend into later fields; separators within the slice are preserved. Without ``end_field`` the
    slice extends to the end of the key, and without ``end_char`` to the end of ``end_field``.
    ``numeric`` and ``reverse`` only affect sorting.
    """

    field: int
    end_field: int | None = None
    char: int = 1
    end_char: int | None = None
    numeric: bool = False
    reverse: bool = False

    def __post_init__(self) -> None:
        if self.field < 1 or (self.end_field is not None and self.end_field < 1):
            raise ValueError("fields count from 1")
        if self.char < 0 or (self.end_char or 0) < 0:
            raise ValueError("character positions cannot be negative")
        if self.end_char and self.end_field is None:
            raise ValueError("an end character needs an end field")

    def with_default_flags(self, *, numeric: bool, reverse: bool) -> "KeySlice":
        """Return this slice with the global sort flags applied, unless it sets a flag itself."""
        has_flags = self.numeric or self.reverse
        return self if has_flags else replace(self, numeric=numeric, reverse=reverse)

    def cut(self, key: ColumnOrName, separator: str) -> Column:
        """Extract this slice from a key.

        Return null if the slice starts past the end of the key, and an empty string if it ends
        before it starts. A slice that extends past the end of the key is truncated.
        """
        offset = _field_offset(key, self.field, separator)
        start = greatest(offset + self.char, lit(1))
        if self.end_field is None:
            end = length(key)
        elif self.end_char:
            end = _field_offset(key, self.end_field, separator) + self.end_char
        else:
            end = _field_end(key, self.end_field, separator)
        is_present = greatest(offset, start) <= length(key)
        return when(is_present, substr(key, start, end - start + 1))


def _field_end(key: ColumnOrName, field: int, separator: str) -> Column:
    """Return a field's end offset in characters, or the key length if the field is missing."""
    if not separator:
        raise ValueError("the field separator cannot be empty")
    if len(separator) == 1:
        return length(substring_index(key, separator, field))
    # Multi-character separators can overlap, as in ":::", which substring_index would count twice.
    fields = split(key, "".join(f"\\x{{{ord(char):x}}}" for char in separator))
    return length(array_join(F.slice(fields, 1, field), separator))


def _field_offset(key: ColumnOrName, field: int, separator: str) -> Column:
    """Return a field's 0-based offset, which exceeds the key length if the field is missing."""
    if field == 1:
        return lit(0)
    return _field_end(key, field - 1, separator) + len(separator)


def parse_leading_decimal(text: ColumnOrName) -> Column:
    """Parse a leading decimal number into a struct of its sign and significant digits.

    ``12kg`` parses as 12, ``.5`` as 0.5, and text without a leading number as 0.
    """
    return struct(
        as_column(text).startswith("-").alias("is_negative"),
        regexp_extract(text, _INTEGER_DIGITS_PATTERN, 1).alias("whole"),
        regexp_extract(text, _FRACTION_DIGITS_PATTERN, 1).alias("fraction"),
    )


def decimal_sort_key(decimal: ColumnOrName) -> Column:
    """Encode a `parse_leading_decimal` result of any precision as an order-preserving string.

    The key consists of a sign prefix, the integer digit count and the digits. Negative numbers use
    the nines' complement and a terminator that sorts after any digit, which reverses their order.
    """
    number = as_column(decimal)
    whole = number["whole"]
    fraction = number["fraction"]
    magnitude = concat(lpad(length(whole).cast("string"), 10, "0"), whole, fraction)
    complement = translate(magnitude, "0123456789", "9876543210")
    return (
        when(concat(whole, fraction) == "", "1")
        .when(number["is_negative"], concat(lit("0"), complement, lit("~")))
        .otherwise(concat(lit("2"), magnitude))
    )
