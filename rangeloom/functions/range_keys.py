"""Parse and format the text-file keys for addresses, ranges and range fragments."""

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, concat_ws, lit, substring, when

from rangeloom.functions.addresses import hex_digits, hex_to_long, parse_address
from rangeloom.functions.columns import ColumnOrName, as_column
from rangeloom.functions.text import after, before

MAX_PAIR_KEY_LENGTH = len("255.255.255.255:255.255.255.255")

_HEX_GROUP_PATTERN = "[0-9a-fA-F]{8}"


@dataclass(frozen=True)
class KeyFormat:
    """Delimiters used to parse and format keys.

    ========  ======================================  ======================================
    point     ``c0a80001;``                           one address to look up
    pair      ``c0a80000:c0a800ff``, also dotted      begin and end, both inclusive
    fragment  four hex groups joined by ``:``         clipped bounds, then original bounds
    ========  ======================================  ======================================

    The separator must sort before the suffix, so that in a sorted file a range precedes a point
    lookup of its start address.
    """

    separator: str = ":"
    suffix: str = ";"

    def __post_init__(self) -> None:
        for char in (self.separator, self.suffix):
            if len(char) != 1 or char in string.hexdigits or char in "\t\r\n":
                raise ValueError(
                    f"{char!r} must be one character other than a hex digit, tab or line break"
                )
        if self.separator >= self.suffix:
            raise ValueError(
                f"separator {self.separator!r} must sort below {self.suffix!r}"
            )

    def point(self, key: ColumnOrName) -> Column:
        """Parse the address from a point key, or return null if invalid."""
        is_point = as_column(key).rlike(
            rf"^{_HEX_GROUP_PATTERN}{re.escape(self.suffix)}\z"
        )
        return when(is_point, hex_to_long(substring(key, 1, 8)))

    def begin(self, key: ColumnOrName) -> Column:
        """Parse the address before the first separator, or null. A pair key needs both bounds."""
        return parse_address(before(key, self.separator))

    def end(self, key: ColumnOrName) -> Column:
        """Parse everything after the first separator as an address, or return null if invalid."""
        return parse_address(after(key, self.separator))

    def fragment(self, key: ColumnOrName) -> Column:
        """Parse a fragment key into an array of four addresses, or return null if invalid."""
        pattern = re.escape(self.separator).join([_HEX_GROUP_PATTERN] * 4)
        bounds = [hex_to_long(substring(key, start, 8)) for start in (1, 10, 19, 28)]
        return when(as_column(key).rlike(rf"^{pattern}\z"), array(*bounds))

    def point_key(self, address: ColumnOrName) -> Column:
        """Format an address as a point key."""
        return concat(hex_digits(address), lit(self.suffix))

    def bounds_key(self, *bounds: ColumnOrName) -> Column:
        """Format two bounds as a pair key, or four as a fragment key."""
        return concat_ws(self.separator, *map(hex_digits, bounds))


DEFAULT_KEY_FORMAT = KeyFormat()
