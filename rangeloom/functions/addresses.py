"""IPv4 addresses as integers from 0 to 2^32 - 1, and equal-width partitioning of that space."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    substring_index,
    when,
)

from rangeloom.functions.columns import ColumnOrName, as_column, integer_divide

ADDRESS_COUNT = 1 << 32
MAX_ADDRESS = ADDRESS_COUNT - 1

_OCTET_PATTERN = "(?:[01][0-9][0-9]|2[0-4][0-9]|25[0-5]|[0-9][0-9]?)"
_IPV4_PATTERN = (
    rf"^{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\z"
)
_DOTTED_QUAD_PATTERN = r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\z"
_HEX_ADDRESS_PATTERN = r"^[0-9a-fA-F]{7,8}\z"


def hex_to_long(digits: ColumnOrName) -> Column:
    """Convert an already validated hex string to a long."""
    return conv(digits, 16, 10).cast("long")


def _dotted_quad_to_long(text: ColumnOrName) -> Column:
    """Convert a dotted quad to a long, or return null if any octet exceeds 255."""
    octets = (
        substring_index(text, ".", 1),
        substring_index(substring_index(text, ".", 2), ".", -1),
        substring_index(substring_index(text, ".", -2), ".", 1),
        substring_index(text, ".", -1),
    )
    # octet - 128 fits in a signed byte if and only if octet <= 255. This range check is much
    # cheaper than a regex. The initial value adds the four 128 offsets back.
    address = lit(0x80808080)
    for octet, bits in zip(octets, (24, 16, 8, 0)):
        address += shiftleft(
            (octet.try_cast("int") - 128).try_cast("byte").cast("long"), bits
        )
    return address


def detect_address_notation(text: ColumnOrName) -> Column:
    """Return ``dotted`` for a valid dotted quad, ``hex`` for 7 or 8 hex digits, otherwise null."""
    text = as_column(text)
    return when(text.rlike(_IPV4_PATTERN), "dotted").when(
        text.rlike(_HEX_ADDRESS_PATTERN), "hex"
    )


def parse_dotted(text: ColumnOrName) -> Column:
    """Parse a dotted quad to a long, or null if invalid. Zero-padded octets are read as decimal."""
    return when(as_column(text).rlike(_DOTTED_QUAD_PATTERN), _dotted_quad_to_long(text))


def parse_address(text: ColumnOrName) -> Column:
    """Parse a dotted or hex address to a long, or null if invalid. Hostnames are never resolved."""
    return parse_dotted(text).when(
        as_column(text).rlike(_HEX_ADDRESS_PATTERN), hex_to_long(text)
    )


def dotted(address: ColumnOrName) -> Column:
    """Format an address as a dotted quad without leading zeros. Nulls are preserved."""
    first, second, third, fourth = (
        shiftright(address, bits).bitwiseAND(255) for bits in (24, 16, 8, 0)
    )
    dot = lit(".")
    return concat(first, dot, second, dot, third, dot, fourth)


def hex_digits(address: ColumnOrName) -> Column:
    """Format an address as 8 lowercase hex digits, so lexicographic order matches numeric order."""
    return lpad(lower(F.hex(address)), 8, "0")


@dataclass(frozen=True)
class AddressPartitioner:
    """Range partitioner that splits the address space into ``count`` partitions of width ``w``.

    Upper bounds are inclusive: ``[0, w]``, ``[w + 1, 2w]`` and so on. The last partition also
    covers the remainder when the space does not divide evenly.
    """

    count: int

    def __post_init__(self) -> None:
        if not 1 <= self.count <= ADDRESS_COUNT // 2:
            raise ValueError(f"cannot cut the address space into {self.count} slices")

    @property
    def width(self) -> int:
        """The distance between the upper bounds of adjacent partitions."""
        return ADDRESS_COUNT // self.count

    def of(self, address: ColumnOrName) -> Column:
        """Return the id of the partition that contains the address."""
        offset = greatest(as_column(address) - 1, lit(0))
        return least(integer_divide(offset, self.width), lit(self.count - 1)).cast(
            "int"
        )

    def touched(self, begin: ColumnOrName, end: ColumnOrName) -> Column:
        """Return an array of the ids of all partitions that overlap the range."""
        return sequence(self.of(begin), self.of(end))

    def first_address(self, partition_id: ColumnOrName) -> Column:
        """Return the inclusive lower bound of a partition."""
        index = as_column(partition_id).cast("long")
        return when(index == 0, 0).otherwise(index * self.width + 1)

    def last_address(self, partition_id: ColumnOrName) -> Column:
        """Return the inclusive upper bound of a partition."""
        index = as_column(partition_id).cast("long")
        return when(index == self.count - 1, MAX_ADDRESS).otherwise(
            (index + 1) * self.width
        )
