"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    struct,
    transform,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def total(value: ColumnOrName) -> Column:
    """Sum a group, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def bind_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if an array function reuses it."""
    return transform(array(value), func)[0]


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating them in later filters or joins.

    Predicate pushdown inlines a projected expression into the filter, so an expensive parser
    would run once per reference. Filters are not pushed below a generator, and a single-row
    generator still supports whole-stage code generation.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *other_cols, inline(array(struct(*columns)))
    )
