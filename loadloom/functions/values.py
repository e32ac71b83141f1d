"""Column expressions for numeric parsing and null handling."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A *[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.expr(
        f"if(abs(double({col_name})) < double('inf'), double({col_name}), NULL)"
    )


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return F.expr(" AND ".join(f"{col_name} IS NOT NULL" for col_name in col_names))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip the value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage rounded to two decimals, or null if the denominator is 0."""
    return F.round(F.try_divide(100.0 * numerator, denominator), 2)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if invalid and infinity on overflow.

    A plain cast would also accept ``1d``, ``0x1p3`` and ``NaN``.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer string, returning null on overflow or invalid input such as ``7.0``."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as ``string``, ``double``, ``int`` or ``bigint``, returning null if invalid."""
    if data_type == "string":
        return text
    return (
        parse_number(text) if data_type == "double" else parse_integer(text, data_type)
    )
