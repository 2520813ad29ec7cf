"""Safe casts for raw string values. Values that cannot be cast become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, explode, when

from gridlake.functions.numbers import finite
from gridlake.functions.times import instant

_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?\s*\z"


def try_cast_string(text: Column, data_type: str) -> Column:
    """Cast a string column to the SQL type `data_type`, returning null for invalid values."""
    match data_type:
        case "string":
            return text
        case "int" | "bigint":
            return _parse_integer(text, data_type)
        case "double":
            return _parse_number(text)
        case "boolean":
            return when(text.isin("true", "false"), text == "true")
        case "timestamp":
            return instant(text)
    raise ValueError(f"no conversion from text to {data_type}")


def _parse_number(text: Column) -> Column:
    """Parse a finite double, rejecting bad values like '12d' and '0x1p3' that Spark would cast."""
    return finite(when(text.rlike(_NUMBER_PATTERN), text).try_cast("double"))


def _parse_integer(text: Column, data_type: str) -> Column:
    """Parse '2' and '2.0' but not '2.5'. Uses decimal, as double loses precision on 64-bit IDs."""
    decimal_value = text.try_cast("decimal(38, 18)")
    return coalesce(
        when(~text.contains("."), text.try_cast(data_type)),
        when(
            text.rlike(_NUMBER_PATTERN) & (decimal_value % 1 == 0),
            decimal_value.try_cast(data_type),
        ),
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expression to block predicate pushdown. Use it in its own `select`.

    Spark pushes a filter down by copying the expressions it refers to, which doubles the cost of
    parsing. It does not copy the output of a generator.
    """
    return explode(array(value))
