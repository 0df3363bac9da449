"""Column helpers for missing values, ratios, lookups and hashing."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL_TYPE = "decimal(38, 18)"

# The default JSON formats truncate to milliseconds, which would make distinct timestamps compare equal.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def quoted(column: str) -> str:
    """Quote a column name for SQL. For wide tables, SQL strings are much faster to build than many `Column`s."""
    return "`" + column.replace("`", "``") + "`"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def exact_sum(value: Column) -> Column:
    """Sum values to 18 decimal places. Unlike a sum of doubles, the result does not depend on row order."""
    return F.sum(value.cast(EXACT_DECIMAL_TYPE)).cast("double")


def index_in(values: Sequence, value: Column) -> Column:
    """Return the zero-based index of `value` in `values`, or null if it is not found."""
    return (F.nullif(F.array_position(F.lit(list(values)), value), F.lit(0)) - 1).cast(
        "int"
    )


def recode_values(value: Column, replacements: Mapping) -> Column:
    """Replace exact matches in a single pass. Unmapped values and nulls pass through unchanged."""
    if not replacements:
        return value
    lookup_map = F.map_from_arrays(
        F.lit(list(replacements)), F.lit(list(replacements.values()))
    )
    return F.coalesce(F.try_element_at(lookup_map, value), value)


def digest(*columns: Column | str) -> Column:
    """Return a SHA-256 hash of `columns`, for use in place of a wide row in equality comparisons."""
    row_json = F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS)
    return F.unhex(F.sha2(row_json, 256))
