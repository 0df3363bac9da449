"""Helpers for model input columns: numeric scalars and numeric arrays with named elements.

Element names are stored in the column metadata, which Parquet preserves. This makes a stored feature table
self-describing, and lets features such as `wind_CALM` and `wind_calm` coexist although column names are
case-insensitive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, FloatType, NumericType

from roadgrade.errors import InputError, require_columns
from roadgrade.functions.values import quoted

FEATURE_NAMES_KEY = "feature_names"


def alias_with_feature_names(
    array: Column, column: str, names: Sequence[str]
) -> Column:
    """Alias `array` as `column` and store its element names in the column metadata."""
    return array.alias(column, metadata={FEATURE_NAMES_KEY: list(names)})


def is_array(df: DataFrame, column: str) -> bool:
    """Return whether `column` has an array type."""
    return isinstance(df.schema[column].dataType, ArrayType)


def get_feature_names(df: DataFrame, column: str) -> list[str]:
    """Return the feature names of a single input column."""
    field = df.schema[column]
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return [column]
    if FEATURE_NAMES_KEY not in field.metadata:
        raise InputError(
            f"{column} ({field.dataType.simpleString()}) is neither a number nor a named array"
        )
    return list(field.metadata[FEATURE_NAMES_KEY])


def feature_names(df: DataFrame, input_columns: Sequence[str]) -> list[str]:
    """Return the feature names of all `input_columns`, in order."""
    require_columns(df, input_columns)
    return [name for column in input_columns for name in get_feature_names(df, column)]


def get_feature_exprs(df: DataFrame, input_columns: Sequence[str]) -> list[str]:
    """Return a SQL expression for each feature, cast to double."""
    exprs = []
    for column in input_columns:
        element_exprs = [
            f"get({quoted(column)}, {index})"
            for index in range(len(get_feature_names(df, column)))
        ]
        exprs += element_exprs if is_array(df, column) else [quoted(column)]
    return [f"double({expr})" for expr in exprs]


def assemble_feature_array(
    df: DataFrame,
    input_columns: Sequence[str],
    inf_replacements: tuple[float, float] | None = None,
) -> Column:
    """Assemble all features into one array. Nulls become NaN, because an MLlib vector would silently turn them into 0.

    `inf_replacements` holds the substitutes for negative and positive infinity, which MLlib rejects.
    """
    exprs = get_feature_exprs(df, input_columns)
    if inf_replacements:
        replace_inf_template = "CASE {0} WHEN double('-inf') THEN {1}D WHEN double('inf') THEN {2}D ELSE {0} END"
        float_exprs = set(get_float_feature_exprs(df, input_columns))
        exprs = [
            (
                replace_inf_template.format(expr, *inf_replacements)
                if expr in float_exprs
                else expr
            )
            for expr in exprs
        ]
    filled_exprs = (f"coalesce({expr}, double('NaN'))" for expr in exprs)
    return F.expr(f"array({', '.join(filled_exprs)})")


def unpack_feature_array(
    array: Column, df: DataFrame, input_columns: Sequence[str]
) -> list[Column]:
    """Split an array built by `assemble_feature_array` back into the input columns of `df`."""
    columns, offset = [], 0
    for column in input_columns:
        names = get_feature_names(df, column)
        if is_array(df, column):
            columns.append(
                alias_with_feature_names(
                    F.slice(array, offset + 1, len(names)), column, names
                )
            )
        else:
            columns.append(F.get(array, offset).alias(column))
        offset += len(names)
    return columns


def get_float_feature_exprs(df: DataFrame, input_columns: Sequence[str]) -> list[str]:
    """Return the SQL expressions of the floating-point features, the only ones that can be infinite."""
    dtypes = {name: df.schema[name].dataType for name in input_columns}
    element_types = {
        name: dtype.elementType if isinstance(dtype, ArrayType) else dtype
        for name, dtype in dtypes.items()
    }
    return get_feature_exprs(
        df,
        [
            name
            for name, dtype in element_types.items()
            if isinstance(dtype, (FloatType, DoubleType))
        ],
    )
