"""Min-max scaling implemented with column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade.functions.values import is_finite, quoted
from roadgrade.functions.vectors import (
    FEATURE_NAMES_KEY,
    assemble_feature_array,
    feature_names,
    get_feature_exprs,
    alias_with_feature_names,
    get_feature_names,
)
from roadgrade.operators.stage import Stage
from roadgrade.sources.tables import create_small_df

RANGES_SCHEMA = "feature string, data_min double, data_max double"


@dataclass(eq=False)
class RangeScaler(Stage):
    """Rescales each feature in `ranges` to `(x - min) / (max - min)`, without clipping.

    A zero-width range uses a divisor of 1, so a flag that was constant in training remains distinguishable when set;
    MLlib's scaler would map it to 0.5. Features are columns or elements of named arrays. NaN is converted to null.
    """

    ranges: dict[str, Sequence[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, input_cols: Sequence[str], finite_only: bool = False
    ) -> RangeScaler:
        """Compute the ranges in one pass, ignoring null and NaN. A feature with no values scales to null.

        With `finite_only`, infinities are also ignored, and a feature with no finite values is left unscaled.
        """
        exploded_df = df.select(
            F.posexplode(assemble_feature_array(df, input_cols)).alias(
                "position", "value"
            )
        )
        valid_df = exploded_df.where(
            is_finite("value") if finite_only else ~F.isnan("value")
        )
        ranges_by_position = dict(
            valid_df.groupBy("position")
            .agg(F.array(F.min("value"), F.max("value")))
            .collect()
        )
        default_range = [0, 1] if finite_only else [None, None]
        return cls(
            {
                name: ranges_by_position.get(position, default_range)
                for position, name in enumerate(feature_names(df, input_cols))
            }
        )

    @classmethod
    def from_table(cls, ranges_df: DataFrame, features: Sequence[str]) -> RangeScaler:
        """Build a scaler for `features` from a table in `to_table` format, skipping ranges with a null or NaN bound."""
        valid_df = (
            ranges_df.select("feature", "data_min", "data_max")
            .where(F.col("feature").isin(list(features)))
            .dropna()
        )
        return cls({feature: (low, high) for feature, low, high in valid_df.collect()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the ranges as a DataFrame with columns `feature`, `data_min` and `data_max`."""
        return create_small_df(
            spark,
            ((name, *bounds) for name, bounds in self.ranges.items()),
            RANGES_SCHEMA,
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.select(*(self._scaled_column(df, name) for name in df.columns))

    def _scaled_column(self, df: DataFrame, column: str) -> Column | str:
        is_named_array = FEATURE_NAMES_KEY in df.schema[column].metadata
        if not is_named_array and column not in self.ranges:
            return quoted(column)
        names = get_feature_names(df, column)
        if df.schema[column].dataType.simpleString() == "array<int>" and all(
            map(self._is_unit, names)
        ):
            return quoted(column)
        scaled_sql = ", ".join(
            map(self._scaled, get_feature_exprs(df, [column]), names)
        )
        if is_named_array:
            return alias_with_feature_names(
                F.expr(f"array({scaled_sql})"), column, names
            )
        return F.expr(scaled_sql).alias(column)

    def _is_unit(self, feature: str) -> bool:
        """Return whether scaling is a no-op for `feature`, as it is for most flags and indicators."""
        return tuple(self.ranges.get(feature, (0, 1))) == (0, 1)

    def _scaled(self, value_sql: str, feature: str) -> str:
        if self._is_unit(feature):
            return f"nanvl({value_sql}, NULL)"
        low, high = self.ranges[feature]
        if low is None:
            return "double(NULL)"
        return f"nanvl(({value_sql} - double('{low}')) / double('{1 if high == low else high - low}'), NULL)"
