"""Numeric encoding of boolean and categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrade.errors import require_columns
from roadgrade.functions.vectors import alias_with_feature_names
from roadgrade.operators.cleaning import columns_except, existing_columns
from roadgrade.operators.joins import lookup_join_bounded
from roadgrade.operators.ranking import with_row_number
from roadgrade.operators.stage import Stage
from roadgrade.settings import MAX_LEVELS
from roadgrade.sources.scratch import checkpoint

INDICATORS_COLUMN = "indicators"


def flags_to_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast boolean columns to 0 and 1, skipping columns that are not in `df`."""
    return df.withColumns(
        {name: F.col(name).cast("int") for name in existing_columns(df, columns)}
    )


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_rows` for each `column_name` and non-null `level_value` in a single pass."""
    as_strings = df.select(*(F.col(name).cast("string") for name in columns))
    values = as_strings.unpivot(
        [], list(columns), "column_name", "level_value"
    ).dropna()
    return values.groupBy("column_name", "level_value").agg(
        F.count("*").alias("n_rows")
    )


def build_level_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extend `count_levels` with each level's sorted `level_index` and its `indicator_name` (null for the first)."""
    numbered = with_row_number(
        count_levels(df, columns), ["level_value"], "_position", by=["column_name"]
    )
    return numbered.select(
        "column_name",
        "level_value",
        (F.col("_position") - 1).cast("int").alias("level_index"),
        F.when(
            F.col("_position") > 1, F.concat_ws("_", "column_name", "level_value")
        ).alias("indicator_name"),
        "n_rows",
    )


def compute_level_drift(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute `n_old`, `n_new` and their shares of the non-null values for each `column_name` and `level_value`."""
    old_counts = count_levels(old, columns).withColumnRenamed("n_rows", "n_old")
    new_counts = count_levels(new, columns).withColumnRenamed("n_rows", "n_new")
    counts = checkpoint(
        old_counts.join(new_counts, ["column_name", "level_value"], "full").fillna(0)
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("n_old").alias("all_old"), F.sum("n_new").alias("all_new")
    )
    shares = (
        F.try_divide(f"n_{side}", f"all_{side}").alias(f"{side}_share")
        for side in ("old", "new")
    )
    return lookup_join_bounded(counts, totals, ["column_name"]).select(
        *counts.columns, *shares
    )


@dataclass(eq=False)
class OneHotModel(Stage):
    """Replaces categorical columns with one named one-hot array, `indicators`, dropping each column's first level.

    The first level, unseen values and nulls all encode as zeros, so new data always gets the training feature layout.
    """

    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> OneHotModel:
        """Learn the sorted levels of `columns`."""
        return (
            cls.from_dictionary(count_levels(df, columns), columns)
            if columns
            else cls({})
        )

    @classmethod
    def from_dictionary(
        cls, dictionary: DataFrame, columns: Sequence[str]
    ) -> OneHotModel:
        """Load the levels of `columns` from a stored `build_level_dictionary` result."""
        selected = dictionary.where(F.col("column_name").isin(list(columns)))
        level_rows = MAX_LEVELS.collect(
            selected.select("column_name", "level_value"),
            f"values of {', '.join(columns)}",
        )
        return cls(
            {
                column: sorted(value for name, value in level_rows if name == column)
                for column in columns
            }
        )

    def indicator_names(self, *columns: str) -> list[str]:
        """Return the indicator names for `columns`, formatted as `<column>_<value>`."""
        return [
            f"{column}_{value}"
            for column in columns
            for value in self.levels[column][1:]
        ]

    def indicators(self, *columns: str) -> Column:
        """Return the indicators for `columns` as a single array."""
        matches = (
            F.col(name).cast("string").eqNullSafe(value)
            for name in columns
            for value in self.levels[name][1:]
        )
        return F.array(*(match.cast("int") for match in matches)).cast("array<int>")

    def count_unseen(self) -> Column:
        """Count each row's non-null categorical values that were not seen during fitting."""
        unseen = (
            F.isnotnull(name) & ~F.col(name).cast("string").isin(known)
            for name, known in self.levels.items()
        )
        return sum((flag.cast("int") for flag in unseen), F.lit(0))

    def as_columns(self, df: DataFrame) -> DataFrame:
        """Like `transform`, but with one column per indicator, for tools that cannot read arrays."""
        names = self.indicator_names(*self.levels)
        indicators = (
            F.col(INDICATORS_COLUMN)[index].alias(name)
            for index, name in enumerate(names)
        )
        return self.transform(df).select(*columns_except(df, *self.levels), *indicators)

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.levels)
        indicators = alias_with_feature_names(
            self.indicators(*self.levels),
            INDICATORS_COLUMN,
            self.indicator_names(*self.levels),
        )
        return df.select(*columns_except(df, *self.levels), indicators)
