"""Imputation of missing values with the group mean or mode."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrade.errors import require_columns
from roadgrade.operators.cleaning import is_complete, nans_to_nulls, existing_columns
from roadgrade.operators.joins import lookup_join


@dataclass(frozen=True)
class GroupImputer:
    """Imputes `means` columns with the group mean and `modes` columns with the group mode (smallest value on ties).

    Null and NaN count as missing. A missing value stays null if its group has no values or the row has a null in `by`.
    All statistics come from one aggregation that is joined back, so the rows are never shuffled by group.
    """

    by: Sequence[str]
    means: Sequence[str] = ()
    modes: Sequence[str] = ()
    size_column: str = "n_rows"

    @property
    def columns(self) -> list[str]:
        """The columns to impute."""
        return [*self.means, *self.modes]

    def restricted_to(self, df: DataFrame) -> GroupImputer:
        """Return a copy that imputes only the columns present in `df`."""
        return replace(
            self,
            means=existing_columns(df, self.means),
            modes=existing_columns(df, self.modes),
        )

    def tally(self, df: DataFrame) -> DataFrame:
        """Compute sums and counts per group and category value. This is a single aggregation, so `df` may be a stream."""
        require_columns(df, [*self.by, *self.columns])
        # Explode each row once per mode column, indexed by `_slot`. Slot 0 also holds the sums for the means.
        slots = F.lit(list(range(max(len(self.modes), 1))))
        exploded = nans_to_nulls(df.select(*self.by, *self.columns)).withColumn(
            "_slot", F.explode(slots)
        )
        mode_inputs = [
            F.when(F.col("_slot") == slot, F.col(name)).alias(name)
            for slot, name in enumerate(self.modes)
        ]
        mean_inputs = {
            name: F.when(F.col("_slot") == 0, F.col(name).cast("double"))
            for name in self.means
        }
        return exploded.groupBy(*self.by, "_slot", *mode_inputs).agg(
            F.count("*").alias("_rows"),
            *(
                F.sum(value).alias(f"_sum_{name}")
                for name, value in mean_inputs.items()
            ),
            *(
                F.count(value).alias(f"_count_{name}")
                for name, value in mean_inputs.items()
            ),
        )

    def summarize(self, partial_aggregates: DataFrame) -> DataFrame:
        """Reduce the output of `tally` to one row per group, with the group size and a fill value per imputed column."""

        def total(name: str):
            return F.sum(F.when(F.col("_slot") == 0, F.col(name)))

        def mode(name: str):
            return F.min(F.when(F.isnotnull(name), F.struct(-F.col("_rows"), name)))[
                name
            ]

        # Check for null keys inside the aggregate so the filter is not pushed down to the scan and derived keys parsed twice.
        statistics = partial_aggregates.groupBy(*self.by).agg(
            total("_rows").alias(self.size_column),
            *(
                F.try_divide(total(f"_sum_{name}"), total(f"_count_{name}")).alias(name)
                for name in self.means
            ),
            *(mode(name).alias(name) for name in self.modes),
            F.bool_and(is_complete(self.by)).alias("_is_group"),
        )
        return statistics.where("_is_group").drop("_is_group")

    def fit(self, df: DataFrame) -> DataFrame:
        """Compute the fill values for every group in `df`."""
        return self.summarize(self.tally(df))

    def fill(
        self,
        df: DataFrame,
        fill_values: DataFrame | None = None,
        count_as: str | None = None,
    ) -> DataFrame:
        """Impute from `fill_values`, fitted on `df` by default. The `count_as` column counts imputed values per row."""
        if fill_values is None:
            fill_values = self.fit(df)
        fill_cols = {name: f"_fill_{name}" for name in self.columns}
        lookup_table = fill_values.select(*self.by, *self.columns).withColumnsRenamed(
            fill_cols
        )
        imputed = {
            name: F.coalesce(name, fill_col) for name, fill_col in fill_cols.items()
        }
        if count_as:
            imputed_flags = (
                (F.isnull(name) & F.isnotnull(fill_col)).cast("int")
                for name, fill_col in fill_cols.items()
            )
            imputed[count_as] = sum(imputed_flags, F.lit(0))
        joined = lookup_join(nans_to_nulls(df, self.columns), lookup_table, self.by)
        return joined.withColumns(imputed).drop(*fill_cols.values())
