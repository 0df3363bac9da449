"""Approximate statistics from fixed-size mergeable sketches, using one pass and a shuffle independent of row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrade.operators.statistics import unpivot_finite_values

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the exact non-null count `n_present` and the estimated `approx_distinct` per group and `column_name`."""

    def build_count_struct(name: str) -> Column:
        # Hash first so that the sketch accepts any type and counts empty strings, which it would otherwise skip.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), REGISTER_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_present"),
            F.least(F.hll_sketch_estimate(sketch), F.count(name)).alias(
                "approx_distinct"
            ),
        )

    return (
        df.groupBy(*by)
        .agg(F.array(*map(build_count_struct, columns)).alias("_columns"))
        .select(*by, F.inline("_columns"))
    )


def estimate_quantiles(
    column: Column | str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Aggregate approximate quantiles. Each is an observed value with a relative rank error of at most `rank_error`."""
    # Merging sketches from many tasks loosens the error bound, so use a higher accuracy than requested.
    return F.percentile_approx(column, list(probabilities), round(4 / rank_error))


def build_percentile_table(
    df: DataFrame, features: Sequence[str], rank_error: float
) -> DataFrame:
    """Return the `quantile_value` of each `feature`'s finite values for `percentile_no` 0 to 100. Min and max are exact."""
    inner_percentiles = estimate_quantiles(
        "value", [percent / 100 for percent in range(1, 100)], rank_error
    )
    percentiles = F.concat(
        F.array(F.min("value")), inner_percentiles, F.array(F.max("value"))
    ).alias("percentiles")
    summary_df = (
        unpivot_finite_values(df, features)
        .groupBy("feature")
        .agg(F.count("*").alias("n_values"), percentiles)
    )
    exploded_df = summary_df.select(
        "*", F.posexplode("percentiles").alias("percentile_no", "quantile_value")
    )
    return exploded_df.select("feature", "percentile_no", "n_values", "quantile_value")
