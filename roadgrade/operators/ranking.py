"""Ranking and running totals that distribute each group across multiple tasks.

A window function sorts each group in a single task. These operators instead range-partition the rows, compute
within each partition, and add an offset for the preceding partitions. Groups of any size are distributed as evenly
as in a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrade.operators.joins import lookup_join
from roadgrade.sources.scratch import checkpoint


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each `by` group, sorted by `order_by`."""
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    indexed_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    )
    # Range boundaries are sampled, so checkpoint to freeze the partitioning before anything depends on it.
    partitioned_df = checkpoint(indexed_df)
    partition_stats = partitioned_df.groupBy(*by, "_range").agg(
        F.count("*").alias("size"), F.max("_id").alias("last_id")
    )
    last_row_number = F.sum("size").over(Window.partitionBy(*by).orderBy("_range"))
    offsets = partition_stats.select(
        *by, "_range", (last_row_number - F.col("last_id")).alias("_offset")
    )
    numbered_df = lookup_join(partitioned_df, offsets, [*by, "_range"]).withColumn(
        output_col, F.col("_id") + F.col("_offset")
    )
    return numbered_df.drop("_range", "_id", "_offset")


def with_running_totals(
    df: DataFrame, value_cols: Sequence[str], order_by: str, by: Sequence[str]
) -> DataFrame:
    """Add the running total `<col>_so_far` and group total `<col>_total` of each value column, per `by` group.

    Pre-aggregate the input to one row per group and `order_by` value, so that no value can cause skew.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_sums = partitioned_df.groupBy(*by, "_range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy(*by)
    offsets = partition_sums.select(
        *by,
        "_range",
        *(
            (F.sum(name).over(group_window.orderBy("_range")) - F.col(name)).alias(
                f"{name}_so_far"
            )
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
    )
    partition_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(partition_window)
        for name in value_cols
    }
    return (
        lookup_join(partitioned_df, offsets, [*by, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest `order_by` for each key. Partial aggregation keeps hot keys cheap."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*key_cols, "_latest.*").select(*df.columns)


def with_row_key(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique surrogate key that depends on the row values, not on their partitioning or storage order."""
    return with_row_number(df, df.columns, output_col)
