"""Reproducible shuffles, samples, splits and folds of exact size.

Rows are ordered by a hash of the seed and their unique, non-null `key`. Results are therefore independent of
partitioning and deterministic across task retries. Each step salts the hash with its own name, so that sampling,
splitting and capping are statistically independent.

These operators scan the key and label columns more than once, so materialize expensive inputs first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrade.errors import require_columns
from roadgrade.operators.joins import lookup_join_small
from roadgrade.operators.ranking import with_row_number

SPLIT_COLUMN = "split"
TRAIN, TEST, UNUSED = "train", "test", "unused"

# The hash range is divided into equal-width buckets, and only one bucket per stratum is ever sorted.
MIN_BUCKET_BITS = 8
MAX_BUCKET_ROWS = 4_000_000


def random_sort_key(key: str, seed: int, step: str) -> Column:
    """Return a pseudorandom sort key, using `key` to break ties."""
    key_hash = F.xxhash64(F.lit(f"{step}:{seed}"), key)
    return F.struct(key_hash.alias("draw"), F.col(key).alias("key"))


def shuffle(
    df: DataFrame, key: str, seed: int, output_col: str = "position"
) -> DataFrame:
    """Add `output_col`, the 1-based position in a random order. `mark_sample` selects the first rows of this order."""
    sort_key = random_sort_key(key, seed, "sample")
    return with_row_number(df, [sort_key["draw"], key], output_col)


def mark_sample(
    df: DataFrame,
    key: str,
    size: int | None,
    seed: int,
    output_col: str,
    step: str = "sample",
) -> DataFrame:
    """Flag exactly `size` uniformly sampled rows in `output_col`, or all rows if there are fewer or `size` is None."""
    if size is None:
        return df.withColumn(output_col, F.lit(True))
    return _flag_first_n_per_stratum(
        df, random_sort_key(key, seed, step), [], _fixed_quota(size), output_col
    )


def sample(
    df: DataFrame, key: str, size: int | None, seed: int, step: str = "sample"
) -> DataFrame:
    """Return the rows selected by `mark_sample`."""
    return (
        mark_sample(df, key, size, seed, "_drawn", step).where("_drawn").drop("_drawn")
    )


def mark_training_sample(
    df: DataFrame, key: str, max_rows: int, seed: int, output_col: str
) -> DataFrame:
    """Flag `max_rows` uniformly sampled training rows of a split DataFrame, or all of them if there are fewer."""
    flagged_df = _flag_first_n_per_stratum(
        df,
        random_sort_key(key, seed, "cap"),
        [SPLIT_COLUMN],
        _fixed_quota(max_rows),
        output_col,
    )
    return flagged_df.withColumn(
        output_col, F.col(output_col) & (F.col(SPLIT_COLUMN) == TRAIN)
    )


def split(
    df: DataFrame,
    key: str,
    seed: int,
    test_size: float | int = 0.2,
    stratify_by: str | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a `split` column with the value `train` or `test`. Each `within` group is split independently.

    `test_size` is a fraction of the rows, rounded up, or a row count. With `stratify_by`, training rows are allocated
    to classes proportionally by the largest remainder method, with ties going to the lowest class label.
    """
    class_cols = [stratify_by] if stratify_by else []
    require_columns(df, [key, *class_cols, *within])
    if test_size <= 0 or (isinstance(test_size, float) and test_size >= 1):
        raise ValueError(
            f"test_size must be a share between 0 and 1 or a number of rows, not {test_size}"
        )

    def compute_train_quotas(stratum_sizes: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*within)
        total = F.sum("_size").over(group_window)
        n_test = (
            ceil_fraction(total, test_size)
            if isinstance(test_size, float)
            else F.least(total, F.lit(test_size))
        )
        # Use decimals because the product of two row counts can overflow 64 bits.
        allocations = stratum_sizes.withColumns(
            {"_total": total, "_train": total - n_test}
        ).selectExpr(
            "*",
            "cast(_size AS decimal(19)) * _train div _total AS _share",
            "cast(_size AS decimal(19)) * _train % _total AS _remainder",
        )
        remainder_rank = F.row_number().over(
            group_window.orderBy(F.desc("_remainder"), *class_cols)
        )
        n_unallocated = F.col("_train") - F.sum("_share").over(group_window)
        return allocations.withColumn(
            "_quota", F.col("_share") + (remainder_rank <= n_unallocated).cast("long")
        )

    flagged_df = _flag_first_n_per_stratum(
        df,
        random_sort_key(key, seed, "split"),
        [*within, *class_cols],
        compute_train_quotas,
        SPLIT_COLUMN,
    )
    return flagged_df.withColumn(
        SPLIT_COLUMN, F.when(F.col(SPLIT_COLUMN), TRAIN).otherwise(TEST)
    )


def sample_then_split(
    df: DataFrame,
    key: str,
    seed: int,
    sample_size: int | None,
    test_size: float | int = 0.2,
    stratify_by: str | None = None,
) -> DataFrame:
    """Sample `sample_size` rows without stratification and `split` them. The remaining rows are marked `unused`."""
    if sample_size is None or df.count() <= sample_size:
        return split(df, key, seed, test_size, stratify_by)
    flagged_df = mark_sample(df, key, sample_size, seed, "_drawn")
    split_df = split(flagged_df, key, seed, test_size, stratify_by, within=["_drawn"])
    return split_df.withColumn(
        SPLIT_COLUMN, F.when(F.col("_drawn"), F.col(SPLIT_COLUMN)).otherwise(UNUSED)
    ).drop("_drawn")


def get_train_and_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a split DataFrame."""
    train_df, test_df = (
        df.where(F.col(SPLIT_COLUMN) == split_name).drop(SPLIT_COLUMN)
        for split_name in (TRAIN, TEST)
    )
    return train_df, test_df


def find_singleton_classes(df: DataFrame, label: str) -> DataFrame:
    """Return the classes with only one row, which cannot appear in both the training and test sets."""
    return df.groupBy(label).count().where("count = 1").select(label)


def ceil_fraction(n_rows: Column, fraction: float) -> Column:
    """Compute `ceil(fraction * n_rows)` with integer arithmetic. With doubles, 0.07 * 100 would round up to 8."""
    ratio = Fraction(fraction).limit_denominator(10**6)
    dividend = n_rows.cast("long") * ratio.numerator + (ratio.denominator - 1)
    return F.call_function("div", dividend, F.lit(ratio.denominator))


def with_folds(
    df: DataFrame,
    key: str,
    label: str,
    n_folds: int,
    seed: int | None = None,
    output_col: str = "fold",
) -> DataFrame:
    """Add `output_col`, a 0-based stratified fold index. Fold sizes differ by at most 1, overall and per class.

    Classes are concatenated in order of first appearance and their positions are assigned to folds round-robin, which
    determines each class's row count per fold. The rows themselves are assigned in contiguous blocks, in `key` order
    or, given a `seed`, in random order. Only keys and labels are sorted, to find the first row of each block.
    """
    require_columns(df, [key, label])
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    sort_key = F.col(key) if seed is None else random_sort_key(key, seed, "fold")
    ranked_df = with_row_number(
        df.select(key, label),
        [key] if seed is None else [sort_key["draw"], key],
        "_rank",
        by=[label],
    )

    class_stats = ranked_df.groupBy(label).agg(
        F.count("*").alias("_size"), F.min(sort_key).alias("_first")
    )
    class_offset = F.sum("_size").over(Window.orderBy("_first")) - F.col("_size")
    class_stats = class_stats.withColumn("_start", class_offset)

    base_size = F.expr(f"_size div {n_folds}")
    remainder = F.col("_size") % n_folds
    block_end, fold = F.lit(0), F.lit(0)
    for fold_index in range(n_folds - 1):
        block_end = (
            block_end
            + base_size
            + (F.pmod(fold_index - F.col("_start"), n_folds) < remainder).cast("long")
        )
        fold = fold + (F.col("_rank") > block_end).cast("int")
    joined_df = lookup_join_small(ranked_df, class_stats, [label])
    blocks = joined_df.groupBy(label, fold.alias("_number")).agg(
        F.min(sort_key).alias("_opening")
    )
    blocks_by_class = blocks.groupBy(label).agg(
        F.collect_list(F.struct("_opening", "_number")).alias("_blocks")
    )
    assigned_fold = F.array_max(
        F.filter("_blocks", lambda block: block["_opening"] <= sort_key)["_number"]
    )
    return (
        lookup_join_small(df, blocks_by_class, [label])
        .withColumn(output_col, assigned_fold)
        .drop("_blocks")
    )


def _fixed_quota(size: int) -> Callable[[DataFrame], DataFrame]:
    if size < 0:
        raise ValueError(f"cannot draw {size} rows")
    return lambda stratum_sizes: stratum_sizes.withColumn(
        "_quota", F.least(F.col("_size"), F.lit(size))
    )


def _flag_first_n_per_stratum(
    df: DataFrame,
    sort_key: Column,
    strata: Sequence[str],
    quota_fn: Callable[[DataFrame], DataFrame],
    output_col: str,
) -> DataFrame:
    """Flag the first `_quota` rows of each stratum in `random_sort_key` order, without shuffling the input rows.

    A histogram of the hashes identifies the bucket in which each quota is reached. Sorting only that bucket gives the
    cutoff that every row is then compared with. `quota_fn` adds `_quota` to a table of strata and their `_size`.
    """
    bucket_bits = max(MIN_BUCKET_BITS, (df.count() // MAX_BUCKET_ROWS).bit_length())
    bucket = F.shiftright(sort_key["draw"], 64 - bucket_bits)
    bucketed_df = df.select(*strata, sort_key.alias("_order"), bucket.alias("_bucket"))

    stratum_window = Window.partitionBy(*strata)
    histogram = bucketed_df.groupBy(*strata, "_bucket").count()
    n_preceding = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col(
        "count"
    )
    bucket_offsets = histogram.select(
        *strata,
        "count",
        F.struct(n_preceding.alias("_before"), "_bucket").alias("_start"),
    )
    # The collected list has one entry per bucket: 65,536 for a table of 200 billion rows.
    stratum_sizes = bucket_offsets.groupBy(*strata).agg(
        F.sum("count").alias("_size"), F.collect_list("_start").alias("_starts")
    )
    cutoff_bucket = F.array_max(
        F.filter("_starts", lambda offset: offset["_before"] < F.col("_quota"))
    )
    cutoff_buckets = (
        quota_fn(stratum_sizes)
        .select(*strata, "_quota", cutoff_bucket.alias("_end"))
        .select(*strata, "_quota", "_end.*")
    )

    position = F.col("_before") + F.row_number().over(
        Window.partitionBy(*strata, "_bucket").orderBy("_order")
    )
    cutoff_rows = (
        lookup_join_small(bucketed_df, cutoff_buckets, [*strata, "_bucket"], "inner")
        .withColumn("_position", position)
        .where("_position = _quota")
        .select(
            *strata,
            F.col("_order.draw").alias("_last_draw"),
            F.col("_order.key").alias("_last_key"),
        )
    )
    cutoff = F.struct(
        F.col("_last_draw").alias("draw"), F.col("_last_key").alias("key")
    )
    flagged_df = lookup_join_small(df, cutoff_rows, strata).withColumn(
        output_col, F.col("_last_draw").isNotNull() & (sort_key <= cutoff)
    )
    return flagged_df.drop("_last_draw", "_last_key")
