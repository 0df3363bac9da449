"""Row-level cleaning and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from roadgrade.errors import InputError, require_columns
from roadgrade.functions.times import is_invalid_time, parse_time
from roadgrade.functions.values import digest, nan_as_null, quoted, recode_values
from roadgrade.operators.joins import lookup_join_small, split_by_bloom_filter


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the `columns` that exist in `df`, in the order given."""
    return [name for name in columns if name in df.columns]


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the columns of `df` other than `excluded`, in schema order."""
    return [name for name in df.columns if name not in excluded]


def nans_to_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null in `columns`, or in all columns by default."""
    float_cols = (
        name for name in _get_float_columns(df) if columns is None or name in columns
    )
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, float(NULL))") for name in float_cols}
    )


def recode(df: DataFrame, column: str, replacements: Mapping) -> DataFrame:
    """Replace exact matches in a column, without chaining replacements. Unmapped values and nulls are unchanged."""
    require_columns(df, [column])
    return df.withColumn(column, recode_values(F.col(column), replacements))


def recode_by_table(
    df: DataFrame, column: str, replacements: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` by recoding `column` once with a two-column lookup table of unique values and replacements."""
    joined = lookup_join_small(df, replacements.toDF(column, "_replacement"), [column])
    return joined.withColumn(output_col, F.coalesce("_replacement", column)).drop(
        "_replacement"
    )


def fill_nulls_where(
    df: DataFrame, column: str, value: object, condition: Column
) -> DataFrame:
    """Fill nulls in a column with `value` in the rows where `condition` is true."""
    return df.withColumn(column, F.coalesce(column, F.when(condition, F.lit(value))))


def has_invalid_time(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return true for rows where any of `columns` contains a string that cannot be parsed as a timestamp."""
    any_invalid = F.lit(False)
    for name in _get_string_columns(df, columns):
        any_invalid = any_invalid | is_invalid_time(F.col(name))
    return any_invalid


def parse_times(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse ISO-8601 string columns as `timestamp_ntz`. Invalid values become null, or raise an error if `strict`."""
    require_columns(df, columns)
    if strict and (
        invalid_row := df.select(*columns).where(has_invalid_time(df, columns)).first()
    ):
        raise InputError(f"unreadable time in {invalid_row.asDict()}")
    string_cols = _get_string_columns(df, columns)
    return df.withColumns(
        {
            name: (
                parse_time(F.col(name))
                if name in string_cols
                else F.col(name).cast("timestamp_ntz")
            )
            for name in columns
        }
    )


def missing_columns(columns: Sequence[str]) -> Column:
    """Return a sorted array of the names of the `columns` that are null in each row."""
    null_names_sql = ", ".join(
        f"if({quoted(name)} IS NULL, {name!r}, NULL)" for name in sorted(columns)
    )
    return F.when(is_complete(columns), F.array()).otherwise(
        F.expr(f"array_compact(array({null_names_sql}))")
    )


def is_complete(columns: Sequence[str]) -> Column:
    """Return true for rows where all `columns` are non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def drop_incomplete(df: DataFrame, ignoring: Sequence[str] = ()) -> DataFrame:
    """Drop the rows with a null or NaN in any column that is not in `ignoring`."""
    return df.dropna(subset=columns_except(df, *ignoring))


def merge_copies(
    df: DataFrame,
    key: str | None = None,
    count_as: str | None = None,
    dropping: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate on all columns except `key`, keeping the minimum key and optionally a row count in `count_as`.

    Partial aggregation removes duplicates before the shuffle, so heavily duplicated rows do not cause skew.
    The columns in `dropping` are compared but not returned, so only their digest is shuffled.
    """
    if dropping:
        digested = df.withColumn("_dropped", content_digest(df, dropping)).drop(
            *dropping
        )
        return merge_copies(digested, key, count_as).drop("_dropped")
    key_cols = [key] if key else []
    count_cols = [count_as] if count_as else []
    packed = df.select(
        *key_cols, F.struct(*columns_except(df, *key_cols)).alias("_row")
    )
    # min() on a string key forces a sort-based aggregate. A leading hash resolves nearly every comparison, and
    # grouping by one struct instead of dozens of columns keeps the generated code small enough for the JVM to compile.
    grouped = packed.groupBy(F.xxhash64("_row"), "_row")
    deduplicated = grouped.agg(
        F.count("*").alias(count_as or "_copies"),
        *(F.min(name).alias(name) for name in key_cols),
    )
    return deduplicated.select("_row.*", *key_cols, *count_cols).select(
        *df.columns, *count_cols
    )


def merge_sparse_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate like `merge_copies`, optimized for stored data with few duplicates.

    Rows that the Bloom filter identifies as unique keep their order and are not shuffled. An initial pass counts
    row hashes, so `df` is scanned three times in total.
    """
    # Adding zero normalizes -0.0 to 0.0, matching groupBy semantics.
    normalized = df.withColumns(
        {
            name: F.expr(f"{quoted(name)} + 0F")
            for name in _get_float_columns(df)
            if name != key
        }
    )
    hashed = normalized.withColumn("_hash", F.xxhash64(*columns_except(df, key)))
    duplicate_hashes = hashed.groupBy("_hash").count().where("count > 1")
    candidate_rows, unique_rows = (
        part.drop("_hash")
        for part in split_by_bloom_filter(hashed, duplicate_hashes, ["_hash"])
    )
    return unique_rows.unionByName(merge_copies(candidate_rows, key))


def content_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a hash of each row's values in `columns`, treating NaN as null and -0.0 as 0.0."""
    float_cols = _get_float_columns(df)
    return digest(
        *(
            (nan_as_null(name) + 0.0).alias(name) if name in float_cols else name
            for name in columns
        )
    )


def _get_float_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]


def _get_string_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
