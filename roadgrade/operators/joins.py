"""Joins between a large DataFrame and a lookup table whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, NumericType, StringType

from roadgrade.sources.scratch import checkpoint_summary

BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 32
FEW_ROWS = 1000

# Above the broadcast threshold, keys with more than this fraction of the rows are salted across N_SALTS tasks.
HOT_KEY_FRACTION = 0.001
N_SALTS = 256

# The hot keys of a stream are not known in advance, so every key is salted across this many tasks.
N_STREAM_SALTS = 16

# Maximum Bloom filter size in 64-bit words, which keeps it below the broadcast threshold.
SIEVE_WORDS = 2**20


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to the lookup `table` using null-safe key equality.

    `table` must have at most one row per key; with no join keys, its single row applies to all rows. It is
    checkpointed and its size estimated. A small table is broadcast, so `rows` is never shuffled; otherwise both
    sides are shuffled with the hot keys salted. `how` is `left`, `inner`, `left_semi` or `left_anti`.
    """
    if not on:
        return _attach_single_row(rows, table, how)
    table = checkpoint_summary(table)
    if (
        table.agg(F.sum(_estimate_row_bytes(table))).first()[0] or 0
    ) <= BROADCAST_BYTES:
        return lookup_join_bounded(rows, table, on, how)
    if rows.isStreaming:
        return _salted_join(rows, table, on, how, F.lit(N_STREAM_SALTS))
    # freqItems keeps 1 / HOT_KEY_FRACTION counters, which bounds both the hot key list and the replication of `table` rows.
    hot_hashes = (
        rows.select(F.xxhash64(*on).alias("key"))
        .stat.freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    return _salted_join(
        rows,
        table,
        on,
        how,
        F.when(F.xxhash64(*on).isin(hot_hashes), N_SALTS).otherwise(1),
    )


def lookup_join_bounded(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast `lookup_join` for a table bounded by job parameters, such as one row per column. Triggers no Spark job."""
    return _null_safe_join(rows, F.broadcast(table), on, how)


def lookup_join_small(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Variant of `lookup_join` for a table that is usually, but not always, tiny, such as one row per class.

    Up to `FEW_ROWS` rows are collected and inlined in the query plan, which skips the checkpoint and size estimate.
    A larger table falls back to `lookup_join` and is computed a second time.
    """
    if on:
        head = table.limit(FEW_ROWS + 1).toArrow()
        if len(head) <= FEW_ROWS and head.nbytes <= BROADCAST_BYTES:
            return lookup_join_bounded(
                rows, table.sparkSession.createDataFrame(head, table.schema), on, how
            )
    return lookup_join(rows, table, on, how)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling it, into rows whose key may be in `keys` and rows whose key definitely is not.

    Each key sets one bit in a Bloom filter of bounded size, so any number of keys is supported. The columns in `on`
    must have the same types on both sides. Each output scans `rows` separately.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), SIEVE_WORDS).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
    )
    bloom_filter = checkpoint_summary(
        keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    joined = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.where(is_set).drop("_word", "_bits"), joined.where(~is_set).drop(
        "_word", "_bits"
    )


def _attach_single_row(rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
    if how != "left":
        raise ValueError("a lookup without key columns can only be a left join")
    lookup_row = table.first()
    return rows.withColumns(
        {
            field.name: F.lit(lookup_row[field.name] if lookup_row else None).cast(
                field.dataType
            )
            for field in table.schema
        }
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    sizes = [F.lit(ROW_OVERHEAD_BYTES + 8 * len(table.columns)).cast("long")]
    for field in table.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            value = F.col(field.name)
            serialized = (
                value
                if isinstance(field.dataType, (StringType, BinaryType))
                else value.cast("string")
            )
            sizes.append(F.coalesce(F.octet_length(serialized), F.lit(0)))
    return reduce(add, sizes)


def _null_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {name: f"_lookup_{name}" for name in on}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, n_salts: Column
) -> DataFrame:
    salt = F.spark_partition_id() % n_salts
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    joined = _null_safe_join(
        rows.withColumn("_salt", salt),
        table.withColumn("_salt", all_salts),
        [*on, "_salt"],
        how,
    )
    return joined.drop("_salt")
