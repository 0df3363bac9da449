"""Join per-document findings back to a corpus that is too large to shuffle.

The keys of the findings are added to a size-bounded Bloom filter, and only documents that pass the filter take part
in the join. A higher false positive rate shuffles more documents but never changes the result.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadgrade.llm.text import text_or_empty
from roadgrade.sources.scratch import checkpoint_summary

# Maximum number of rows in the Bloom filter table. Each row holds two longs.
MAX_FILTER_SLOTS = 2**22
KEYS_PER_SLOT = 4


def document_key() -> Column:
    """Return a document's join key: its id plus a hash of its text, since ids may be null or duplicated."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty("text")).alias("digest"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `key` and `text` of every row, replacing null texts with empty strings."""
    return docs.select(document_key().alias("key"), text_or_empty("text").alias("text"))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a lookup table for a scan from a single JSON literal, using only built-in functions."""
    field_names = StructType.fromDDL(schema).names
    rows_json = F.lit(json.dumps([dict(zip(field_names, row)) for row in rows]))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(rows_json, f"array<struct<{schema}>>"))
    )


def join_texts(findings: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `text` to `findings`, which must be unique by `key`. Duplicate documents produce duplicate rows."""
    findings = checkpoint_summary(findings)
    candidates, _ = _split_by_possible_match(
        select_keyed_texts(docs), F.col("key"), findings
    )
    return candidates.join(findings, "key")


def join_findings(
    docs: DataFrame, findings: DataFrame, col_name: str, default: Column
) -> DataFrame:
    """Left join `col_name` from `findings`, which must be unique by `key`. Unmatched documents get `default`."""
    findings = checkpoint_summary(findings)
    candidates, unmatched = _split_by_possible_match(
        docs.drop(col_name), document_key(), findings
    )
    key_col = get_unused_column_name(docs, "key")
    joined = candidates.join(
        findings.select(F.col("key").alias(key_col), col_name),
        document_key() == F.col(key_col),
        "left",
    )
    return (
        joined.drop(key_col)
        .withColumn(col_name, F.coalesce(col_name, default))
        .union(unmatched.withColumn(col_name, default))
    )


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the `key` column of `rejected` (an anti join)."""
    rejected = checkpoint_summary(rejected.select("key"))
    candidates, unmatched = _split_by_possible_match(docs, document_key(), rejected)
    key_col = get_unused_column_name(docs, "key")
    return unmatched.union(
        candidates.join(
            rejected.toDF(key_col), document_key() == F.col(key_col), "left_anti"
        )
    )


def select_one_per_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of `docs` per `key` in `selected_keys`. Each task deduplicates its rows before the shuffle."""
    candidates, _ = _split_by_possible_match(docs, document_key(), selected_keys)
    key_col = get_unused_column_name(docs, "key")
    deduplicated = candidates.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(
        selected_keys.select(F.col("key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def _split_by_possible_match(
    rows: DataFrame, key: Column, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split `rows` into those that may have findings and those that definitely have none."""
    n_slots = min(findings.count() // KEYS_PER_SLOT + 1, MAX_FILTER_SLOTS)
    slot_col = get_unused_column_name(rows, "slot")
    bits_col = get_unused_column_name(rows, "bits")
    bloom_filter = findings.groupBy(_slot(F.col("key"), n_slots).alias(slot_col)).agg(
        F.bit_or(_bits(F.col("key"))).alias(bits_col)
    )
    might_contain = (F.col(slot_col) == _slot(key, n_slots)) & (
        _bits(key).bitwiseAND(F.bitwise_not(bits_col)) == 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi"), rows.join(
        F.broadcast(bloom_filter), might_contain, "left_anti"
    )


def _slot(key: Column, n_slots: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_slots))


def _bits(key: Column) -> Column:
    one = F.lit(1).cast("long")
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.pmod(F.hash(key, F.lit(salt)), F.lit(64)))
        for salt in (0, 1)
    )
    return first_bit.bitwiseOR(second_bit)
