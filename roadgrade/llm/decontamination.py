"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles tagged with their offsets. A document span that is missing at
most `m` of them must contain at least one of any `m + 1`, so only a prefix of that size is joined. Choosing the
shingles that are rarest in the corpus keeps the candidate set small (Chaudhuri et al., "A Primitive Operator for
Similarity Joins in Data Cleaning", 2006). Candidates outside their document's bounds are dropped, and the rest are
verified word by word, so hash collisions cannot cause false positives.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrade.functions.values import let
from roadgrade.llm import text
from roadgrade.llm.batches import to_list_array, map_texts
from roadgrade.llm.findings import document_key, join_texts, without
from roadgrade.operators.joins import lookup_join
from roadgrade.sources.scratch import checkpoint, checkpoint_summary

# Translation table that mirrors `text.words` on UTF-8 bytes: lowercases word bytes and maps all others to spaces.
WORD_BYTE_TABLE = bytes(
    byte if re.match(text.WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_benchmark_passages(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int | None = 10,
    min_containment: float = 1.0,
    shingle_words: int = 5,
) -> DataFrame:
    """Return one row per document span that matches a window of an item in `benchmark_df` (`item_id`, `text`).

    A window is `window_words` consecutive words of an item. If the item is shorter, or `window_words` is None, the
    whole item is one window. A span of the same length matches if at least `min_containment` of the window's shingles
    appear at the same offsets, so 1 requires an exact word match. The output columns are `key`, `doc_id`, `item_id`,
    `start` and `end` (zero-based word offsets, end exclusive) and `containment`. Null and empty texts on either side
    never match, and duplicate rows count once.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    item_windows_df = checkpoint_summary(_build_windows(benchmark_df, window_words))
    windows_df = checkpoint_summary(
        _add_shingle_stats(
            item_windows_df.drop("item_id").distinct(), shingle_words, min_containment
        )
    )
    sizes = sorted(
        row.size for row in windows_df.select("size").distinct().collect()
    ) or [shingle_words]

    window_shingles_df = _explode_shingles(
        windows_df.withColumn("text", F.array_join("words", " ")),
        sizes,
        "window",
        "size",
        "spare",
    )
    window_shingles_df = window_shingles_df.where(
        (F.lit(sizes)[F.col("lane")] == F.col("size"))
        & F.expr("position + size <= n_words")
    )
    window_shingles_df = window_shingles_df.selectExpr(
        "shingle", "window", "spare", "position AS offset", "n_words AS length"
    )
    window_shingles_df = checkpoint_summary(window_shingles_df)
    doc_shingles_df = _explode_shingles(
        docs_df.select(document_key().alias("key"), "text"), sizes, "key"
    ).drop("lane")
    postings_df = checkpoint(
        lookup_join(
            doc_shingles_df,
            window_shingles_df.select("shingle").distinct(),
            ["shingle"],
            "left_semi",
        )
    )

    prefix_hits_df = lookup_join(
        postings_df,
        _select_prefix_shingles(window_shingles_df, postings_df),
        ["shingle"],
        "inner",
    )
    in_bounds_df = prefix_hits_df.where(
        "length <= n_words AND position >= offset AND position - offset + length <= n_words"
    )
    candidates_df = in_bounds_df.selectExpr(
        "key", "window", "position - offset AS start"
    )
    matches_df = _verify_candidates(
        lookup_join(candidates_df, windows_df, ["window"], "inner"), docs_df
    )
    item_matches_df = lookup_join(
        matches_df, item_windows_df.select("window", "item_id"), ["window"], "inner"
    )
    return item_matches_df.groupBy(
        "key", F.col("key.doc_id").alias("doc_id"), "item_id", "start", "end"
    ).agg(F.max("containment").alias("containment"))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int | None = 10,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop documents matched by `find_benchmark_passages`, leaving the remaining rows unchanged."""
    passages_df = find_benchmark_passages(
        docs_df, benchmark_df, window_words, min_containment
    )
    return without(docs_df, passages_df.select("key").distinct())


def _build_windows(benchmark_df: DataFrame, window_words: int | None) -> DataFrame:
    def slice_windows(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(window_words))
        return F.transform(
            F.sequence(F.lit(1), F.size(words) - length + 1),
            lambda start: F.slice(words, start, length),
        )

    windows_df = benchmark_df.select(
        "item_id", F.explode(let(text.words("text"), slice_windows)).alias("words")
    )
    return windows_df.where("size(words) > 0").withColumn(
        "window", F.unhex(F.md5(F.array_join("words", " ")))
    )


def _add_shingle_stats(
    windows_df: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Add each window's shingle size (`size`) and the maximum number of shingles a match may miss (`spare`)."""
    shingle_size = F.least(F.size("words"), F.lit(shingle_words))
    max_missing = F.floor(
        F.round((F.size("words") - shingle_size + 1) * (1 - min_containment), 9)
    )
    return windows_df.withColumns({"size": shingle_size, "spare": max_missing})


def _explode_shingles(
    df: DataFrame, sizes: Sequence[int], *keep_cols: str
) -> DataFrame:
    """Return one hashed `shingle` per word `position` and shingle size. `lane` is the size's index in `sizes`."""
    hashed_df = df.select(
        *keep_cols,
        map_texts("text", partial(_hash_shingles, sizes), "array<long>").alias(
            "hashes"
        ),
    )
    counted_df = hashed_df.selectExpr(
        "*", f"int(size(hashes) div {len(sizes)}) AS n_words"
    )
    exploded_df = counted_df.select(
        *keep_cols, "n_words", F.posexplode("hashes").alias("index", "shingle")
    )
    position_exprs = [
        f"int(index div {len(sizes)}) AS position",
        f"index % {len(sizes)} AS lane",
    ]
    return exploded_df.selectExpr(
        *keep_cols, "n_words", *position_exprs, "coalesce(shingle, 0) AS shingle"
    )


def _hash_shingles(sizes: Sequence[int], texts: pa.Array) -> pa.Array:
    """Compute a rolling hash for each shingle size at every word position.

    Shingles that extend past the end of their text are included; the downstream bounds check filters them out.
    """
    words = [
        raw.translate(WORD_BYTE_TABLE).split()
        for raw in texts.cast(pa.binary()).to_pylist()
    ]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
    )
    rolling_hash = np.zeros_like(word_hashes)
    hashes_by_size = []
    for size in range(1, max(sizes) + 1):
        rolling_hash = rolling_hash * HASH_MULTIPLIER + np.roll(word_hashes, 1 - size)
        if size in sizes:
            hashes_by_size.append(rolling_hash)
    return to_list_array(
        np.column_stack(hashes_by_size).ravel().view(np.int64),
        np.fromiter(map(len, words), int) * len(sizes),
    )


def _select_prefix_shingles(
    window_shingles_df: DataFrame, postings_df: DataFrame
) -> DataFrame:
    """Select each window's `spare + 1` least frequent shingles, one more than a match may miss."""
    frequencies_df = lookup_join(
        window_shingles_df, postings_df.groupBy("shingle").count(), ["shingle"]
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("window").orderBy(
            F.asc_nulls_first("count"), "shingle", "offset"
        )
    )
    return (
        frequencies_df.withColumn("rarity", rarity_rank)
        .where("rarity <= spare + 1")
        .drop("count", "rarity", "spare")
    )


def _verify_candidates(candidates_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    def extract_spans(words: Column) -> Column:
        return F.transform(
            "places",
            lambda span: span.withField(
                "found", F.slice(words, span.start + 1, F.size(span.words))
            ),
        )

    candidate = F.struct("window", "start", "words", "size", "spare")
    doc_candidates_df = candidates_df.groupBy("key").agg(
        F.collect_set(candidate).alias("places")
    )
    spans_df = join_texts(doc_candidates_df, docs_df).select(
        "key", F.inline(let(text.words("text"), extract_spans))
    )
    mismatch_counts_df = spans_df.selectExpr(
        "*", "size(words) - size + 1 AS n_shingles"
    ).selectExpr(
        "*",
        "size(filter(sequence(1, n_shingles), i -> slice(found, i, size) != slice(words, i, size))) AS n_lacking",
    )
    return mismatch_counts_df.where("n_lacking <= spare").selectExpr(
        "key",
        "window",
        "start",
        "start + size(words) AS end",
        "1 - n_lacking / n_shingles AS containment",
    )
