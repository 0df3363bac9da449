"""Document quality filtering based on distance from per-language character and word distributions.

Each document has two histograms: one over character classes, and one over a language's common words plus a bin for
all other words. Each is compared with the nearest language profile by Jensen-Shannon distance, which ranges from 0 to
1. Short texts have more sampling noise, so thresholds loosen as texts get shorter, and each check is skipped below a
minimum length.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrade.errors import InputError
from roadgrade.llm.batches import (
    to_list_array,
    to_struct_array,
    split_by_bytes,
    sizes_to_offsets,
    to_code_points,
    map_texts,
)
from roadgrade.llm.findings import get_unused_column_name
from roadgrade.llm.text import text_or_empty
from roadgrade.operators.joins import lookup_join_bounded
from roadgrade.sources.scratch import checkpoint_summary

# Character classes in match order: explicit character lists, then Unicode categories, then a catch-all.
EXPLICIT_CHAR_CLASSES = {
    "space": " \t\n\x0b\x0c\r",
    "symbol": "#*$%&|<>",
    "emphasis": "!?",
}
UNICODE_CHAR_CLASSES = {
    "upper": ("Lu", "Lt"),
    "alphanumeric": ("L", "M", "N"),
    "punctuation": ("P", "Z"),
    "sign": ("S",),
}
CHAR_CLASSES = [*EXPLICIT_CHAR_CLASSES, *UNICODE_CHAR_CLASSES, "control"]

# Common words are selected from short words only, after lowercasing and stripping enclosing punctuation.
MAX_COMMON_WORD_CHARS = 5
ENCLOSING_PUNCTUATION = ".,;:!?'\"()¿¡«»“”‘’"

# Base rules: the minimum word count, and the maximum percentage of words in repeated 8-grams.
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

# Profiles are medians over this many hash buckets (panels). Duplicates and near duplicates share a bucket.
N_PANELS = 5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRIC_FIELDS = dict.fromkeys(COUNT_COLUMNS, "long") | {
    "base_failed": "boolean",
    "character_distance": "double",
    "word_distance": "double",
}


@dataclass(frozen=True)
class DistanceThreshold:
    """A text of at least `min_words` words fails if its distance exceeds `sqrt(distance**2 + noise / n_words)`."""

    distance: float
    noise: float
    min_words: int

    def is_exceeded(
        self, distance: np.ndarray | Column, n_words: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether the threshold is exceeded. Accepts NumPy arrays or Spark columns."""
        return (n_words >= self.min_words) & (
            (distance**2 - self.distance**2) * n_words > self.noise
        )


CHARACTER_THRESHOLD = DistanceThreshold(distance=0.12, noise=0.6, min_words=20)
WORD_THRESHOLD = DistanceThreshold(distance=0.28, noise=6.0, min_words=50)


class LanguageProfile(NamedTuple):
    """A language's reference distributions: the relative frequencies of `CHAR_CLASSES` and of its common words."""

    class_shares: list[float]
    word_shares: dict[str, float]


def fit_language_profiles(
    docs: DataFrame,
    n_common_words: int = 32,
    min_documents: int = 10,
    max_languages: int = 1000,
) -> dict[str, LanguageProfile]:
    """Fit a profile for each `lang` with at least `min_documents` texts that pass the base rules.

    Scans all documents. The input need not be clean: class shares are medians, and words are counted only in texts
    that pass the character check. A cluster of duplicates, however large, skews only its own panel. Documents with no
    language are grouped under "". Raises `InputError` if there would be more than `max_languages` profiles.
    """
    texts_df = docs.select(
        text_or_empty("lang").alias("lang"), text_or_empty("text").alias("text")
    )
    profile = map_texts(
        "text", _profile_texts, "base_failed boolean, panel long, shares array<double>"
    )
    valid_df = (
        texts_df.select("lang", profile.alias("profile"))
        .select("lang", "profile.*")
        .where("NOT base_failed")
    )
    medians = F.array(
        *(F.median(F.col("shares")[index]) for index in range(len(CHAR_CLASSES)))
    ).alias("shares")
    panels_df = valid_df.groupBy("lang", "panel").agg(
        medians, F.count("*").alias("size")
    )
    languages_df = (
        panels_df.groupBy("lang")
        .agg(medians, F.sum("size").alias("size"))
        .where(F.col("size") >= min_documents)
    )
    class_shares = {
        row.lang: row.shares for row in languages_df.limit(max_languages + 1).collect()
    }
    if len(class_shares) > max_languages:
        raise InputError(
            f"there are more than {max_languages} languages; raise max_languages"
        )

    word_shares = {language: {} for language in class_shares}
    counts_df = texts_df.mapInArrow(
        partial(_count_short_words, class_shares),
        "lang string, word string, counts array<long>",
    )
    for row in _select_common_words(counts_df, n_common_words).collect():
        word_shares[row.lang][row.word] = row.share
    return {
        language: LanguageProfile(shares, dict(sorted(word_shares[language].items())))
        for language, shares in class_shares.items()
    }


def with_quality_metrics(
    docs: DataFrame,
    references: Mapping[str, LanguageProfile],
    character_threshold: DistanceThreshold = CHARACTER_THRESHOLD,
    word_threshold: DistanceThreshold = WORD_THRESHOLD,
) -> DataFrame:
    """Add the `COUNT_COLUMNS`, `base_failed`, `character_distance`, `word_distance` and the pass/fail flag `kept`.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words in repeated 8-grams. A null or empty text has no words and fails the base rules.
    Distances are measured to the nearest profile, so a mislabelled `lang` does not affect them; they are null if
    there are no words or no profiles. The word check is skipped for a `lang` with no profile. No shuffle is required.
    """
    temp_col = get_unused_column_name(docs, "measures")
    columns = {name: F.col(temp_col)[name] for name in METRIC_FIELDS}
    columns["kept"] = _passes_quality_checks(
        F.col(temp_col), references, character_threshold, word_threshold
    )
    return (
        docs.withColumn(temp_col, _quality_metrics_column(references))
        .withColumns(columns)
        .drop(temp_col)
    )


def drop_low_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageProfile],
    character_threshold: DistanceThreshold = CHARACTER_THRESHOLD,
    word_threshold: DistanceThreshold = WORD_THRESHOLD,
) -> DataFrame:
    """Filter to the rows that `with_quality_metrics` marks as `kept`, without adding columns."""
    temp_col = get_unused_column_name(docs, "measures")
    passes_checks = _passes_quality_checks(
        F.col(temp_col), references, character_threshold, word_threshold
    )
    return (
        docs.withColumn(temp_col, _quality_metrics_column(references))
        .where(passes_checks)
        .drop(temp_col)
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of `counts` and `reference`."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    p = _normalize_counts(counts)
    q = _normalize_counts(np.asarray(reference))
    return np.sqrt(np.clip(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0, 1))


def _quality_metrics_column(references: Mapping[str, LanguageProfile]) -> Column:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in METRIC_FIELDS.items()
    )
    return map_texts(
        "text", partial(_compute_quality_metrics, list(references.values())), schema
    )


def _passes_quality_checks(
    metrics: Column,
    references: Mapping[str, LanguageProfile],
    character_threshold: DistanceThreshold,
    word_threshold: DistanceThreshold,
) -> Column:
    has_profile = text_or_empty("lang").isin(["", *references])
    fails_character_check = character_threshold.is_exceeded(
        metrics.character_distance, metrics.n_words
    )
    fails_word_check = has_profile & word_threshold.is_exceeded(
        metrics.word_distance, metrics.n_words
    )
    return ~F.coalesce(
        metrics.base_failed | fails_character_check | fails_word_check, F.lit(False)
    )


class _TextBatch:
    """A batch of texts split into words, with each word's parent text index and the counts shared by all passes."""

    def __init__(self, texts: pa.Array) -> None:
        self.size = len(texts)
        self.words, self.owners = _flatten_non_empty(pc.ascii_split_whitespace(texts))
        self.n_words = np.bincount(self.owners, minlength=self.size)
        self.n_repeat_words = np.bincount(
            self.owners[self._is_repeated()], minlength=self.size
        )
        self.base_failed = (self.n_words < MIN_WORDS) | (
            100 * self.n_repeat_words > MAX_REPEAT_PERCENT * self.n_words
        )

        code_points = to_code_points(texts)
        class_lookup = np.bincount(code_points)
        distinct_code_points = np.flatnonzero(class_lookup)
        class_lookup[distinct_code_points] = [
            _classify_character(chr(code_point)) for code_point in distinct_code_points
        ]
        classes_by_text = np.split(
            class_lookup.astype(np.uint8).take(code_points),
            sizes_to_offsets(pc.utf8_length(texts).to_numpy())[1:-1],
        )
        self.classes = np.array(
            [
                np.bincount(classes, minlength=len(CHAR_CLASSES))
                for classes in classes_by_text
            ]
        )

    def plain_words(self) -> pa.Array:
        return pc.utf8_trim(pc.utf8_lower(self.words), ENCLOSING_PUNCTUATION)

    def panels(self) -> np.ndarray:
        """Assign each text to a panel by hashing its longest word, which small edits rarely change."""
        lengths = pc.binary_length(self.words).to_numpy()
        offsets = sizes_to_offsets(self.n_words)
        longest_indices = [
            start + lengths[start:end].argmax() if end > start else None
            for start, end in zip(offsets, offsets[1:])
        ]
        longest_words = (
            self.words.take(pa.array(longest_indices, pa.int64()))
            .fill_null("")
            .to_pylist()
        )
        return np.array(
            [zlib.crc32(word.encode()) % N_PANELS for word in longest_words]
        )

    def _is_repeated(self) -> np.ndarray:
        # Build ids for 2-, 4- and then 8-grams from the ids of their halves, keeping only repeated n-grams each round.
        starts, ngram_ids = _find_repeated_pairs(
            np.arange(len(self.owners)), self.owners, _dictionary_encode(self.words)
        )
        for half_size in (1, 2, 4):
            left_indices = np.flatnonzero(
                starts[half_size:] - starts[:-half_size] == half_size
            )
            starts, ngram_ids = _find_repeated_pairs(
                starts[left_indices],
                ngram_ids[left_indices],
                ngram_ids[left_indices + half_size],
            )
        is_repeated = np.zeros(len(self.owners), bool)
        for offset in range(8):
            is_repeated[starts + offset] = True
        return is_repeated


def _flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    values = lists.flatten()
    is_non_empty = pc.not_equal(pc.ascii_trim_whitespace(values), "")
    return (
        values.filter(is_non_empty),
        pc.list_parent_indices(lists).filter(is_non_empty).to_numpy(),
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _find_repeated_pairs(
    starts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and pair ids of the (`left`, `right`) pairs that occur more than once."""
    pair_ids, _ = pd.factorize(left * (right.max(initial=0) + 1) + right)
    is_repeated = np.bincount(pair_ids)[pair_ids] > 1
    return starts[is_repeated], pair_ids[is_repeated]


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


def _classify_character(character: str) -> int:
    matches = [character in members for members in EXPLICIT_CHAR_CLASSES.values()]
    matches += [
        unicodedata.category(character).startswith(prefixes)
        for prefixes in UNICODE_CHAR_CLASSES.values()
    ]
    return [*matches, True].index(True)


def _profile_texts(texts: pa.Array) -> pa.Array:
    batch = _TextBatch(texts)
    # Rounding caps the median aggregation at 1,001 distinct values, regardless of the number of documents.
    shares = to_list_array(
        _normalize_counts(batch.classes).round(3).ravel(),
        np.full(batch.size, len(CHAR_CLASSES)),
    )
    return to_struct_array(
        base_failed=batch.base_failed, panel=batch.panels(), shares=shares
    )


def _count_short_words(
    class_shares: Mapping[str, list[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-panel counts for each language and short word. Longer words are grouped under the empty string."""
    for record_batch in batches:
        for language in class_shares.keys() & record_batch["lang"].unique().to_pylist():
            texts = record_batch["text"].filter(
                pc.equal(record_batch["lang"], language)
            )
            words, panels = [], []
            for batch in (_TextBatch(texts[chunk]) for chunk in split_by_bytes(texts)):
                distances = jensen_shannon_distance(
                    batch.classes, class_shares[language]
                )
                is_outlier = CHARACTER_THRESHOLD.is_exceeded(distances, batch.n_words)
                is_valid = ~(is_outlier | batch.base_failed)[batch.owners]
                normalized_words = batch.plain_words().filter(is_valid)
                is_long = pc.greater(
                    pc.utf8_length(normalized_words), MAX_COMMON_WORD_CHARS
                )
                words.append(
                    pc.if_else(is_long, "", normalized_words).dictionary_encode()
                )
                panels.append(batch.panels().astype(np.int8)[batch.owners[is_valid]])
            encoded = pa.chunked_array(words).combine_chunks()
            n_distinct = len(encoded.dictionary)
            flat_indices = encoded.indices.to_numpy() * N_PANELS + np.concatenate(
                panels
            )
            counts = to_list_array(
                np.bincount(flat_indices, minlength=n_distinct * N_PANELS),
                np.full(n_distinct, N_PANELS),
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, n_distinct),
                    "word": encoded.dictionary,
                    "counts": counts,
                }
            )


def _select_common_words(counts_df: DataFrame, n_common_words: int) -> DataFrame:
    panels = range(N_PANELS)
    panel_sums = F.array(*(F.sum(F.col("counts")[panel]) for panel in panels))
    word_counts_df = checkpoint_summary(
        counts_df.groupBy("lang", "word").agg(panel_sums.alias("counts"))
    )
    language_totals_df = word_counts_df.groupBy("lang").agg(panel_sums.alias("totals"))
    joined_df = lookup_join_bounded(
        word_counts_df.where("word != ''"), language_totals_df, ["lang"]
    )
    shares = F.array_compact(F.zip_with("counts", "totals", F.try_divide))
    sorted_shares_df = joined_df.withColumn("shares", F.sort_array(shares))
    medians_df = sorted_shares_df.selectExpr(
        "*",
        "(shares[(size(shares) - 1) div 2] + shares[size(shares) div 2]) / 2 AS share",
    )
    # Spark keeps only the top-ranked rows per language in each task before shuffling for this window.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("share"), "word")
    )
    ranked_df = medians_df.where("share > 0").select(
        "lang", "word", "share", rank.alias("rank")
    )
    return ranked_df.where(F.col("rank") <= n_common_words)


def _compute_quality_metrics(
    references: list[LanguageProfile], texts: pa.Array
) -> pa.Array:
    batch = _TextBatch(texts)
    lines, text_indices = _flatten_non_empty(pc.split_pattern(texts, "\n"))
    _, first_occurrences = np.unique(
        text_indices << 32 | _dictionary_encode(lines), return_index=True
    )

    def min_distance(distances: list[np.ndarray]) -> pa.Array:
        if not distances:
            return pa.nulls(batch.size, pa.float64())
        return pa.array(np.min(distances, axis=0), mask=batch.n_words == 0)

    return to_struct_array(
        n_words=batch.n_words,
        word_chars=batch.classes.sum(axis=1)
        - batch.classes[:, CHAR_CLASSES.index("space")],
        n_symbols=batch.classes[:, CHAR_CLASSES.index("symbol")],
        n_dup_lines=np.bincount(
            np.delete(text_indices, first_occurrences), minlength=batch.size
        ),
        n_repeat_words=batch.n_repeat_words,
        base_failed=batch.base_failed,
        character_distance=min_distance(
            [
                jensen_shannon_distance(batch.classes, profile.class_shares)
                for profile in references
            ]
        ),
        word_distance=min_distance(
            list(
                _compute_word_distances(
                    batch, [profile.word_shares for profile in references]
                )
            )
        ),
    )


def _compute_word_distances(
    batch: _TextBatch, word_shares: list[dict[str, float]]
) -> Iterator[np.ndarray]:
    vocabulary = {
        word: word_id for word_id, word in enumerate(set().union(*word_shares))
    }
    word_ids = pc.index_in(batch.plain_words(), pa.array(list(vocabulary), pa.string()))
    text_indices = batch.owners[word_ids.is_valid().to_numpy(zero_copy_only=False)]
    word_ids = word_ids.drop_null().to_numpy()
    for shares in filter(None, word_shares):
        bin_lookup = np.full(len(vocabulary), len(shares))
        bin_lookup[[vocabulary[word] for word in shares]] = np.arange(len(shares))
        n_bins = len(shares) + 1
        counts = np.bincount(
            text_indices * n_bins + bin_lookup[word_ids], minlength=batch.size * n_bins
        ).reshape(-1, n_bins)
        counts[:, -1] = batch.n_words - counts[:, :-1].sum(axis=1)
        yield jensen_shannon_distance(
            counts, [*shares.values(), max(1 - sum(shares.values()), 0)]
        )
