"""Detect license text by n-gram diagonal voting, using only built-in Spark functions.

Each word n-gram of a document is hashed and joined to the template positions with the same n-gram. A hit votes for
its diagonal, the document position minus the template position. An exact copy of a template puts all its votes on one
diagonal, and each inserted or deleted word shifts later votes to an adjacent one. Nearby diagonals are merged into
candidate spans, and a span with enough votes is verified by its word-level edit distance from the template.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgrade.functions.values import let
from roadgrade.llm import text
from roadgrade.llm.findings import select_keyed_texts, create_literal_table, join_texts
from roadgrade.llm.license_templates import TEMPLATES, LicenseTemplate
from roadgrade.operators.joins import lookup_join

# For word-level edit distance, each template word maps to one character from this code point up; other words to "?".
WORD_CODE_POINT_BASE = 0x10000


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
) -> DataFrame:
    """Return one row per occurrence of a license template in a document.

    The columns are `key`, `doc_id`, `template` (its index in `templates`), `label`, `start` and `end` (zero-based word
    offsets, end exclusive) and `similarity`. Case and punctuation are ignored. Every exact occurrence is reported,
    including overlapping ones. Null and empty texts produce no rows, and documents with the same id and text are
    deduplicated. Only n-gram hits and texts with a candidate span are shuffled.
    """
    template_df = _build_template_table(docs.sparkSession, templates, ngram_size)
    template_ngrams = _explode_ngram_hashes(
        template_df, ngram_size, "template", "length", "max_edits"
    ).withColumnRenamed("position", "offset")
    doc_ngrams = _explode_ngram_hashes(
        select_keyed_texts(docs).select("key", text.words("text").alias("words")),
        ngram_size,
        "key",
    )
    spans = _merge_diagonals(
        _count_votes(lookup_join(doc_ngrams, template_ngrams, ["gram"], "inner")),
        ngram_size,
    )
    return _verify_candidates(spans, docs, template_df)


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    rows = []
    for template_id, template in enumerate(templates):
        words = re.findall(text.WORD_PATTERN, template.text.encode().lower().decode())
        max_edits = int(round(len(words) * (1 - template.min_similarity), 9))
        if len(words) < ngram_size * (max_edits + 1):
            raise ValueError(
                f"a match of {template.text!r} need not keep {ngram_size} words in a row"
            )
        encoded_words = [
            chr(WORD_CODE_POINT_BASE + words.index(word)) for word in words
        ]
        rows.append(
            (template_id, template.label, words, encoded_words, len(words), max_edits)
        )
    schema = "template int, label string, words array<string>, letters array<string>, length int, max_edits int"
    return create_literal_table(spark, rows, schema)


def _explode_ngram_hashes(df: DataFrame, ngram_size: int, *keep_cols: str) -> DataFrame:
    ngram_count = F.greatest(F.size("words") - ngram_size + 1, F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice("words", shift + 1, ngram_count) for shift in range(ngram_size))
    )
    return df.select(
        *keep_cols, F.posexplode(ngrams).alias("position", "gram")
    ).withColumn("gram", F.xxhash64("gram"))


def _count_votes(hits: DataFrame) -> DataFrame:
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    return hits.groupBy("key", "template", "length", "max_edits", diagonal).agg(
        F.size(F.collect_set("offset")).alias("votes"),
        F.min("position").alias("first_hit"),
        F.max("position").alias("last_hit"),
    )


def _merge_diagonals(diagonals: DataFrame, ngram_size: int) -> DataFrame:
    """Merge diagonals within `max_edits` of each other into spans. A diagonal with all the votes is never merged."""
    ngram_count = F.col("length") - ngram_size + 1
    flagged = diagonals.withColumn("is_whole", F.col("votes") == ngram_count)
    window = Window.partitionBy("key", "template", "is_whole").orderBy("diagonal")
    continues_chain = ~F.col("is_whole") & (
        F.col("diagonal") - F.lag("diagonal").over(window) <= F.col("max_edits")
    )
    chained = flagged.withColumn(
        "chain", F.sum(F.when(continues_chain, 0).otherwise(1)).over(window)
    )
    merged = chained.groupBy(
        "key", "template", "is_whole", "chain", "length", "max_edits"
    ).agg(
        F.sum("votes").alias("votes"),
        F.min_by("diagonal", F.struct("first_hit", -F.col("votes"), "diagonal")).alias(
            "start"
        ),
        (
            F.max_by("diagonal", F.struct("last_hit", "votes", "diagonal"))
            + F.col("length")
        ).alias("end"),
    )
    # Each edit removes at most `ngram_size` votes, so a span below this threshold cannot match.
    candidates = merged.where(
        F.col("votes") >= ngram_count - ngram_size * F.col("max_edits")
    )
    return candidates.select(
        "key", "template", F.greatest("start", F.lit(0)).alias("start"), "end"
    )


def _verify_candidates(
    spans: DataFrame, docs: DataFrame, template_df: DataFrame
) -> DataFrame:
    def extract_span_words(words: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: span.withField(
                "found", F.slice(words, span.start + 1, span.end - span.start)
            ),
        )

    def encode_word(word: Column) -> Column:
        return F.coalesce(
            F.get("letters", F.array_position("words", word).cast("int") - 1),
            F.lit("?"),
        )

    spans_by_doc = spans.groupBy("key").agg(
        F.collect_list(F.struct("template", "start", "end")).alias("spans")
    )
    candidates = join_texts(spans_by_doc, docs).select(
        "key", F.inline(let(text.words("text"), extract_span_words))
    )
    edit_distance = F.levenshtein(
        F.array_join(F.transform("found", encode_word), ""), F.array_join("letters", "")
    )
    matches = (
        lookup_join(candidates, template_df, ["template"], "inner")
        .withColumn("edits", edit_distance)
        .where("edits <= max_edits")
    )
    return matches.selectExpr(
        "key",
        "key.doc_id",
        "template",
        "label",
        "start",
        "start + size(found) AS end",
        "1 - edits / length AS similarity",
    ).distinct()
