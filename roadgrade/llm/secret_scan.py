"""Finding and redacting credentials through a trigram index, with built-in functions only.

Each rule's pattern is turned into a Boolean query over trigrams. The postings of those trigrams are intersected per
document, and a pattern runs only on the documents that satisfy its query. Rules without a mandatory trigram run on
every document.
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrade.functions.values import let
from roadgrade.llm.findings import (
    join_findings,
    select_keyed_texts,
    create_literal_table,
    get_unused_column_name,
    join_texts,
)
from roadgrade.llm.trigrams import MATCH_ALL, TrigramQuery, build_trigram_query
from roadgrade.operators.joins import lookup_join_bounded

# Texts are cut into overlapping blocks first, so that a trigram's row never carries a whole text.
BLOCK_BYTES = 512


class SecretRule(NamedTuple):
    """A kind of secret. Its Java pattern never matches the empty text; matches with too short a `group` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Values assigned to telling names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", ASSIGNMENT_PATTERN, group=2, min_length=8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)

# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*",
    ),
    SecretRule("bearer", r"(?i)authorization: bearer [A-Za-z0-9._~+/=-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """One row per secret: `key`, `doc_id`, `rule` (its position in `rules`), `kind`, `start` and `end`.

    A span is a whole match, in code points from 0 with the end exclusive. The matches of one rule are leftmost and
    do not overlap; those of different rules may. Null and empty texts have none, and rows equal in id and text
    count once. The secrets themselves are not returned.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    queries = {
        number: build_trigram_query(rule.pattern) for number, rule in enumerate(rules)
    }
    indexed = {number: query for number, query in queries.items() if query != MATCH_ALL}
    scans = []
    if indexed:
        texts = join_texts(candidates(docs, indexed), docs)
        scans.append(
            _find_matches(
                texts,
                rules,
                {number: F.array_contains("rules", number) for number in indexed},
            )
        )
    if unindexed := [number for number in queries if number not in indexed]:
        applies = {
            number: F.col("text").rlike(rules[number].pattern) for number in unindexed
        }
        scans.append(_find_matches(select_keyed_texts(docs), rules, applies))
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("key", "rule").orderBy("ordinal")
    )
    placed = (
        reduce(DataFrame.union, scans)
        .distinct()
        .withColumn("end", end)
        .where("is_secret")
    )
    kind = F.lit([rule.kind for rule in rules])[F.col("rule")]
    return placed.select(
        "key",
        "key.doc_id",
        "rule",
        kind.alias("kind"),
        F.expr("end - length AS start"),
        "end",
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace every secret in `text` by `placeholder`, and set `length_column` of those rows to the new length.

    Secrets that overlap or touch share one placeholder. Every row stays, and one without secrets is unchanged.
    """
    spans = get_unused_column_name(docs, "spans")
    found = (
        find_secrets(docs, rules)
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "end")).alias(spans))
    )
    marked = join_findings(docs, found, spans, F.array())
    changes = [
        ("text", F.array_join(_text_outside_spans(F.col(spans)), placeholder)),
        (length_column, F.length("text")),
    ]
    for name, value in changes:
        if name:
            marked = marked.withColumn(
                name, F.when(F.size(spans) > 0, value).otherwise(F.col(name))
            )
    return marked.drop(spans)


def build_trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index of `trigrams`: a row of `key` and `trigram`, its position, per occurrence in either case."""
    spellings = {
        ("".join(letters), number)
        for number, trigram in enumerate(trigrams)
        for letters in product(*zip(trigram, trigram.upper()))
    }
    # Trigrams are ASCII, so no set of rules has more than 2**21 spellings.
    terms = create_literal_table(
        docs.sparkSession, sorted(spellings), "spelling string, trigram int"
    )
    terms = terms.withColumn("spelling", F.col("spelling").cast("binary"))

    def blocks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(BLOCK_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substring(data, start, F.lit(BLOCK_BYTES + 2))
        )

    cut = select_keyed_texts(docs).select(
        "key", F.explode(let(F.col("text").cast("binary"), blocks)).alias("block")
    )
    places = cut.selectExpr(
        "key", "block", "explode(sequence(1, greatest(length(block) - 2, 1))) AS at"
    )
    every_trigram = places.selectExpr("key", "substring(block, at, 3) AS spelling")
    return lookup_join_bounded(every_trigram, terms, ["spelling"], "inner").select(
        "key", "trigram"
    )


def candidates(docs: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """The `key` of every document that satisfies a query, with the numbers of these queries as `rules`.

    Each task folds a document's postings into one bit per trigram, so all intersections share one narrow shuffle.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    bitmaps = [
        F.expr(
            f"bit_or(if(trigram div 64 = {word}, shiftleft(1L, trigram % 64), 0L)) AS bits_{word}"
        )
        for word in range(len(trigrams) // 64 + 1)
    ]

    def holds(term: str | TrigramQuery) -> Column:
        if isinstance(term, TrigramQuery):
            return reduce(and_ if term.needs_all else or_, map(holds, term.terms))
        word, bit = divmod(trigrams.index(term), 64)
        return F.getbit(f"bits_{word}", F.lit(bit)) == 1

    satisfied = F.array_compact(
        F.array(*(F.when(holds(query), number) for number, query in queries.items()))
    )
    folded = build_trigram_index(docs, trigrams).groupBy("key").agg(*bitmaps)
    return folded.select("key", satisfied.alias("rules")).where(F.size("rules") > 0)


def _find_matches(
    texts: DataFrame, rules: Sequence[SecretRule], applies: Mapping[int, Column]
) -> DataFrame:
    """Each match's `length` and the `gap` since the one before, which add up to its position."""

    def of_rule(number: int) -> Column:
        rule = rules[number]
        whole, secret = (
            F.regexp_extract_all("text", F.lit(rule.pattern), group)
            for group in (0, rule.group)
        )
        parts = F.arrays_zip(
            F.split("text", rule.pattern).alias("gap"),
            whole.alias("whole"),
            secret.alias("secret"),
        )
        return F.transform(
            F.filter(parts, lambda part: part.whole.isNotNull()),
            lambda part, ordinal: F.struct(
                F.lit(number).alias("rule"),
                ordinal.alias("ordinal"),
                F.length(part.gap).alias("gap"),
                F.length(part.whole).alias("length"),
                (F.length(part.secret) >= rule.min_length).alias("is_secret"),
            ),
        )

    per_rule = F.array(
        *(F.when(condition, of_rule(number)) for number, condition in applies.items())
    )
    return texts.select("key", F.inline(F.flatten(F.array_compact(per_rule))))


def _text_outside_spans(spans: Column) -> Column:
    """The stretches of `text` before, between and after the spans."""
    # With starts and ends sorted apart, a stretch is uncovered exactly where a start lies beyond the previous end.
    starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    ends = F.array_append(F.sort_array(spans["start"]), F.length("text").cast("long"))
    stretches = F.filter(
        F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(
                start.alias("start"), (end - start).alias("length")
            ),
        ),
        lambda stretch, index: (stretch.length > 0)
        | (index == 0)
        | (index == F.size(spans)),
    )

    # In UTF-32 a cut need not scan from the start. The decoder drops one leading byte-order mark, so it is given one.
    def cut(wide: Column, stretch: Column) -> Column:
        characters = F.substring(wide, 4 * stretch.start + 1, 4 * stretch.length)
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), characters), "UTF-32")

    return let(
        F.encode("text", "UTF-32"),
        lambda wide: F.transform(stretches, lambda stretch: cut(wide, stretch)),
    )
