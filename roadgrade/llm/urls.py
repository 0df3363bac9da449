"""URL filtering with allow/block rules and a character n-gram classifier for URLs that match no rule.

The classifier trains two character-level Markov models, one on accepted URLs and one on rejected URLs. Witten-Bell
smoothing interpolates each context with the next shorter one, weighted by its total and distinct continuation counts,
so the effective order varies per character. A URL's score is its mean log-likelihood ratio per character, which Platt
scaling on a holdout set converts to a rejection probability. The n-gram counts stay in a distributed DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrade.functions.values import let
from roadgrade.llm.findings import get_unused_column_name
from roadgrade.llm.text import ascii_lower, text_or_empty
from roadgrade.operators.joins import lookup_join
from roadgrade.sources.scratch import checkpoint_summary

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Start and end padding symbols for a URL, and the uniform prior probability of a character.
BEGIN, END = "\x02", "\x03"
PRIOR_PROBABILITY = 1 / 256

# About one in HOLD_OUT_STEP URLs is held out for calibration; their scores are binned to SCORE_DECIMALS decimals.
HOLD_OUT_STEP, SCORE_DECIMALS = 5, 2
NEWTON_STEPS = 50


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """URL classifier holding accepted and rejected `counts` per `context` and next `symbol`, plus Platt parameters."""

    counts: DataFrame
    order: int
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, examples: DataFrame, order: int = 4) -> UrlModel:
        """Fit on the distinct (`url`, `rejected`) rows. If the holdout set is empty, every probability is 0.5."""
        examples = checkpoint_summary(
            examples.select(text_or_empty("url").alias("url"), "rejected")
            .dropna()
            .distinct()
        )
        is_held_out = F.pmod(F.xxhash64("url"), F.lit(HOLD_OUT_STEP)) == 0
        by_ngram = _explode_char_ngrams(
            examples.where(~is_held_out), order, "rejected"
        ).groupBy("gram")
        ngram_counts = by_ngram.agg(
            F.expr("count_if(NOT rejected) AS accepted"),
            F.expr("count_if(rejected) AS rejected"),
        )
        by_context = _explode_contexts(ngram_counts, order).groupBy("context", "symbol")
        counts = by_context.agg(
            *(F.sum(name).alias(name) for name in ("accepted", "rejected"))
        )
        model = cls(checkpoint_summary(counts), order)

        # Safe to collect: the counts bound each character's probability from below, so there are only a few thousand bins.
        scored = model._scores(examples.where(is_held_out), "rejected")
        bins = (
            scored.groupBy(F.round("url_score", SCORE_DECIMALS), "rejected")
            .count()
            .collect()
        )
        slope, intercept = _fit_platt_scaling(
            *np.array(sorted(bins), float).reshape(-1, 3).T
        )
        return replace(model, slope=slope, intercept=intercept)

    def transform(self, pages: DataFrame) -> DataFrame:
        """Add `url_score` (higher means more likely rejected) and `block_probability`. Null URLs are scored as empty."""
        digest_col = get_unused_column_name(pages, "digest")
        scores = self._scores(
            pages.select(text_or_empty("url").alias("url"))
        ).withColumnRenamed("digest", digest_col)
        scored = lookup_join(
            pages.drop("url_score").withColumn(digest_col, _url_digest()),
            scores,
            [digest_col],
        ).drop(digest_col)
        log_odds = self.slope * F.col("url_score") + self.intercept
        return scored.withColumn("block_probability", 1 / (1 + F.exp(-log_odds)))

    def _scores(self, urls: DataFrame, *keep_cols: str) -> DataFrame:
        ngrams = _explode_char_ngrams(
            urls.withColumn("digest", _url_digest()), self.order, "digest", *keep_cols
        )
        scored_ngrams = lookup_join(
            ngrams, self._log_ratios(ngrams.select("gram").distinct()), ["gram"]
        )
        return scored_ngrams.groupBy("digest", *keep_cols).agg(
            F.avg("log_ratio").cast("double").alias("url_score")
        )

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        classes = ("accepted", "rejected")
        context_stats = self.counts.groupBy("context").agg(
            *(F.expr(f"sum({name}) AS {name}_total") for name in classes),
            *(F.expr(f"count_if({name} > 0) AS {name}_kinds") for name in classes),
        )
        steps = lookup_join(
            lookup_join(
                _explode_contexts(ngrams, self.order), context_stats, ["context"]
            ),
            self.counts,
            ["context", "symbol"],
        )
        step = F.struct(
            "length",
            *(
                f"{name}{suffix}"
                for name in classes
                for suffix in ("", "_total", "_kinds")
            ),
        )
        backoff_chains = (
            steps.fillna(0)
            .groupBy("gram")
            .agg(F.sort_array(F.collect_list(step)).alias("steps"))
        )

        def smoothed_probability(name: str) -> Column:
            def interpolate(lower_order_prob: Column, step: Column) -> Column:
                total = step[f"{name}_total"]
                n_distinct = step[f"{name}_kinds"]
                return F.when(
                    total > 0,
                    (step[name] + n_distinct * lower_order_prob) / (total + n_distinct),
                ).otherwise(lower_order_prob)

            return F.aggregate("steps", F.lit(PRIOR_PROBABILITY), interpolate)

        # Cast to decimal so that the score does not depend on summation order.
        log_ratio = F.log(
            smoothed_probability("rejected") / smoothed_probability("accepted")
        ).cast("decimal(14, 9)")
        return backoff_chains.select("gram", log_ratio.alias("log_ratio"))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of `url`, the longest matching `rule` (as host plus path), and its `verdict`.

    The host is ASCII-lowercased. A null URL, or one without `://`, has an empty host and path. If no rule matches,
    `rule` and `verdict` are null; ties in length go to the first rule listed. The rules compile to a single
    expression, which is suitable for a few hundred rules.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    max_probability: float = 0.5,
) -> DataFrame:
    """Assign a `verdict` to every row, adding the columns from `apply_rules` and `UrlModel.transform`.

    The model is trained on the URLs that match a rule. Unmatched URLs are blocked if their `block_probability`
    exceeds `max_probability`. If too few URLs match to form a holdout set, unmatched URLs are allowed.
    """
    labeled = apply_rules(pages, rules)
    model = UrlModel.fit(
        labeled.select("url", (F.col("verdict") == BLOCK).alias("rejected")), order
    )
    model_verdict = F.when(
        F.col("block_probability") > max_probability, BLOCK
    ).otherwise(ALLOW)
    return model.transform(labeled).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )


def _url_digest() -> Column:
    return F.unhex(F.md5(text_or_empty("url")))


def _explode_char_ngrams(urls: DataFrame, order: int, *keep_cols: str) -> DataFrame:
    """Explode `url` into one n-gram per character and end symbol, each including the preceding `order` characters."""

    def build_ngrams(characters: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(characters) - order)
        return F.transform(
            starts,
            lambda start: F.array_join(F.slice(characters, start, order + 1), ""),
        )

    padded = F.concat(F.lit(BEGIN * order), ascii_lower(F.col("url")), F.lit(END))
    return urls.select(
        *keep_cols, F.explode(let(F.split(padded, ""), build_ngrams)).alias("gram")
    )


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    return ngrams.selectExpr(
        "*", f"explode(sequence(0, {order})) AS length"
    ).selectExpr(
        "*",
        f"substring(gram, {order + 1} - length, length) AS context",
        "right(gram, 1) AS symbol",
    )


def _fit_platt_scaling(
    scores: np.ndarray, rejected: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to a score histogram. Platt's smoothed targets keep the fit finite for separable classes."""
    n_rejected = counts @ rejected
    n_accepted = counts @ (1 - rejected)
    targets = np.where(
        rejected, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    features, coefs = np.column_stack([scores, np.ones_like(scores)]), np.zeros(2)

    def loss(coefs: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    for _ in range(NEWTON_STEPS):
        fitted = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (counts * fitted * (1 - fitted)) @ features
        step = np.linalg.pinv(hessian) @ features.T @ (counts * (targets - fitted))
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=loss)
    return float(coefs[0]), float(coefs[1])
