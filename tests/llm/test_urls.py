"""Tests for the URL filters. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from roadgrade.llm import queries, urls
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id


def steps(url):
    padded = "\x02" * 4 + brute_force.lower(url) + "\x03"
    return [
        ([padded[i - length : i] for length in range(5)], padded[i])
        for i in range(4, len(padded))
    ]


def markov_model(examples):
    transition_counts = defaultdict(Counter)
    for contexts, symbol in (step for url in examples for step in steps(url)):
        for context in contexts:
            transition_counts[context][symbol] += 1

    def log_probability(contexts, symbol):
        probability = 1 / 256
        for counts in filter(None, map(transition_counts.get, contexts)):
            probability = (counts[symbol] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return math.log(probability)

    return lambda url: sum(log_probability(*step) for step in steps(url)) / (
        len(url) + 1
    )


def test_report_applies_longest_matching_rule_and_matches_reference_markov_scores(
    spark, corpus_dir, tables
):
    report = collect_by_id(queries.url_verdicts(spark, corpus_dir))
    urls_by_page_id = {page["page_id"]: page["url"] or "" for page in tables["pages"]}
    training_urls = {"allow": set(), "block": set()}
    for page_id, url in urls_by_page_id.items():
        host, slash, rest = re.split("[?#]", url.partition("://")[2])[0].partition("/")
        host, path, row = brute_force.lower(host), slash + rest, report[page_id]
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if (host == rule.host or host.endswith(f".{rule.host}"))
            and path.startswith(rule.path)
        }
        rule = max(matching_rules, key=len, default=None)
        assert row[1:5] == (
            host,
            path,
            rule,
            matching_rules.get(
                rule, "block" if row.block_probability > 0.5 else "allow"
            ),
        )
        if (
            rule
            and int.from_bytes(xxhash.xxh64_digest(url.encode(), 42), signed=True)
            % urls.HOLD_OUT_STEP
        ):
            training_urls[row.verdict].add(url)
    allow_model, block_model = map(markov_model, training_urls.values())
    for page_id, url in urls_by_page_id.items():
        assert report[page_id].url_score == pytest.approx(
            block_model(url) - allow_model(url), abs=1e-8
        )


def test_model_generalizes_rules_to_unseen_hosts(spark):
    rng = random.Random(0)
    topics = {
        "allow": "news science library garden history".split(),
        "block": "casino pills jackpot bets xxx".split(),
    }
    domains = {"allow": "edu", "block": "biz"}
    rows = [
        (
            f"http://{'-'.join(rng.sample(words, 2))}.{domain}/{rng.choice(words)}/{i}",
            verdict,
            "x",
        )
        for verdict, words in topics.items()
        for domain in (domains[verdict], "org")
        for i in range(60)
    ]
    pages_df = spark.createDataFrame(
        rows + rows[:5], "url string, digest string, verdict string"
    )
    scored_rows = urls.filter_urls(
        pages_df, [urls.UrlRule(verdict, domain) for verdict, domain in domains.items()]
    ).collect()
    assert len(scored_rows) == 245
    assert sum(row.rule is None for row in scored_rows) == 120
    assert all(row.verdict == row.digest for row in scored_rows)
    assert all(
        abs(row.block_probability - (row.verdict == "block")) < 0.25
        for row in scored_rows
    )
