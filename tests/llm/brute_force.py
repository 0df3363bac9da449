"""Brute-force reference implementations of the operators."""

import hashlib
import re
from collections import Counter
from itertools import combinations

import xxhash


def lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def ngrams(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def find_secrets(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(text):
    tokens = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(ngrams(tokens, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams(tokens, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def simhash(text):
    tokens = split_on_whitespace(lower(text))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(ngram).encode(), 42)
        for ngram in ngrams(tokens, min(len(tokens), 3))
        if ngram
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def find_contamination(text, benchmark_items):
    """Return the word positions in `text` covered by a benchmark item's 10-gram, and the IDs of the matching items."""
    item_ids_by_ngram = {}
    for item in benchmark_items:
        if tokens := words(item["text"]):
            for item_ngram in ngrams(tokens, min(len(tokens), 10)):
                item_ids_by_ngram.setdefault(item_ngram, set()).add(
                    str(item["item_id"])
                )
    matched_positions, item_ids = set(), set()
    for length in set(map(len, item_ids_by_ngram)):
        for start, ngram in enumerate(ngrams(words(text), length)):
            if ngram in item_ids_by_ngram:
                matched_positions.update(range(start, start + length))
                item_ids.update(item_ids_by_ngram[ngram])
    return matched_positions, sorted(item_ids)
