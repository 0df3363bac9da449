"""Derive the trigrams that a text must contain to match a regular expression.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012), using the syntax tree of Python's `re`.
A query may have false positives but never false negatives: unsupported syntax adds no constraints.
Trigrams are lowercase ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _parser as syntax
from typing import Any, NamedTuple

# A subexpression is tracked as a set of exact strings while the set has at most this many elements.
MAX_STRINGS = 32
MAX_CLASS_SIZE = 8

# Class intersections, nested classes, vertical whitespace, octal escapes and comments mode behave differently in Java.
UNSUPPORTED_SYNTAX_PATTERN = re.compile(
    r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0]|\(\?[a-zA-Z]*x"
)


class TrigramQuery(NamedTuple):
    """A Boolean AND (if `needs_all`) or OR of terms, each a trigram or a nested query."""

    needs_all: bool
    terms: frozenset[str | TrigramQuery]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


class _RegexInfo(NamedTuple):
    strings: set[str] | None
    query: TrigramQuery = MATCH_ALL


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or return `MATCH_ALL` if no trigram is required."""
    if UNSUPPORTED_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(syntax.parse(pattern)).query
    except re.error:
        return MATCH_ALL


def _and_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def _or_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else TrigramQuery(False, alternatives)
    )


def _strings_to_query(strings: set[str]) -> TrigramQuery:
    return _or_queries(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in strings
    )


def _analyze_sequence(items: Iterable[tuple[Any, Any]]) -> _RegexInfo:
    required_queries, exact_strings, is_exact = [], {""}, True
    for info in (_analyze_item(opcode.name, argument) for opcode, argument in items):
        if (
            info.strings is not None
            and len(exact_strings) * len(info.strings) <= MAX_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info.strings
            }
        else:
            required_queries += [_strings_to_query(exact_strings), info.query]
            exact_strings, is_exact = info.strings or {""}, False
    return _RegexInfo(
        exact_strings if is_exact else None,
        _and_queries([*required_queries, _strings_to_query(exact_strings)]),
    )


def _analyze_item(opcode: str, argument: Any) -> _RegexInfo:
    match opcode:
        case "LITERAL" if argument < 128:
            return _RegexInfo({chr(argument).lower()})
        case "RANGE" if argument[1] - argument[0] < MAX_CLASS_SIZE:
            return _analyze_alternation(
                [
                    _analyze_item("LITERAL", code_point)
                    for code_point in range(argument[0], argument[1] + 1)
                ]
            )
        case "IN" if len(argument) <= MAX_CLASS_SIZE:
            return _analyze_alternation(
                [_analyze_item(member.name, value) for member, value in argument]
            )
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case "SUBPATTERN":
            return _analyze_sequence(argument[-1])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            return _analyze_repetition(*argument)
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return _RegexInfo({""})
    return _RegexInfo(None)


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    is_exact = all(branch.strings is not None for branch in branches)
    strings = (
        set().union(*(branch.strings for branch in branches)) if is_exact else None
    )
    return _RegexInfo(strings, _or_queries(branch.query for branch in branches))


def _analyze_repetition(
    min_count: int, max_count: int, body: Iterable[tuple[Any, Any]]
) -> _RegexInfo:
    # Three repetitions already produce every trigram that further repetitions could.
    if max_count <= 3:
        return _analyze_alternation(
            [
                _analyze_sequence(list(body) * count)
                for count in range(min_count, max_count + 1)
            ]
        )
    return _RegexInfo(None, _analyze_sequence(list(body) * min(min_count, 3)).query)
