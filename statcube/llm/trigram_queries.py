"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). ASCII letters
are lowercased, so one index serves both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

# A subpattern that matches more strings than this is treated as a wildcard.
_MAX_STRINGS = 16


@dataclass(frozen=True)
class Query:
    """A boolean query over trigrams and subqueries: AND if `needs_all`, otherwise OR."""

    needs_all: bool
    parts: frozenset[Query | str]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams for p in self.parts)
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match of `pattern` (under `re.ASCII`).

    Returns `MATCH_ALL` if the pattern has no required trigrams.
    """
    return _as_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))


def _analyze_sequence(items: Iterable[tuple]) -> set[str] | Query:
    """Return the exact set of strings that a sequence matches if it is small, otherwise a query."""
    required, exact_strings = [], {""}
    for item in items:
        result = _analyze_item(*item)
        if isinstance(result, Query):
            required += [_as_query(exact_strings), result]
            exact_strings = {""}
        elif len(exact_strings) * len(result) > _MAX_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in result
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_item(opcode, argument) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL:
            return {_fold_ascii_case(argument)}
        case syntax.RANGE if argument[1] - argument[0] < _MAX_STRINGS:
            return set(map(_fold_ascii_case, range(argument[0], argument[1] + 1)))
        case syntax.IN:
            return _analyze_alternation([_analyze_item(*member) for member in argument])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[3])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if min_repeats:
                return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
            return (
                _analyze_alternation([{""}, _analyze_sequence(body)])
                if max_repeats == 1
                else MATCH_ALL
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def _analyze_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if not any(isinstance(branch, Query) for branch in branches):
        strings = set().union(*branches)
        if len(strings) <= _MAX_STRINGS:
            return strings
    return _any_of(map(_as_query, branches))


def _as_query(found: set[str] | Query) -> Query:
    if isinstance(found, Query):
        return found
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in found
    )


def _all_of(clauses: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(clauses) - {MATCH_ALL})


def _any_of(clauses: Iterable[Query]) -> Query:
    clauses = frozenset(clauses)
    return MATCH_ALL if MATCH_ALL in clauses else Query(False, clauses)


def _fold_ascii_case(point: int) -> str:
    return chr(point).lower() if point < 128 else chr(point)
