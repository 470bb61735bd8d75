"""Boolean trigram queries for regular expressions, and an inverted index to evaluate them.

Every text that matches a regex also satisfies its query, so the index may return false positives but never false
negatives. Both the index and the queries are ASCII case-insensitive. See Cox, "Regular expression matching with a
trigram index" (2012).
"""

import re
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starhatch.llm.arrays import distinct, owners
from starhatch.llm.blocks import flatten_utf8

SEGMENT_ROWS = 256
MAX_ALTERNATIVES = 32


class Query(NamedTuple):
    """An AND (``all``) or OR (``any``) of trigrams and subqueries."""

    operator: str
    operands: frozenset["Query | bytes"]


MATCH_ALL = Query("all", frozenset())


class _RegexInfo(NamedTuple):
    """Analysis of a subexpression: the set of strings it can match if that set is small, otherwise a query."""

    strings: frozenset[bytes] | None = None
    query: Query = MATCH_ALL

    def as_query(self) -> Query:
        if self.strings is None:
            return self.query
        return _or_query(
            [
                _and_query([text[i : i + 3] for i in range(len(text) - 2)])
                for text in self.strings
            ]
        )


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required."""
    if not pattern.flags & re.ASCII:
        raise ValueError(
            "the index folds only ASCII case, so the pattern needs re.ASCII"
        )
    return _analyze_sequence(syntax.parse(pattern.pattern, pattern.flags)).as_query()


class TrigramIndex:
    """Inverted index over a segment of up to ``SEGMENT_ROWS`` texts, stored as sorted, packed (trigram, row) pairs."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_utf8(texts)
        lowercased = np.frombuffer(data.tobytes().lower(), np.uint8).astype(np.uint32)
        row_ids = owners(offsets, np.uint8)
        entries = (
            lowercased[:-2] << 24
            | lowercased[1:-1] << 16
            | lowercased[2:] << 8
            | row_ids[2:]
        )
        self._entries = distinct(entries[row_ids[:-2] == row_ids[2:]])
        self._rows = frozenset(range(len(texts)))

    def candidates(self, query: Query | bytes) -> frozenset[int]:
        """Return the ids of the rows that satisfy a query or contain a given trigram."""
        if isinstance(query, bytes):
            lower_bound = np.uint32(int.from_bytes(query, "big") << 8)
            postings = self._entries[
                self._entries.searchsorted(lower_bound) : self._entries.searchsorted(
                    lower_bound | 255, "right"
                )
            ]
            return frozenset((postings & 255).tolist())
        if query.operator == "any":
            return frozenset().union(*map(self.candidates, query.operands))
        return reduce(
            lambda acc, operand: acc and acc & self.candidates(operand),
            query.operands,
            self._rows,
        )


def _and_query(operands: list[Query | bytes]) -> Query:
    merged: set[Query | bytes] = set()
    for operand in operands:
        merged |= (
            operand.operands
            if isinstance(operand, Query) and operand.operator == "all"
            else {operand}
        )
    return Query("all", frozenset(merged))


def _or_query(operands: list[Query]) -> Query:
    if MATCH_ALL in operands:
        return MATCH_ALL
    return operands[0] if len(operands) == 1 else Query("any", frozenset(operands))


def _analyze_sequence(nodes: syntax.SubPattern) -> _RegexInfo:
    """Take the cross product of adjacent nodes' strings, up to ``MAX_ALTERNATIVES`` per run, and AND the runs."""
    clauses, strings = [], frozenset([b""])
    for info in (_analyze_node(opcode, argument) for opcode, argument in nodes):
        if (
            info.strings is not None
            and len(strings) * len(info.strings) <= MAX_ALTERNATIVES
        ):
            strings = frozenset(
                left + right for left in strings for right in info.strings
            )
        else:
            clauses += [_RegexInfo(strings).as_query(), info.query]
            strings = info.strings or frozenset([b""])
    return (
        _RegexInfo(None, _and_query([*clauses, _RegexInfo(strings).as_query()]))
        if clauses
        else _RegexInfo(strings)
    )


def _analyze_node(opcode: int, argument: object) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_character_class([argument])
        case syntax.IN if all(
            kind in (syntax.LITERAL, syntax.RANGE) for kind, _ in argument
        ):
            ranges = [
                value if kind is syntax.RANGE else (value, value)
                for kind, value in argument
            ]
            return _analyze_character_class(
                [
                    code_point
                    for first, last in ranges
                    for code_point in range(first, last + 1)
                ]
            )
        case syntax.SUBPATTERN if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _RegexInfo(frozenset([b""]))
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation(
                    [_analyze_sequence(body), _RegexInfo(frozenset([b""]))]
                )
            return _RegexInfo(
                None, _analyze_sequence(list(body) * min(min_repeats, 3)).as_query()
            )
    return _RegexInfo()


def _analyze_character_class(code_points: list[int]) -> _RegexInfo:
    strings = frozenset(
        chr(code_point).encode("utf-8", "surrogatepass").lower()
        for code_point in code_points
    )
    return _RegexInfo(strings if len(strings) <= MAX_ALTERNATIVES else None)


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(branch.strings is not None for branch in branches):
        return _RegexInfo(frozenset().union(*(branch.strings for branch in branches)))
    return _RegexInfo(None, _or_query([branch.as_query() for branch in branches]))
