"""Boolean trigram queries derived from regular expressions, and an index of text blocks.

A text can match an expression only if it holds the trigrams that every match must hold. Each
block of texts gets an inverted index from the trigrams in question to its texts; queries are
answered by intersecting and uniting those postings. An expression without mandatory trigrams
has the query ``None``: all texts are candidates.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser

import numpy as np

# Alternatives that a part of an expression may spell out before it counts as open.
MOST_ALTERNATIVES = 64


def _both(kind: str, parts: list) -> tuple | None:
    parts = [p for p in parts if p is not None] if kind == "and" else parts
    if not parts or None in parts:
        return None
    return parts[0] if len(parts) == 1 else (kind, *parts)


def _spelled(words: set[str]) -> tuple | str | None:
    """Query for texts that hold one of ``words``."""
    return _both("or", [_both("and", sorted({w[i : i + 3] for i in range(len(w) - 2)})) for w in sorted(words)])


def _item(code, value) -> tuple[set[str] | None, tuple | str | None]:
    """The strings that one part of an expression can match, if few, and else its query."""
    if code is op.LITERAL:
        return {chr(value).lower()}, None
    if code is op.IN and all(c is op.LITERAL for c, _ in value):
        return {chr(v).lower() for _, v in value}, None
    if code is op.AT:
        return {""}, None
    if code is op.SUBPATTERN:
        return _sequence(value[-1])
    if code is op.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        if all(words is not None for words, _ in parts):
            return set().union(*(words for words, _ in parts)), None
        return None, _both("or", [query if words is None else _spelled(words) for words, query in parts])
    if code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, inner = value
        words, query = _sequence(inner)
        if words is not None and most == 1:
            return words | ({""} if least == 0 else set()), None
        return None, None if least == 0 else query if words is None else _spelled(words)
    return None, None


def _sequence(parts) -> tuple[set[str] | None, tuple | str | None]:
    run, queries, whole = {""}, [], True
    for code, value in parts:
        words, query = _item(code, value)
        if words is not None and len(run) * len(words) <= MOST_ALTERNATIVES:
            run = {a + b for a, b in product(run, words)}
            continue
        queries += [_spelled(run), query if words is None else None]
        run, whole = (words if words is not None and len(words) <= MOST_ALTERNATIVES else {""}), False
    return (run, None) if whole else (None, _both("and", [*queries, _spelled(run)]))


def trigram_query(pattern: str) -> tuple | str | None:
    """Trigrams (lower case) that any match of ``pattern`` holds, joined by ``and`` and ``or``."""
    words, query = _sequence(_parser.parse(pattern))
    return query if words is None else _spelled(words)


def _mentioned(query) -> set[str]:
    if query is None or isinstance(query, str):
        return {query} - {None}
    return set().union(*map(_mentioned, query[1:]))


class TrigramIndex:
    """Answers a fixed set of trigram queries over blocks of UTF-8 texts."""

    def __init__(self, queries: list):
        self.queries = queries
        grams = {g: g.encode() for q in queries for g in _mentioned(q)}
        # Only trigrams of single-byte characters are looked up; others count as present.
        self.codes = {g: int.from_bytes(b, "big") for g, b in grams.items() if len(b) == 3}
        self.sorted_codes = np.array(sorted(self.codes.values()), np.int32)
        self.wanted = np.zeros(1 << 24, bool)
        self.wanted[self.sorted_codes] = True

    def candidates(self, texts: list[bytes]) -> list[np.ndarray]:
        """For each query, which of ``texts`` may match."""
        block = np.frombuffer(b"\0\0".join(texts).lower() + b"\0\0", np.uint8).astype(np.int32)
        codes = (block[:-2] << 16) | (block[1:-1] << 8) | block[2:]
        places = np.flatnonzero(self.wanted[codes])
        starts = np.cumsum([0, *(len(t) + 2 for t in texts[:-1])])
        postings = np.zeros((len(self.sorted_codes), len(texts)), bool)
        postings[np.searchsorted(self.sorted_codes, codes[places]), np.searchsorted(starts, places, "right") - 1] = True

        def holds(query) -> np.ndarray:
            if query is None or isinstance(query, str) and query not in self.codes:
                return np.ones(len(texts), bool)
            if isinstance(query, str):
                return postings[np.searchsorted(self.sorted_codes, self.codes[query])]
            return (np.logical_and if query[0] == "and" else np.logical_or).reduce([holds(q) for q in query[1:]])

        return [holds(query) for query in self.queries]
