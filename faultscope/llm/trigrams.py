"""Trigrams that every match of a regular expression must hold.

A requirement is a set of alternatives, each a set of lower-case trigrams that all
occur in a matching text in either case; the alternative without trigrams, ``ANY``,
demands nothing.  Where an expression allows too many texts to list them, less is
demanded, never more, so no match is lost.
"""

from __future__ import annotations

from re import _constants as kind, _parser as syntax

ANY = frozenset({frozenset()})
MOST = 64           # texts or alternatives followed at once
MOST_LETTERS = 10   # of a character class that is spelled out


def _least(alternatives) -> frozenset:
    """Without alternatives that demand more than another one does."""
    found = set(alternatives)
    return frozenset(a for a in found if not any(b < a for b in found))


def _both(a: frozenset, b: frozenset) -> frozenset:
    return _least(x | y for x in a for y in b) if len(a) * len(b) <= MOST else min(a, b, key=len)


def _of_texts(texts: set[str]) -> frozenset:
    return _least(frozenset(text[k:k + 3] for k in range(len(text) - 2)) for text in texts)


def _letters(items: list) -> set[str] | None:
    """The lower-case letters of a character class, if they are few."""
    found: set[str] = set()
    for op, value in items:
        if op is kind.LITERAL:
            found.add(chr(value).lower())
        elif op is kind.RANGE and value[1] - value[0] < MOST_LETTERS:
            found |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
        else:
            return None
    return found if len(found) <= MOST_LETTERS else None


def _part(op, value) -> tuple[set[str] | None, frozenset]:
    """The texts one part of an expression matches, None if they can't be listed,
    and what it demands."""
    if op is kind.LITERAL:
        return {chr(value).lower()}, ANY
    if op is kind.IN:
        return _letters(value), ANY
    if op is kind.SUBPATTERN:
        return _sequence(value[3])
    if op in (kind.AT, kind.ASSERT, kind.ASSERT_NOT):      # these take no text
        return {""}, ANY
    if op is kind.BRANCH:
        texts, demands = zip(*map(_sequence, value[1]))
        return None if None in texts else set().union(*texts), _least(a for d in demands for a in d)
    if op in (kind.MAX_REPEAT, kind.MIN_REPEAT, kind.POSSESSIVE_REPEAT):
        low, high, inner = value
        texts, demand = _sequence(inner)
        if high == 1 and texts is not None:
            return texts | ({""} if low == 0 else set()), ANY if low == 0 else demand
        return None, demand if low else ANY
    return None, ANY


def _sequence(parts) -> tuple[set[str] | None, frozenset]:
    texts, demand, listed = {""}, ANY, True
    for op, value in parts:
        more, inner = _part(op, value)
        if more is not None and len(texts) * len(more) <= MOST:
            texts = {a + b for a in texts for b in more}
        else:
            demand = _both(_both(demand, _of_texts(texts)), inner)
            texts, listed = more or {""}, False
    return texts if listed else None, _both(demand, _of_texts(texts))


def mandatory_trigrams(pattern: str) -> list[list[str]]:
    """Alternatives of trigrams of which any match of ``pattern`` holds one whole;
    an empty list if the pattern demands none."""
    demand = _sequence(syntax.parse(pattern))[1]
    return [] if demand == ANY else sorted(sorted(a) for a in demand)
