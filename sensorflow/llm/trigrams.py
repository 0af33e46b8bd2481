"""Boolean trigram queries of regular expressions, in the manner of a code search index.

A query is a list of alternatives, each a set of trigrams that a text with a match has to
hold, all in lower case. An alternative without trigrams asks for nothing: any text may match.
"""

from __future__ import annotations

import re._constants as kinds
import re._parser as patterns
from itertools import product

# Spelled-out texts of one part of a pattern; past this, only trigrams found so far count.
MOST_TEXTS = 64

Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def both(a: Query, b: Query) -> Query:
    return simplest({x | y for x, y in product(a, b)})


def simplest(alternatives: set[frozenset[str]]) -> Query:
    """Leave out alternatives that ask for more than another one; give up on very long queries."""
    least = {a for a in alternatives if not any(b < a for b in alternatives)}
    return frozenset(least) if len(least) <= MOST_TEXTS else ANYTHING


def spelled(texts: set[str]) -> Query:
    return simplest({trigrams(t) for t in texts})


def texts_of(kind: object, value: object) -> set[str] | None:
    """All texts that one element can match, in lower case, or None if they are too many to spell."""
    if kind is kinds.LITERAL:
        return {chr(value).lower()}
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is kinds.AT:
        return {""}
    if kind is kinds.SUBPATTERN:
        return sequence_texts(value[-1])
    if kind is kinds.BRANCH:
        found = [sequence_texts(part) for part in value[1]]
        return None if None in found else limited(set().union(*found))
    if kind is kinds.MAX_REPEAT and value[1] <= 3:
        one = sequence_texts(value[2])
        if one is not None:
            return limited({"".join(t) for n in range(value[0], value[1] + 1) for t in product(one, repeat=n)})
    return None


def limited(texts: set[str]) -> set[str] | None:
    return texts if len(texts) <= MOST_TEXTS else None


def sequence_texts(elements: list) -> set[str] | None:
    done = {""}
    for kind, value in elements:
        found = texts_of(kind, value)
        done = None if found is None else limited({a + b for a, b in product(done, found)})
        if done is None:
            return None
    return done


def sequence_query(elements: list) -> Query:
    """What a run of elements asks for: spelled-out stretches, and the queries of the parts between."""
    query, stretch = ANYTHING, {""}
    for kind, value in elements:
        found = texts_of(kind, value)
        longer = None if found is None else limited({a + b for a, b in product(stretch, found)})
        if longer is not None:
            stretch = longer
            continue
        query = both(query, spelled(stretch))
        stretch = found or {""}
        if found is None and kind is kinds.SUBPATTERN:
            query = both(query, sequence_query(value[-1]))
        elif found is None and kind is kinds.BRANCH:
            query = both(query, simplest(set().union(*(sequence_query(part) for part in value[1]))))
        elif found is None and kind is kinds.MAX_REPEAT and value[0] > 0:
            query = both(query, sequence_query(value[2]))
    return both(query, spelled(stretch))


def trigram_query(pattern: str) -> list[list[str]]:
    """The alternatives of a pattern's query, sorted; [[]] if it has no mandatory trigrams."""
    return sorted(sorted(alternative) for alternative in sequence_query(patterns.parse(pattern)))
