"""Runs of repeated words and repairs of conversations by the plainest search."""

from __future__ import annotations

import hashlib
import re

EXPECTED = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def repeated_runs(text: str | None) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, by trying every period at every word."""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    best: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                best.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in best.items())


def cheapest_repair(turns: list[tuple[int | None, str | None, str | None]]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, hash) from all ways to edit, kept by last role."""
    rows = sorted((n is not None, n or 0, " " if r is None else r, " " if t is None else t) for n, r, t in turns)
    faults, seen = [], set()
    for *_, role, text in rows:
        kept = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen else "" if kept[-1] in ".!?" else "truncated")
        seen.add((role, text))

    def add(ways: dict, role: str, way: tuple) -> None:
        ways[role] = min(way, ways.get(role, way))

    def with_inserts(ways: dict) -> dict:
        for _ in range(3):
            for last, (cost, audit, lines) in list(ways.items()):
                for role in ("user", "assistant"):
                    if (last, role[0]) in EXPECTED:
                        add(ways, role[0], (cost + 5, audit + "I", (*lines, f"{role}:")))
        return ways

    ways = with_inserts({"": (0, "", ())})
    for (*_, role, text), fault in zip(rows, faults, strict=True):
        after: dict = {}
        for last, (cost, audit, lines) in ways.items():
            add(after, last, (cost + 2, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            paid = cost + (5 if fault else 0)
            for letter, new, price in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                if (last, new[:1]) in EXPECTED:
                    add(after, new[0], (paid + price, audit + letter, (*lines, f"{new}:{text}")))
        ways = with_inserts(after)
    cost, audit, lines = min(ways[last] for last in ("", "a") if last in ways)
    numbers = {n for known, n, *_ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [role[:1] for *_, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
