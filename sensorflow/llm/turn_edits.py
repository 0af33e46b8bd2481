"""The cheapest edits that give a conversation alternating roles, as a shortest path.

Kept turns must read ``s?(ua)+`` by the initials of their roles, or nothing may be left. A
path's place is the number of turns read and one of four states: nothing kept yet, a system
turn kept, an answer due, or a question and its answer done. Costs to the end are kept as
the four states' costs less the least of them. Few such vectors occur, so that each step is
worked out once and then looked up.
"""

from __future__ import annotations

from functools import lru_cache

NOTHING, SYSTEM, ANSWER_DUE, DONE = range(4)
KEEP, REROLE, DELETE, INSERT, TRUNCATED_KEPT = 0, 1, 2, 5, 5

# A turn's code: the initial of its role, and its faults.
INITIALS = {"u": 0, "a": 1, "s": 2}
OTHER, TRUNCATED, BLANK, DUPLICATE = 3, 4, 8, 16

# The state after an inserted turn, and the role that each state waits for.
AFTER_INSERT = (ANSWER_DUE, ANSWER_DUE, DONE, ANSWER_DUE)
WANTED = ("user", "user", "assistant", "user")

Costs = tuple[int, int, int, int]
# Costs after the last turn: an answer or a question and an answer may have to be inserted.
AT_END: Costs = (0, 2 * INSERT, INSERT, 0)


def choices(state: int, code: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of each way to use up a turn in a state."""
    found = [("D", DELETE, state)]
    if not code & (BLANK | DUPLICATE):
        extra = TRUNCATED_KEPT if code & TRUNCATED else 0
        initial = code & 3
        if initial == INITIALS["s"] and state == NOTHING:
            found.append(("K", KEEP + extra, SYSTEM))
        kept = initial == INITIALS[WANTED[state][0]]
        found.append(("K", KEEP + extra, AFTER_INSERT[state]) if kept else ("R", REROLE + extra, AFTER_INSERT[state]))
    return found


def costs_from(code: int, after: Costs) -> list[int]:
    """Costs to the end before a turn, inserts before it included."""
    costs = [min(cost + after[then] for _, cost, then in choices(state, code)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[AFTER_INSERT[state]]) for state, cost in enumerate(costs)]
    return costs


@lru_cache(maxsize=None)
def costs_before(code: int, after: Costs) -> Costs:
    """Costs to the end before a turn, without the part that all states share."""
    costs = costs_from(code, after)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def step(state: int, code: int, after: Costs) -> tuple[str, int, int]:
    """(edits up to and with this turn, their cost, next state): the cheapest, then least by ASCII."""
    costs = costs_from(code, after)
    edits, spent = "", 0
    while True:
        best = sorted(option for option in choices(state, code) if option[1] + after[option[2]] == costs[state])
        insert = INSERT + costs[AFTER_INSERT[state]] == costs[state]
        if best and not (insert and best[0][0] > "I"):
            edit, cost, then = best[0]
            return edits + edit, spent + cost, then
        edits, spent, state = edits + "I", spent + INSERT, AFTER_INSERT[state]


def costs_at_start(codes: bytes, at_end: Costs, earlier: tuple[Costs, Costs] | None = None) -> Costs:
    """Costs before the first turn of a piece, from those after its last.

    `earlier` are the costs after and before the piece of an earlier run. Once both runs'
    costs differ by a constant only, the earlier result holds for the rest too.
    """
    now, then = at_end, earlier[0] if earlier else None
    for code in reversed(codes):
        if now == then:
            return earlier[1]
        now = costs_before(code, now)
        if then is not None:
            then = costs_before(code, then)
    return now


def trace(codes: bytes, state: int, at_end: Costs) -> tuple[list[str], int, int]:
    """(edits for each turn, their cost, state after the last turn) from the costs after the piece."""
    after = [at_end]
    for code in reversed(codes[1:]):
        after.append(costs_before(code, after[-1]))
    edits, total = [], 0
    for code in codes:
        edit, cost, state = step(state, code, after.pop())
        edits.append(edit)
        total += cost
    return edits, total, state


def closing_lines(state: int) -> list[str]:
    """The lines of the turns to insert after the last one."""
    lines = []
    for _ in range(AT_END[state] // INSERT):
        lines.append(f"{WANTED[state]}:")
        state = AFTER_INSERT[state]
    return lines


def repaired(edits: list[str], roles: list[str], texts: list[str], state: int) -> list[str]:
    """``role:text`` of the turns that the edits leave or insert, from a state on."""
    lines = []
    for edit, role, text in zip(edits, roles, texts, strict=True):
        for letter in edit:
            if letter == "D":
                continue
            system = letter == "K" and state == NOTHING and role[0] == "s"
            wanted = WANTED[state]
            state = SYSTEM if system else AFTER_INSERT[state]
            lines.append(f"{wanted}:" if letter == "I" else f"{role if letter == 'K' else wanted}:{text}")
    return lines
