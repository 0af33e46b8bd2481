"""Repair of conversations whose turns were lost, emptied, cut off, repeated or mislabelled.

The cheapest edits are a shortest path over the turns (see turn_edits). A conversation of any
length is solved in pieces that run at once: every piece starts from a guess of the costs
after it. A piece whose guess was wrong by more than a constant runs again, until no costs
change. The states between pieces, which say where the edits are traced from, settle alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.tables import written
from sensorflow.llm.turn_edits import (
    AT_END, BLANK, DONE, DUPLICATE, INITIALS, INSERT, NOTHING, OTHER, TRUNCATED, closing_lines, costs_at_start, repaired, trace,
)

PIECE_TURNS = 20_000
PIECE_BYTES = 1 << 20
SPACE = " \t\n\v\f\r"
# Neighbouring initials that a sound conversation may hold: su, ua, au.
SOUND = frozenset([(INITIALS["s"], INITIALS["u"]), (INITIALS["u"], INITIALS["a"]), (INITIALS["a"], INITIALS["u"])])

# A piece: its place, what must be known of its turn numbers, and its turns' codes (see turn_edits) and contents.
PIECE = {
    "piece": "bigint", "low": "bigint", "high": "bigint", "turns": "bigint", "codes": "binary",
    "roles": "array<string>", "texts": "array<string>", "digests": "array<binary>",
}
# A piece with its edits, the state after it, and the lines of the repaired conversation.
EDITED = {
    "piece": "bigint", "low": "bigint", "high": "bigint", "turns": "bigint", "codes": "binary",
    "cost": "bigint", "audit": "string", "state": "int", "lines": "string",
}
RESULT = {
    "gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint",
    "cost": "bigint", "audit": "string", "repaired_sha256": "string",
}
ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string(),
    "array<string>": pa.list_(pa.string()), "array<binary>": pa.list_(pa.binary()), "array<int>": pa.list_(pa.int32()),
}


def map_rows(df: DataFrame, make: Callable[[Iterator[dict]], Iterable[dict]], added: dict[str, str]) -> DataFrame:
    """conv_id and the columns `added` of the rows that `make` yields from each partition's rows in order."""
    schema = ", ".join(f"{name} {kind}" for name, kind in [("conv_id", dict(df.dtypes)["conv_id"]), *added.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key: list[pa.DataType] = []

        def rows() -> Iterator[dict]:
            for batch in batches:
                key[:] = [batch.schema.field("conv_id").type]
                few = max(1, batch.num_rows * PIECE_BYTES // max(1, batch.nbytes))
                for at in range(0, batch.num_rows, few):
                    yield from batch.slice(at, few).to_pylist()

        def packed(ready: list[dict]) -> pa.RecordBatch:
            kinds = [("conv_id", key[0]), *((name, ARROW[kind]) for name, kind in added.items())]
            return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in ready], t) for n, t in kinds], names=[n for n, _ in kinds])

        ready, turns = [], 0
        for row in make(rows()):
            ready.append(row)
            turns += len(row.get("codes") or b"") + 1
            if turns >= PIECE_TURNS or row.get("texts") or row.get("lines"):
                yield packed(ready)
                ready, turns = [], 0
        if ready:
            yield packed(ready)

    return df.mapInArrow(run, schema)


def cut_pieces(rows: Iterator[dict], most: int) -> Iterator[dict]:
    """The pieces, of `most` turns at most, of a partition of sorted turns.

    whole marks a conversation in one piece that lies between two others.
    """
    place = TaskContext.get().partitionId() << 33
    piece: dict = {}
    seen: set[bytes] = set()
    for row in rows:
        other = bool(piece) and piece["conv_id"] != row["conv_id"]
        if other or not piece or len(piece["codes"]) >= most or piece["bytes"] >= PIECE_BYTES:
            if piece:
                piece["whole"] &= other
                yield piece
            place, seen = place + 1, set()
            piece = {"conv_id": row["conv_id"], "piece": place, "low": None, "high": None, "turns": 0, "codes": bytearray()}
            piece |= {"roles": [], "texts": [], "digests": [], "bytes": 0, "whole": other}
        turn, role, text = row["turn"], row["role"], row["text"]
        if turn is not None and turn != piece["high"]:
            piece |= {"turns": piece["turns"] + 1, "low": turn if piece["low"] is None else piece["low"], "high": turn}
        code, digest = INITIALS.get(role[:1], OTHER), b""
        if kept := text.rstrip(SPACE):
            digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
            if digest in seen:
                code, digest = code | DUPLICATE, b""
            elif kept[-1] not in ".!?":
                code |= TRUNCATED
            seen.add(digest)
        else:
            code |= BLANK
        piece["codes"].append(code)
        piece["roles"].append(role)
        piece["texts"].append(text)
        piece["digests"].append(digest)
        piece["bytes"] += len(role) + len(text)
    if piece:
        yield piece | {"whole": False}


def with_edits(piece: dict) -> dict:
    """The piece with its edits, from the state before it and the costs after it."""
    edits, cost, state = trace(piece["codes"], piece["state"], tuple(piece["at_end"]))
    lines = repaired(edits, piece["roles"], piece["texts"], piece["state"])
    return piece | {"cost": cost, "audit": "".join(edits), "state": state, "lines": "\n".join(lines), "texts": None}


def whole_result(pieces: Iterable[dict]) -> dict:
    """The result of one conversation from its edited pieces in order, read one at a time."""
    low = high = last = None
    counts = dict.fromkeys(["turns", "blank", "duplicate", "truncated", "illegal", "cost"], 0)
    audit, digest, begun, state = [], hashlib.sha256(), False, NOTHING

    def add(lines: str) -> None:
        nonlocal begun
        if lines:
            digest.update((("\n" if begun else "") + lines).encode("utf-8", "replace"))
            begun = True

    for piece in pieces:
        codes = piece["codes"]
        if piece["low"] is not None:
            counts["turns"] += piece["turns"] - (piece["low"] == high)
            low, high = piece["low"] if low is None else low, piece["high"]
        initials = [code & 3 for code in codes]
        counts["illegal"] += sum(pair not in SOUND for pair in pairwise(initials if last is None else [last, *initials]))
        last = initials[-1]
        for name, flag in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED)):
            counts[name] += sum(code & flag > 0 for code in codes)
        counts["cost"] += piece["cost"]
        audit.append(piece["audit"])
        add(piece["lines"])
        state = piece["state"]
    closing = closing_lines(state)
    add("\n".join(closing))
    counts["cost"] += INSERT * len(closing)
    gaps = 0 if low is None else high - low + 1 - counts.pop("turns")
    return counts | {"conv_id": piece["conv_id"], "gaps": gaps, "audit": "".join(audit) + "I" * len(closing), "repaired_sha256": digest.hexdigest()}


def solve_or_cut(rows: Iterator[dict], most: int) -> Iterator[dict]:
    """The result of each conversation that lies whole in the partition, and the pieces of the others."""
    for piece in cut_pieces(rows, most):
        codes = bytes(piece["codes"])
        if piece["whole"]:
            yield whole_result([with_edits(piece | {"codes": codes, "state": NOTHING, "at_end": AT_END})])
        else:
            yield piece | {"codes": codes}


def codes_with_repeats(pieces: DataFrame) -> DataFrame:
    """The pieces' codes, with the turns marked whose role and text stand in an earlier piece of the conversation.

    Of each piece, one row for each distinct turn is moved, and none if the conversation has no other piece.
    """
    count = F.count("*").over(Window.partitionBy("conv_id"))
    several = pieces.select("conv_id", "piece", "digests", count.alias("n")).where("n > 1")
    turns = several.select("conv_id", "piece", F.posexplode("digests").alias("at", "digest")).where(F.length("digest") > 0)
    first = turns.groupBy("conv_id", "digest").agg(F.min("piece").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = turns.join(first, ["conv_id", "digest"]).where("piece > first").groupBy("conv_id", "piece").agg(F.collect_list("at").alias("repeats"))

    def mark(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            codes = bytearray(row["codes"])
            for at in row["repeats"] or ():
                codes[at] = codes[at] & ~TRUNCATED | DUPLICATE
            yield row | {"codes": bytes(codes)}

    joined = pieces.select("conv_id", "piece", "codes").join(repeats, ["conv_id", "piece"], "left")
    return written(map_rows(joined, mark, {"piece": "bigint", "codes": "binary"}), "piece-codes")


def settled(pieces: DataFrame, name: str, kind: str, first: Column, guess: Column, order: Column, run: Callable) -> DataFrame:
    """The pieces with the column `name`: what each is handed by the one before it in `order`.

    All pieces first run on a guess; run(row, given, earlier) says what a piece then hands on.
    Pieces that were given something else run again, until nothing changes. A piece whose turns
    must all be deleted hands on what it is given, and is passed over.
    """
    before = Window.partitionBy("conv_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    def hand_on(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            if row["given"] != row["due"]:
                earlier = None if row["given"] is None else (row["given"], row["handed"])
                row |= {"given": row["due"], "handed": run(row, row["due"], earlier)}
            yield row | {"passed_over": all(code & (BLANK | DUPLICATE) for code in row["codes"])}

    kept = {n: t for n, t in pieces.dtypes if n != "conv_id"}
    columns = kept | {"given": kind, "handed": kind, "passed_over": "boolean"}
    state = pieces.withColumns({"given": F.lit(None).cast(kind), "handed": F.lit(None).cast(kind), "due": guess})
    while True:
        state = written(map_rows(state, hand_on, columns), "piece-runs")
        handed = F.last(F.when(~F.col("passed_over"), F.col("handed")), ignorenulls=True).over(before)
        state = state.withColumn("due", F.coalesce(handed, first))
        if state.where("given != due").isEmpty():
            return state.select("conv_id", *kept, F.col("given").alias(name))


def join_pieces(pieces: DataFrame) -> DataFrame:
    """The results of the conversations that are cut into pieces."""

    def backward(row: dict, given: list[int], earlier: tuple | None) -> list[int]:
        pair = earlier and (tuple(earlier[0]), tuple(earlier[1]))
        return list(costs_at_start(row["codes"], tuple(given), pair))

    def forward(row: dict, given: int, _: tuple | None) -> int:
        return trace(row["codes"], given, tuple(row["at_end"]))[2]

    at_end = F.array(*map(F.lit, AT_END))
    costed = settled(codes_with_repeats(pieces), "at_end", "array<int>", at_end, at_end, F.desc("piece"), backward)
    placed = settled(costed, "state", "int", F.lit(NOTHING), F.lit(DONE), F.asc("piece"), forward)
    edited = map_rows(pieces.drop("codes", "digests").join(placed, ["conv_id", "piece"]), lambda rows: map(with_edits, rows), EDITED)
    ordered = edited.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return map_rows(ordered, lambda rows: (whole_result(group) for _, group in groupby(rows, itemgetter("conv_id"))), RESULT)


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """For each conversation of (conv_id, turn, role, text) its faults and its cheapest repair.

    Turns are taken by number, nulls first; equal numbers by role, then text. A null role or
    text counts as one space. A turn is blank, or a duplicate of an earlier one, or truncated
    if it doesn't end in ".", "!" or "?"; gaps counts missing numbers, illegal the neighbours
    other than system-user, user-assistant and assistant-user. audit has one letter for each
    edit: Keep, Rerole, Delete, Insert; of equally cheap repairs it is the least by ASCII.
    repaired_sha256 is the hash of the repaired conversation's ``role:text`` lines. An empty
    table gives no rows. Other columns are ignored. Long conversations are cut into pieces of
    piece_turns turns that are solved at once; only the hash reads their repaired lines one after another.
    """
    space = F.lit(" ")
    rows = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce(F.col("role").cast("string"), space).alias("role"),
        F.coalesce(F.col("text").cast("string"), space).alias("text"), F.monotonically_increasing_id().alias("row"),
    )
    # The row number parts even equal rows, so that no range is too long for a task.
    order = ["conv_id", "turn", "role", "text", "row"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
    solved = written(map_rows(ordered, lambda r: solve_or_cut(r, piece_turns), PIECE | RESULT), "conversations")
    pieces = solved.where("piece is not null").select("conv_id", *PIECE)
    return solved.where("piece is null").select("conv_id", *RESULT).union(join_pieces(pieces))
