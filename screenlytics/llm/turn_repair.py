"""Cheapest repair of damaged conversations, by an auction algorithm for shortest paths.

A conversation should be a system turn or none, then user and assistant turns in pairs. Each row
can be kept, given another role or deleted, and empty turns can be inserted. The ways to do so
are paths through a lattice of places in the conversation and of roles written last. Every node
has a price, its distance from the end: a path from the node is extended over the arc that
its price affords, and is contracted, raising a price, where no arc is. Nodes are settled from the
end backwards, so that each auction ends at the next row. Arcs whose cost is the difference of
their nodes' prices lie on cheapest paths; of these the trace takes the edits that come first in the alphabet.

Conversations are cut into pieces of bounded size. Those of a conversation that needs several
are priced apart, once for every role that may follow them, and then joined in order.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PIECE, BYTES_PER_PIECE = 1000, 1 << 22
WHITE = " \t\n\v\f\r"

# Nodes at each place: nothing written yet, or the initial of the role written last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NODES = range(4)
NEXT_ROLE = (USER, USER, ASSISTANT, USER)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
RIGHT_PAIRS = ("su", "ua", "au")
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# What each node costs at the end of a conversation, by inserting what is missing.
END = (0, 2 * INSERT, INSERT, 0)
# More than any two nodes' prices at one place can differ by.
FAR = 64

PIECE_SCHEMA = "conv_id long, piece long, is_open boolean, low long, high long, turns long, roles array<string>, texts array<string>"
COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
REPAIRED_SCHEMA = (
    f"conv_id long, piece long, is_open boolean, low long, high long, turns long, {', '.join(f'{c} long' for c in COUNTS)}, "
    "first_role string, last_role string, audit string, roles array<string>, texts array<string>"
)
REPORT_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@functools.cache
def arcs(row: str, node: int) -> tuple[tuple[str, int, bool, int], ...]:
    """The edits possible before a row, in alphabetical order: letter, cost, whether the row is used up, next node.

    A row is the initial of its role, in upper case if its text is truncated, or ``-`` if it must go.
    """
    right = NEXT_ROLE[node]
    found = [("D", DELETE, True, node), ("I", INSERT, False, right)]
    if row != "-":
        role, extra = INITIALS.get(row.lower()), TRUNCATED * row.isupper()
        if role == right or (role == SYSTEM and node == NOTHING):
            found.append(("K", extra, True, role))
        if role != right:
            found.append(("R", REROLE + extra, True, right))
    return tuple(found)


def settle(row: str, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """Prices of the nodes before a row, from those behind it, by an auction from each node."""
    prices = [min(ahead)] * len(NODES)  # no node can cost less
    for origin in NODES:
        path = [origin]
        while True:
            node = path[-1]
            price, stays, then = min((cost + (ahead if used else prices)[then], not used, then) for _, cost, used, then in arcs(row, node))
            if prices[node] < price:
                prices[node] = price
                if len(path) > 1:
                    path.pop()
            elif not stays:
                break
            else:
                path.append(then)
    return tuple(prices)


@functools.lru_cache(maxsize=50_000)
def prices(rows: str, end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Prices of all nodes of a piece, given those behind it."""
    found = [end]
    for row in reversed(rows):
        found.append(settle(row, found[-1]))
    return found[::-1]


@functools.lru_cache(maxsize=50_000)
def trace(rows: str, end: tuple[int, ...], node: int) -> tuple[str, tuple[int, ...], int]:
    """The first in the alphabet of the cheapest edits from ``node`` on: letters, the node after each, and the last node."""
    letters, nodes, place, known = [], [], 0, prices(rows, end)
    while place < len(rows):
        for letter, cost, used, then in arcs(rows[place], node):
            if cost + known[place + used][then] == known[place][node]:
                letters.append(letter)
                nodes.append(then)
                place, node = place + used, then
                break
    return "".join(letters), tuple(nodes), node


def _row_codes(roles: list[str], texts: list[str], again: set[int]) -> tuple[str, int, int]:
    """One letter for each row of a piece, and how many are blank and repeated."""
    codes, seen, blank, repeated = [], set(), 0, 0
    for place, said in enumerate(zip(roles, texts)):
        text = said[1].strip(WHITE)
        initial = said[0][:1] if said[0][:1] in INITIALS else "x"
        if not text:
            blank += 1
            codes.append("-")
        elif said in seen or place in again:
            repeated += 1
            codes.append("-")
        else:
            codes.append(initial if text[-1] in ".!?" else initial.upper())
        seen.add(said)
    return "".join(codes), blank, repeated


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "array<string>": pa.list_(pa.string()), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _over_rows(df: DataFrame, change: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, at_once: int = 200) -> DataFrame:
    """Pass the rows of each task through ``change``, in order and a few at a time."""

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, out = _arrow_schema(schema), []
        rows = (row for b in batches for at in range(0, b.num_rows, at_once) for row in zip(*(c.to_pylist() for c in b.slice(at, at_once).columns)))
        for row in change(rows):
            out.append(row)
            if len(out) == at_once:
                yield _batch(out, arrow)
                out = []
        yield _batch(out, arrow)

    return df.mapInArrow(changed, schema)


def _cut(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Pieces of the conversations in one task. The first and last of a task may go on in others."""
    number = TaskContext.get().partitionId() << 40
    held, before = None, None
    for conv_id, same in groupby(rows, lambda row: row[0]):
        if held:
            yield (*held[:2], held[2] or before is None, *held[3:])
            before = held[0]
        held, size, last_turn = None, 0, None
        for _, turn, role, text in same:
            if held and (len(held[6]) == ROWS_PER_PIECE or size + len(text) > BYTES_PER_PIECE):
                yield (*held[:2], True, *held[3:])
                held, size = (conv_id, number, True, None, None, 0, [], []), 0
                number += 1
            elif not held:
                held = (conv_id, number, False, None, None, 0, [], [])
                number += 1
            _, piece, is_open, low, high, turns, roles, texts = held
            if turn is not None:  # turns come in ascending order
                low, high, turns, last_turn = turn if low is None else low, turn, turns + (turn != last_turn), turn
            roles.append(role)
            texts.append(text)
            size += len(text)
            held = (conv_id, piece, is_open, low, high, turns, roles, texts)
    if held:
        yield (*held[:2], True, *held[3:])


def _repair(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repair pieces, each with its repeated rows, the prices behind it and the node before it."""
    for conv_id, piece, is_open, low, high, turns, roles, texts, again, end, node, is_last in rows:
        codes, blank, repeated = _row_codes(roles, texts, set(again or ()))
        letters, nodes, last = trace(codes, tuple(end or END), node or NOTHING)
        illegal = sum(a[:1] + b[:1] not in RIGHT_PAIRS for a, b in zip(roles, roles[1:]))
        cost, place, said = 0, 0, []
        for letter, node in zip(letters, nodes):
            if letter == "I":
                cost += INSERT
                said.append((ROLES[node], ""))
                continue
            if letter == "D":
                cost += DELETE
            else:
                cost += REROLE * (letter == "R") + TRUNCATED * codes[place].isupper()
                said.append((roles[place] if letter == "K" else ROLES[node], texts[place]))
            place += 1
        while is_last and END[last]:
            last = NEXT_ROLE[last]
            letters, cost = letters + "I", cost + INSERT
            said.append((ROLES[last], ""))
        yield (
            conv_id, piece, is_open, low, high, turns, blank, repeated, sum(c.isupper() for c in codes), illegal, cost,
            roles[0][:1], roles[-1][:1], letters, [role for role, _ in said], [text for _, text in said],
        )


def _joined(pieces: DataFrame, again: DataFrame, scratch: str) -> DataFrame:
    """For pieces of longer conversations: the prices behind each, the node before it, and whether it is the last."""
    spark = pieces.sparkSession

    def coded(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, piece, roles, texts, again in rows:
            codes = _row_codes(roles, texts, set(again or ()))[0]
            apart = [prices(codes, tuple(FAR * (node != end) for node in NODES))[0] for end in NODES]
            yield conv_id, piece, codes, [price for one in apart for price in one]

    def priced(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, same in groupby(rows, lambda row: row[0]):
            end, is_last = list(END), True
            for _, piece, codes, apart in same:
                yield conv_id, piece, codes, end, is_last
                end = [min(end[e] + apart[len(NODES) * e + node] for e in NODES) for node in NODES]
                end, is_last = [price - min(end) for price in end], False

    def ended(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, piece, codes, end, is_last in rows:
            yield conv_id, piece, end, is_last, [trace(codes, tuple(end), node)[2] for node in NODES]

    def followed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, same in groupby(rows, lambda row: row[0]):
            node = NOTHING
            for _, piece, end, is_last, after in same:
                yield piece, end, node, is_last
                node = after[node]

    priced_apart = _over_rows(pieces.join(again, "piece", "left").select("conv_id", "piece", "roles", "texts", "again"), coded, "conv_id long, piece long, codes string, apart array<long>")
    backwards = priced_apart.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("piece"))
    ends = _over_rows(_over_rows(backwards, priced, "conv_id long, piece long, codes string, end array<long>, is_last boolean"), ended, "conv_id long, piece long, end array<long>, is_last boolean, after array<long>")
    _over_rows(ends.repartition("conv_id").sortWithinPartitions("conv_id", "piece"), followed, "piece long, end array<long>, node long, is_last boolean").write.parquet(f"{scratch}/joints")
    return spark.read.schema("piece long, end array<long>, node long, is_last boolean").parquet(f"{scratch}/joints")


def repair(turns: DataFrame, scratch: str) -> DataFrame:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text) at the least cost.

    Rows count in the order of turn (null first), then role and text. A row is blank if its
    text is only ASCII white space, else repeated if an earlier one has its role and text, else truncated if its
    text doesn't end with a full stop, exclamation or question mark. Deleting costs 2, a change of role to user or assistant
    1, an empty inserted turn 5, and a truncated row that stays 5; blank and repeated rows have to go. Null roles and texts count as a
    space. Of equally cheap repairs, the one whose edits (D, I, K for keep, R for role) come first in the alphabet is taken.

    Returns the repaired ``roles`` and ``texts`` with the ``audit`` of edits and counts of faults. A conversation has one
    row, or several in the order of ``piece`` if it is long. An empty table gives no rows; other columns
    are ignored. ``scratch`` is a shared folder for the steps.
    """
    spark = turns.sparkSession
    said = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *said)
    ordered = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    _over_rows(ordered, _cut, PIECE_SCHEMA).write.parquet(f"{scratch}/pieces")
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(f"{scratch}/pieces")
    parts = pieces.where("is_open")

    # Rows of longer conversations that repeat one of an earlier piece.
    entries = parts.select("conv_id", "piece", F.posexplode(F.arrays_zip("roles", "texts")).alias("place", "said"))
    entries = entries.select("conv_id", "piece", "place", F.sha2(F.to_json("said"), 256).alias("said"))
    firsts = entries.groupBy("conv_id", "said").agg(F.min("piece").alias("first"), F.max("piece").alias("last")).where("first < last").select("conv_id", "said", "first")
    entries.join(firsts, ["conv_id", "said"]).where("piece > first").groupBy("piece").agg(F.collect_set("place").alias("again")).write.parquet(f"{scratch}/again")
    again = spark.read.schema("piece long, again array<int>").parquet(f"{scratch}/again")

    whole = pieces.where("not is_open").select("*", F.lit(None).cast("array<int>").alias("again"), F.lit(None).cast("array<long>").alias("end"), F.lit(NOTHING).alias("node"), F.lit(True).alias("is_last"))
    joined = parts.join(again, "piece", "left").join(_joined(parts, again, scratch), "piece").select(whole.columns)
    return _over_rows(whole, _repair, REPAIRED_SCHEMA).unionByName(_over_rows(joined, _repair, REPAIRED_SCHEMA))


def _reported(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, same in groupby(rows, lambda row: row[0]):
        digest, lows, highs, turns, counts, audit, last, begun = hashlib.sha256(), [], [], 0, [0] * len(COUNTS), [], None, False
        for _, _, _, low, high, some_turns, *some_counts, first_role, last_role, letters, roles, texts in same:
            lows += [] if low is None else [low]
            highs += [] if high is None else [high]
            turns += some_turns
            counts = [a + b for a, b in zip(counts, some_counts)]
            counts[3] += last is not None and last + first_role not in RIGHT_PAIRS
            last = last_role
            audit.append(letters)
            for role, text in zip(roles, texts):
                digest.update(f"{chr(10) * begun}{role}:{text}".encode())
                begun = True
        gaps = max(highs) - min(lows) + 1 - turns if lows else 0
        yield conv_id, gaps, *counts, "".join(audit), digest.hexdigest()


def repair_report(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conv_id of ``conversations``: faults, cost and edits of its repair, and a digest of the result.

    gaps counts missing turn numbers between the least and the greatest; illegal counts neighbours whose roles
    don't follow each other. The digest is the SHA-256 of all repaired ``role:text``, joined by line breaks. Conversations
    of which no row is left have zeros, an empty audit and the digest of nothing.
    """
    parts = repaired.where("is_open").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    found = _over_rows(repaired.where("not is_open"), _reported, REPORT_SCHEMA).unionByName(_over_rows(parts, _reported, REPORT_SCHEMA))
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return ids.join(found, "conv_id", "left").select("conv_id", *(F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in found.columns[1:]))
