"""Repair of conversations, compared with a plain search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from screenlytics.llm import turn_repair
from screenlytics.llm.turn_repair import repair, repair_report

TURNS = "conv_id long, turn long, role string, text string, cost string"


def _expected(rows: list[tuple]) -> tuple:
    """Faults and the first of the cheapest repairs of one conversation's (turn, role, text), from every edit at every place."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not plain else "duplicate" if (role, text) in seen else "" if plain[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @functools.cache
    def best(i: int, last: str, inserted: int = 0) -> tuple:
        """Cost, edits and lines from row ``i`` on, after a turn of the role ``last``. More than two inserted turns in a row never pay."""
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else [(10**6, "", ())]
        add = lambda cost, letter, lines, rest: found.append((cost + rest[0], letter + rest[1], lines + rest[2]))
        right, name = ("a", "assistant") if last == "u" else ("u", "user")
        if inserted < 2:
            add(5, "I", (f"{name}:",), best(i, right, inserted + 1))
        if i < len(rows):
            _, role, text = rows[i]
            add(2, "D", (), best(i + 1, last))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                if role[:1] == right or (role[:1] == "s" and not last):
                    add(extra, "K", (f"{role}:{text}",), best(i + 1, role[:1]))
                add(1 + extra, "R", (f"{name}:{text}",), best(i + 1, right))
        return min(found)

    cost, audit, lines = best(0, "")
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    roles = [r[1] for r in rows]
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _conversations(seed: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    texts = ["Yes.", "No", "Why?", "", " \n", "Well.\t", "So!", "...and", "Hm é?", "日本。"]
    found = {}
    for i in range(120):
        turns = sorted(rng.sample(range(40), rng.randint(1, 12)))
        found[i] = [(t, rng.choice(["user", "assistant", "assistant", "user", "system", "tool"]), rng.choice(texts) + rng.choice(["", f"{t}."])) for t in turns]
    found[200] = [(None, "user", "A."), (None, "user", "A."), (3, " ", "B."), (3, "assistant", "C.")]
    found[201] = [(None, "system", "Only.")]
    return found


@pytest.mark.parametrize("rows_per_piece", [1000, 3])
def test_repairs_are_the_cheapest(spark, tmp_path, monkeypatch, rows_per_piece):
    monkeypatch.setattr(turn_repair, "ROWS_PER_PIECE", rows_per_piece)
    conversations = _conversations(rows_per_piece)
    rows = [(i, *turn, "x") for i, turns in conversations.items() for turn in turns]
    frame = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(i, i) for i in [*conversations, 999]], "conv_id long, audit long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(repair(frame, str(tmp_path)), ids).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {i: _expected(turns) for i, turns in conversations.items()} | {999: empty}


def test_null_cells_and_empty_tables(spark, tmp_path):
    frame = spark.createDataFrame([(1, 0, None, "Hi.", ""), (1, 1, "assistant", None, "")], TURNS)
    found = repair(frame, f"{tmp_path}/a").collect()
    assert [(r.audit, r.roles, r.texts, r.cost) for r in found] == [("DD", [], [], 4)]
    assert repair_report(repair(frame.limit(0), f"{tmp_path}/b"), frame.limit(0)).collect() == []


def test_a_long_conversation_is_joined_from_pieces(spark, tmp_path):
    turns = spark.range(20_000).selectExpr("7 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id div 4, if(id % 100 = 0, '', '.')) text")
    found = repair_report(repair(turns, str(tmp_path)), turns).first()
    assert (found.gaps, found.duplicate, found.truncated, len(found.audit)) == (0, 9_800, 200, 20_000)
