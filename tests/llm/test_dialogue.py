"""Conversation repair against a search of all edits, on made-up chats."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from forecourt.llm import dialogue

WHITE = " \t\n\x0b\x0c\r"


def all_repairs(turns: list[tuple[str, str]], faults: str) -> tuple[int, str, str]:
    """Cost, edits and text of the best repair, by trying partial repairs in order of cost."""
    best = {(0, ""): [(0, "", ())]}
    form = re.compile("s?(ua)*u?|s")
    level = [(0, "", "", ())]
    done = []
    bound = 2 * len(turns)  # deleting everything is always possible
    while level:
        grown = []
        for cost, edits, initials, said in level:
            k = sum(e != "I" for e in edits)
            if k == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
                done.append((cost, edits, "\n".join(said)))
            options = [("I", 5, r, "") for r in ("user", "assistant")]
            if k < len(turns):
                role, text = turns[k]
                options.append(("D", 2, None, None))
                if faults[k] != "w":
                    extra = 5 if faults[k] == "t" else 0
                    options += [("K", extra, role, text), ("R", 1 + extra, "user", text), ("R", 1 + extra, "assistant", text)]
            for letter, price, role, text in options:
                now = initials + ((role or "-")[:1] or "-" if letter != "D" else "")
                if cost + price <= bound and form.fullmatch(now):
                    grown.append((cost + price, edits + letter, now, said + ((f"{role}:{text}",) if letter != "D" else ())))
        level = grown
    return min(done)


def expected(rows: list[tuple]) -> tuple:
    """The report on one conversation's ``(turn, role, text)``, worked out turn by turn."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", hashlib.md5((r[2] or "").encode()).hexdigest()))
    turns = [(r or "", t or "") for _, r, t in rows]
    faults = ""
    for k, said in enumerate(turns):
        text = said[1].strip(WHITE)
        faults += "b" if not text else "d" if said in turns[:k] else "t" if text[-1] not in ".!?" else "c"
    cost, edits, text = all_repairs(turns, faults.replace("b", "w").replace("d", "w"))
    numbers = {n for n, _, _ in rows if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [(a[0][:1] or "-") + (b[0][:1] or "-") for a, b in itertools.pairwise(turns)]
    illegal = sum(p not in ("su", "ua", "au") for p in pairs)
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest()


def found(frame) -> dict:
    rows = frame.collect()
    assert len({r.conv_id for r in rows}) == len(rows)
    return {r.conv_id: tuple(r)[1:] for r in rows}


def made_up_chats() -> list[tuple]:
    rng = random.Random(11)
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["Hello.", "Really?\n", "Yes!", "cut off", "", " \n", None, "é."]
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 6)):
            role = rng.choice(roles) if rng.random() < 0.4 else roles[turn % 2]
            said = rng.choice(texts) if rng.random() < 0.5 else f"Turn {turn}."
            rows += [(conv or None, rng.choice([turn, turn, turn + 3, None]), role, said)] * (2 if rng.random() < 0.1 else 1)
    return rows


def test_repairs_equal_a_search_of_all_edits(spark):
    rows = made_up_chats()
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, edits string, kind int").repartition(5)
    chats = {}
    for conv, *row in rows:
        chats.setdefault(conv, []).append(tuple(row))
    assert found(dialogue.repair_report(frame)) == {c: expected(r) for c, r in chats.items()}


def test_long_conversation(spark):
    """Thousands of turns, in which every fifth answer was lost."""
    turns = [(1, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(6000) if k % 10 != 9]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = dialogue.repair_report(frame).first()
    # A lost answer leaves two questions in a row. One is deleted, which is cheaper than an empty answer.
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (599, 599, 1200, 5400)
    assert row.audit.count("D") == 600


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert dialogue.repair_report(none).count() == 0
    ids = spark.createDataFrame([(4,), (4,), (None,)], "conv_id long")
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found(dialogue.repair_report(none, conversations=ids)) == {4: empty, None: empty}


@pytest.mark.parametrize("initials, faults, repair", [("", "", (0, "")), ("s", "c", (2, "D")), ("ua", "tt", (4, "DD")), ("uua", "ccc", (2, "DKK"))])
def test_cheapest_edits(initials, faults, repair):
    assert dialogue.cheapest_edits(initials, faults) == repair
