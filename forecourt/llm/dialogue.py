"""Repair of conversations: the cheapest edits after which user and assistant take turns.

A repaired conversation is empty or has an optional system turn followed by pairs of a user and an
assistant turn. Each turn is kept, given another role or deleted, and empty turns are inserted.

Turns read so far and the part of that form reached span a lattice, and edits are its arcs. The
cheapest path is found by auction: every node has a price, no higher than the cost of any arc
plus the price at its end. A path grows along an arc for which the two are equal. Where there is
none, the price at the path's end rises to the cheapest offer and the path steps back. Once a path
reaches a node whose price is final, so are all prices on it. With all prices final, the arcs that
are equal to them are those of the cheapest repairs, and the first by letter is followed.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.staging import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for a truncated turn that stays.
TRUNCATED_COST = 5
#: Where each part of the form may go: nothing yet, after the system turn, after a user's, after an assistant's.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
#: The role a turn is given by the part it follows.
GIVEN = ("u", "u", "a", "u")
ROLES = {"u": "user", "a": "assistant"}
#: Initials of two turns in a row that are in order.
IN_ORDER = {"su", "ua", "au"}
CLEAN, TRUNCATED, WASTE = "ctw"

WHITE = r"[\x20\x09-\x0D]"
PLAN = "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"


@functools.lru_cache(1 << 14)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones, the first in alphabetical order.

    ``initials`` holds a letter for each turn's role, ``faults`` one for its state: CLEAN,
    TRUNCATED (costs more to keep) or WASTE (must be deleted).
    """
    n = len(initials)

    def arcs(node: int) -> list[tuple[str, int, int]]:
        turn, part = divmod(node, 4)
        out = []
        if turn < n:
            out.append((DELETE, COST[DELETE], node + 4))
        out.append((INSERT, COST[INSERT], turn * 4 + NEXT[part][GIVEN[part]]))
        if turn < n and faults[turn] != WASTE:
            extra = TRUNCATED_COST if faults[turn] == TRUNCATED else 0
            if initials[turn] in NEXT[part]:
                out.append((KEEP, COST[KEEP] + extra, (turn + 1) * 4 + NEXT[part][initials[turn]]))
            out.append((REROLE, COST[REROLE] + extra, (turn + 1) * 4 + NEXT[part][GIVEN[part]]))
        return out

    prices = [0] * (4 * n + 4)
    final = [False] * (4 * n + 4)
    for part in COMPLETE:
        final[4 * n + part] = True
    for origin in range(4 * n + 3, -1, -1):
        path = [origin]
        while not final[path[-1]]:
            end = path[-1]
            offer, to = min((cost + prices[to], to) for _, cost, to in arcs(end))
            if offer > prices[end]:
                prices[end] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        for node in path:
            final[node] = True

    edits, node = [], 0
    while node < 4 * n or node % 4 not in COMPLETE:
        letter, node = next((letter, to) for letter, cost, to in arcs(node) if prices[node] == cost + prices[to])
        edits.append(letter)
    return prices[0], "".join(edits)


def _with_marks(turns: DataFrame) -> DataFrame:
    """Turns with their order and faults: ``turn``, ``role`` and ``digest`` give a conversation's order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.md5(text).alias("digest"),
        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~text.rlike(rf"[.!?]{WHITE}*\z")).alias("cut"),
    )


def initial(role: str) -> str:
    """The first letter of a role that a conversation may have, else a dash."""
    return role[:1] if role[:1] in ("s", "u", "a") else "-"


def _plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for marks in batch["marks"].to_pylist():
            seen, faults, blank, duplicate = set(), [], 0, 0
            for m in marks:
                said = m["role"], m["digest"]
                if m["blank"]:
                    blank += 1
                elif said in seen:
                    duplicate += 1
                faults.append(WASTE if m["blank"] or said in seen else TRUNCATED if m["cut"] else CLEAN)
                seen.add(said)
            initials = "".join(initial(m["role"]) for m in marks)
            numbers = {m["turn"] for m in marks} - {None}
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            illegal = sum(initials[k : k + 2] not in IN_ORDER for k in range(len(marks) - 1))
            out.append((gaps, blank, duplicate, faults.count(TRUNCATED), illegal, *cheapest_edits(initials, "".join(faults))))
        if out:
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 6 + [pa.string()])]
            names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits"]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], ["conv_id", *names])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and the cheapest repair, a row per ``conv_id``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are left alone. Turns
    go by number, null first, then by role and by a digest of the text, so repeated rows stand
    together. Null roles and texts count as empty, and a null ``conv_id`` is a conversation too.

    ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (not ended by . ! or ?)
    count turns by their first fault, ``gaps`` the missing numbers and ``illegal`` the
    neighbouring turns out of order. ``edits`` has a letter per edit and ``cost`` is their price.
    One task holds the marks of a conversation (some 100 bytes a turn), not its texts.
    """
    marks = F.array_sort(F.collect_list(F.struct("turn", "role", "digest", "blank", "cut"))).alias("marks")
    grouped = _with_marks(turns).groupBy("conv_id").agg(marks)
    return grouped.mapInArrow(_plan, PLAN.format(id=turns.schema["conv_id"].dataType.simpleString()))


class _Editor:
    """Applies a conversation's edits to its turns as they come."""

    def __init__(self, edits: str):
        self.edits, self.at, self.part = edits, 0, 0

    def _to(self, letter: str) -> str:
        self.at += 1
        self.part = NEXT[self.part][letter]
        return letter

    def inserted(self) -> Iterator[tuple[str, str]]:
        """The empty turns due next."""
        while self.edits[self.at : self.at + 1] == INSERT:
            yield ROLES[self._to(GIVEN[self.part])], ""

    def turn(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """What becomes of the next turn, after the empty turns before it."""
        yield from self.inserted()
        edit = self.edits[self.at]
        if edit == DELETE:
            self.at += 1
        elif edit == KEEP:
            self._to(initial(role))
            yield role, text
        else:
            yield ROLES[self._to(GIVEN[self.part])], text


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns, in order. A conversation's first row holds its edits, its last row ends it."""
    editor, place = None, 0
    for batch in batches:
        out = []
        columns = [batch[c].to_pylist() for c in ("conv_id", "kind", "role", "text", "edits")]
        for conv_id, kind, role, text, edits in zip(*columns):
            if kind == 0:
                editor, place = _Editor(edits), 0
                continue
            for said in editor.turn(role, text) if kind == 1 else editor.inserted():
                out.append((conv_id, place, *said))
                place += 1
        if out:
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["conv_id", "place", "role", "text"])


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns ``(conv_id, place, role, text)``, by the edits in ``plans``.

    Texts pass by one at a time. Each conversation's turns come out together and in order; ``place``
    counts from 0.
    """
    said = _with_marks(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", "text", F.lit(None).cast("string").alias("edits"))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("digest", "string"), ("text", "string"))]
    ends = plans.select("conv_id", F.explode(F.array(F.lit(0), F.lit(2))).alias("kind"), *nothing, "edits")
    dealt = said.union(ends).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
    return dealt.mapInArrow(_apply, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, role string, text string")


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each conversation, whose turns follow each other."""
    current, sha, kind = None, None, None

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done])], ["conv_id", "sha256"])

    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for conv_id, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if place == 0:
                if sha:
                    done.append((current, sha.hexdigest()))
                current, sha = conv_id, hashlib.sha256()
            sha.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if done:
            yield batch_of(done)
    if sha:
        yield batch_of([(current, sha.hexdigest())])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults, the cheapest repair and a digest of the repaired text of each conversation.

    ``repaired_sha256`` covers ``role:text`` of the repaired turns, joined by line feeds.
    ``conversations`` may list the ``conv_id`` to report on, even those without any turn:
    they have zeros, no edits and the digest of an empty text.
    """
    plans = stored(plan_repairs(turns), "dialogue-plans")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    digests = apply_repairs(turns, plans).mapInArrow(_digest, f"conv_id {id_type}, sha256 string")
    ids = (conversations if conversations is not None else turns).select("conv_id").distinct()
    p, d = plans.alias("p"), digests.alias("d")
    both = ids.alias("i").join(p, F.col("i.conv_id").eqNullSafe(F.col("p.conv_id")), "left")
    both = both.join(d, F.col("i.conv_id").eqNullSafe(F.col("d.conv_id")), "left")
    counts = [F.coalesce(f"p.{c}", F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    empty = hashlib.sha256().hexdigest()
    return both.select("i.conv_id", *counts, F.coalesce("p.edits", F.lit("")).alias("audit"), F.coalesce("d.sha256", F.lit(empty)).alias("repaired_sha256"))
