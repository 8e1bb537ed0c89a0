"""Conversations from differing layouts to one training format, and back.

A record's layout is recognised by a hash of its nested field names. The hash selects a
declarative mapping that turns the record into canonical turns of role and text. Turns
are written between markers; control strings inside a text get a backslash after their
first character, one more than they had, so that no text can pass for a marker and every
text can be restored.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, SAYS, CLOSE = "<|turn|>", "<|says|>", "<|end|>"
#: What follows the first character of a control string, of this format or a common other one.
CONTROL = r"/?s>|/?INST\]|\|(?:turn|says|end|im_start|im_end|startoftext|endoftext)\|>"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How records with the given field names hold their turns.

    ``names`` is the nested signature, as :func:`signature` gives it. Turns are either
    ``pairs`` of (role, field), skipped where the field is null, or the array ``turns``
    whose elements hold ``role`` and ``text``, with roles renamed by ``roles``.
    """

    names: str
    pairs: tuple[tuple[str, str], ...] = ()
    turns: str = ""
    role: str = ""
    text: str = ""
    roles: tuple[tuple[str, str], ...] = ()


#: A table with a row for each turn.
TURN_ROWS = "OBJECT<conv_id, role, text, turn>"
LAYOUTS = (
    Layout("OBJECT<completion, prompt>", pairs=(("user", "prompt"), ("assistant", "completion"))),
    Layout("OBJECT<prompt, response>", pairs=(("user", "prompt"), ("assistant", "response"))),
    Layout("OBJECT<instruction, output>", pairs=(("user", "instruction"), ("assistant", "output"))),
    Layout("OBJECT<input, instruction, output>", pairs=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("OBJECT<messages: ARRAY<OBJECT<content, role>>>", turns="messages", role="role", text="content"),
    Layout(
        "OBJECT<conversations: ARRAY<OBJECT<from, value>>>",
        turns="conversations",
        role="from",
        text="value",
        roles=(("human", "user"), ("gpt", "assistant")),
    ),
)


def signature(kind: T.DataType) -> str:
    """The nested field names of a type, sorted on each level, without scalar types."""
    if isinstance(kind, T.StructType):
        inner = ((f.name, signature(f.dataType)) for f in sorted(kind.fields, key=lambda f: f.name))
        return "OBJECT<" + ", ".join(f"{n}: {s}" if s else n for n, s in inner) + ">"
    if isinstance(kind, T.ArrayType):
        return f"ARRAY<{signature(kind.elementType)}>"
    return ""


def fingerprint(names: Column) -> Column:
    return F.xxhash64(names)


def canonical_turns(records: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add ``turns`` to JSON records of mixed layouts; null for a layout that isn't listed.

    The layout is found per record. Null and malformed records have null turns.
    """
    value = F.try_parse_json(records[record])
    names = F.regexp_replace(F.schema_of_variant(value), r": (?!OBJECT|ARRAY)[A-Z_ ]+(\(\d+, ?\d+\))?", "")
    found = fingerprint(names)
    turns = F.lit(None).cast(TURNS)
    for x in layouts:
        turns = F.when(found == fingerprint(F.lit(x.names)), _turns(value, x)).otherwise(turns)
    return records.withColumn("turns", turns)


def _turns(value: Column, x: Layout) -> Column:
    if x.pairs:
        said = [F.struct(F.lit(r).alias("role"), F.try_variant_get(value, f"$.{f}", "string").alias("text")) for r, f in x.pairs]
        return F.filter(F.array(*said), lambda t: t["text"].isNotNull())
    names = F.create_map(*[F.lit(n) for pair in x.roles for n in pair]) if x.roles else None
    role = lambda t: F.coalesce(names[t[x.role]], t[x.role]) if x.roles else t[x.role]
    listed = F.try_variant_get(value, f"$.{x.turns}", f"array<struct<`{x.role}`:string,`{x.text}`:string>>")
    return F.transform(listed, lambda t: F.struct(role(t).alias("role"), t[x.text].alias("text")))


def gather_turns(rows: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` of a table whose field names match the layout of turn rows.

    Further columns are left out. Rows go by turn, null first, then by role and text;
    repeated rows are turns of their own. Null roles and texts become empty.
    """
    wanted = ["conv_id", "role", "text", "turn"]
    if signature(rows.select(*[c for c in wanted if c in rows.columns]).schema) != TURN_ROWS:
        raise ValueError(f"no mapping for the layout {signature(rows.schema)}")
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(said)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", r"$1$2$3")


def format_turns(turns: Column, trained: str = "assistant") -> Column:
    """Segments ``(text, loss)`` whose texts, joined, are the formatted conversation.

    The loss mask covers the texts of the trained role, without their markers.
    """
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    off = F.lit(False)
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                part(F.concat(F.lit(OPEN), escape(t["role"]), F.lit(SAYS)), off),
                part(escape(t["text"]), t["role"] == trained),
                part(F.lit(CLOSE), off),
            ),
        )
    )


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, unescaped."""
    pieces = F.split(text, re.escape(OPEN), -1)
    turn = lambda p: F.struct(
        unescape(F.substring_index(p, SAYS, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, SAYS, -1), CLOSE, 1)).alias("text"),
    )
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def read_loss(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format a table of turn rows; returns ``conv_id``, ``segments`` and ``formatted``."""
    out = gather_turns(rows).select("conv_id", format_turns(F.col("turns")).alias("segments"))
    return out.withColumn("formatted", formatted(F.col("segments")))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format the conversations and describe what is read back from the output."""
    out = format_conversations(rows).withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", read_loss(F.col("segments")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
