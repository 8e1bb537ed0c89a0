"""Secrets in texts: known forms, and values of credentials that would be hard to guess.

Three forms are found by pattern: assignments such as ``password=...``, access key ids and long
hexadecimal strings. Other values that stand where a credential is given count as secrets if
guessing them takes long. The cost of a guess is the least, over all ways to cut the value into
parts, of the bits that tell the parts apart: words by how often the corpus uses them, dates,
repeats, walks over a keyboard, and anything else letter by letter.
"""

from __future__ import annotations

import bisect
import itertools
import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.staging import stored

#: Forms found by pattern, with the length each needs. A match that is too short is passed over.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_LENGTH = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Kinds of spans, in the order of those that begin together.
KINDS = ["assign", "access", "hex", "guess"]

#: Names that a credential is given under, in lower case.
ASSIGN_NAMES = ["password", "passwd", "secret", "token", "apikey", "api_key"]
NAMES = ASSIGN_NAMES + ["api-key", "passphrase", "passcode", "pwd", "access_key", "private_key", "credential"]
NAMES += ["mot de passe", "passwort", "kennwort", "contraseña", "clave", "senha"]
GIVEN = re.compile(rf"""(?:{"|".join(NAMES)})s?["']?[\x20\t]*[:=][\x20\t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'<>]+))""", re.I)
IN_ADDRESS = re.compile(r"://[^\s:/@]+:([^\s/@]+)@")

#: Bits from which a value counts as a secret: about a million million guesses.
MIN_BITS = 40.0
#: Bits that tell the kind of a part.
PART_BITS = 2.0
#: Words are looked for up to this length; a longer one only if it is all there is between other signs.
WORD_LENGTH = 24
BLOCK_LENGTH = 16
YEARS = r"(?:19|20)\d\d"
DAY, MONTH = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])"
DATES = [re.compile(f"(?=({p}))") for p in (YEARS, f"{DAY}([-/. ]?){MONTH}\\2{YEARS}", f"{MONTH}([-/. ]?){DAY}\\2{YEARS}", f"{YEARS}([-/. ]?){MONTH}\\2{DAY}")]
YEAR_BITS, DATE_BITS = math.log2(200), math.log2(200 * 366 * 3)
#: Rows of a keyboard; each row stands half a key to the right of the one above.
KEYBOARD = ["1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"]
KEYS = {key: (row, at) for row, keys in enumerate(KEYBOARD) for at, key in enumerate(keys)}
#: From a key to its neighbours: along the row, up and down.
STEPS = {(0, 1), (0, -1), (-1, 0), (-1, 1), (1, 0), (1, -1)}


def _fold(text: str) -> str:
    """Lower case, letter by letter, so that positions stay."""
    return "".join(low if len(low := c.lower()) == 1 else c for c in text)


def known_forms(text: str, low: bytes) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the secrets found by pattern; ``low`` is the text with A-Z in lower case."""
    spans = []
    if any(name.encode() in low for name in ASSIGN_NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_LENGTH]
    if b"akia" in low:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def given_values(text: str, low: bytes) -> list[tuple[int, int]]:
    """Where values of credentials stand."""
    spans = []
    # The only name with a letter beyond ASCII is sought without it.
    if any(name.partition("ñ")[0].encode() in low for name in NAMES):
        for m in GIVEN.finditer(text):
            start, end = m.span(m.lastindex)
            spans.append((start, start + len(text[start:end].rstrip(".,;:!?)]}")) if m.lastindex == 3 else end))
    if b"://" in low:
        spans += [m.span(1) for m in IN_ADDRESS.finditer(text)]
    return [(start, end) for start, end in spans if start < end]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64())]))
    value = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))
    for batch in batches:
        known, given = [], []
        for text in batch["text"].to_pylist():
            text = text or ""
            low = text.encode().lower()
            spans = sorted(known_forms(text, low))
            known.append([{"start": a, "rank": k, "end": b} for a, k, b in spans])
            # How far the spans reach that begin no later: a value within that lies in one of them.
            starts, reach = [a for a, _, _ in spans], [0, *itertools.accumulate((b for _, _, b in spans), max)]
            values = [(a, b) for a, b in given_values(text, low) if reach[bisect.bisect_right(starts, a)] < b]
            given.append([{"start": a, "end": b, "value": text[a:b]} for a, b in values])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(known, place), pa.array(given, value)], ["id", "known", "given"])


def word_parts(value: str) -> set[str]:
    """The parts of a value that may be words, in lower case."""
    parts = set()
    for run in re.findall(r"[^\W\d_]{3,}", _fold(value)):
        parts.add(run)
        parts.update(run[i:j] for i in range(len(run)) for j in range(i + 3, min(len(run), i + WORD_LENGTH) + 1))
    return parts


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for value in batch["value"].to_pylist():
            parts = list(word_parts(value))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array([value] * len(parts)), pa.array(parts)], ["value", "word"])


def _sign_bits(sign: str) -> float:
    """Bits of one letter, digit or other sign."""
    if sign.isascii():
        return math.log2(10 if sign.isdigit() else 26 if sign.isalpha() else 33)
    return math.log2(100)


def _case_bits(part: str) -> float:
    """Bits that tell which letters of a word are capitals: few where it is the first, or all."""
    if part == part.lower():
        return 0.0
    return 1.0 if part == part.upper() or part[1:] == part[1:].lower() else float(len(part))


def _words(value: str, bits: dict[str, float]) -> Iterator[tuple[int, int, float]]:
    low = _fold(value)
    lengths = sorted({len(w) for w in bits})
    for i in range(len(value)):
        for n in lengths:
            if low[i : i + n] in bits and i + n <= len(value):
                yield i, i + n, bits[low[i : i + n]] + _case_bits(value[i : i + n])


def _dates(value: str) -> Iterator[tuple[int, int, float]]:
    for k, pattern in enumerate(DATES):
        for m in pattern.finditer(value):
            yield m.start(), m.end(1), DATE_BITS if k else YEAR_BITS


def _repeats(value: str) -> Iterator[tuple[int, int, float]]:
    """Blocks of up to BLOCK_LENGTH signs, said twice or more: the bits of one, and of the number."""
    signs = np.frombuffer(value.encode("utf-32-le"), np.uint32)
    for size in range(1, min(BLOCK_LENGTH, len(signs) // 2) + 1):
        same = signs[:-size] == signs[size:]
        breaks = np.append(np.flatnonzero(~same), len(same))
        until = breaks[np.searchsorted(breaks, np.arange(len(same)))]
        for i in np.flatnonzero(until - np.arange(len(same)) >= size):
            times = int(until[i] - i) // size + 1
            block = sum(_sign_bits(c) for c in value[i : i + size])
            yield int(i), int(i) + times * size, block + math.log2(times)


def _walks(value: str) -> Iterator[tuple[int, int, float]]:
    """Three or more keys, each next to the last: the bits of the first key, of the length and of every turn."""
    keys = [KEYS.get(c) for c in _fold(value)]
    for i, key in enumerate(keys):
        turns, last, j = 0, None, i + 1
        while j < len(keys) and key and keys[j] and (step := (keys[j][0] - keys[j - 1][0], keys[j][1] - keys[j - 1][1])) in STEPS:
            turns, last, j = turns + (step != last), step, j + 1
            if j - i >= 3:
                yield i, j, math.log2(len(KEYS)) + math.log2(j - i) + turns * math.log2(len(STEPS)) + _case_bits(value[i:j])
            if j - i >= WORD_LENGTH:  # a longer walk is told in several parts
                break


def guess_bits(value: str, words: dict[str, float]) -> float:
    """The bits of the cheapest way to tell a value part by part; ``words`` holds the bits of words."""
    parts: dict[int, list[tuple[int, float]]] = {}
    for find in (lambda v: _words(v, words), _dates, _repeats, _walks):
        for start, end, bits in find(value):
            parts.setdefault(start, []).append((end, bits))
    told, by_sign = [0.0] + [math.inf] * len(value), math.inf
    for i, sign in enumerate(value):
        for end, bits in parts.get(i, ()):
            told[end] = min(told[end], told[i] + PART_BITS + bits)
        by_sign = min(by_sign, told[i] + PART_BITS) + _sign_bits(sign)
        told[i + 1] = min(told[i + 1], by_sign)
    return told[-1]


def _guess(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch["value"].to_pylist()
        bits = [guess_bits(v, {w["word"]: w["bits"] for w in words or ()}) for v, words in zip(values, batch["words"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["value"], pa.array(bits, pa.float64())], ["value", "bits"])


def _word_bits(texts: DataFrame, values: DataFrame) -> DataFrame:
    """``(value, words)``: the bits of the words that each value may hold.

    Words count wherever the texts use them, but for the values themselves: a password is no word
    for being used as one.
    """
    said = lambda text: F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}{3,})"), F.lit(1))).alias("word")
    count = lambda frame, n: frame.groupBy("word").agg(n.alias("n"))
    used = stored(count(texts.select(said(F.col("text"))), F.count(F.lit(1))), "credential-words")
    total = used.agg(F.sum("n")).first()[0] or 1
    given = count(values.select("times", said(F.col("value"))), -F.sum("times"))
    parts = values.select("value").mapInArrow(_parts, "value string, word string")
    known = used.join(parts.select("word").distinct(), "word", "left_semi").union(given).groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")
    bits = F.struct("word", F.log2(F.lit(float(total)) / F.col("n")).alias("bits"))
    return parts.join(known, "word").groupBy("value").agg(F.collect_list(bits).alias("words"))


def find_secrets(texts: DataFrame, key: str = "doc_id", min_bits: float = MIN_BITS) -> DataFrame:
    """The secrets of each row's ``text``: ``key`` and ``spans``, a row for each row of the table.

    A span has its ``kind`` (one of KINDS), ``start`` and ``end`` in code points, and ``bits`` for
    values judged by their guesses (``kind`` is "guess", at least ``min_bits``); spans stand in
    order of start, then kind. A value within a known form is not reported again. Null and empty
    texts have no spans. Keys may be null or repeated; other columns are left alone.
    """
    numbered = texts.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key")).alias("id"), "text")
    id_type = numbered.schema["id"].dataType.simpleString()
    place = "struct<start:bigint,rank:int,end:bigint>"
    found = numbered.mapInArrow(_scan, f"id {id_type}, known array<{place}>, given array<struct<start:bigint,end:bigint,value:string>>")
    found = stored(found, "credentials-found")
    given = found.select("id.row", F.explode("given").alias("v")).select("row", "v.*")
    values = stored(given.groupBy("value").agg(F.count(F.lit(1)).alias("times")), "credential-values")
    judged = values.join(_word_bits(texts, values), "value", "left").select("value", "words").mapInArrow(_guess, "value string, bits double")
    span = lambda start, rank, end, bits: F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"), bits.alias("bits"))
    hard = given.join(judged.where(F.col("bits") >= min_bits), "value")
    hard = hard.groupBy("row").agg(F.collect_set(span(F.col("start"), F.lit(KINDS.index("guess")), F.col("end"), F.col("bits"))).alias("hard"))
    known = F.transform("known", lambda s: span(s["start"], s["rank"], s["end"], F.lit(None).cast("double")))
    spans = F.array_sort(F.concat(known, F.coalesce("hard", F.array().cast("array<struct<start:bigint,rank:int,end:bigint,bits:double>>"))))
    named = F.transform(spans, lambda s: F.struct(_kind(s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["bits"].alias("bits")))
    return found.withColumn("row", F.col("id.row")).join(hard, "row", "left").select(F.col("id.key").alias(key), named.alias("spans"))


def _kind(rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(k) for k in KINDS]), rank + 1)


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
