"""Packing of tokenized documents into sequences of several lengths.

Context sizes form tiers (256, 512, 1024, 2048). Whole longest windows are cut off a long
document first; what remains is routed to the smallest tier that holds it. Each tier is
packed from its own pieces, and the gap behind a piece is filled from shorter tiers, the
longest piece that fits first, cutting one only when none fits. Sequences therefore come
out full, at a tier's exact length. Every task packs what it reads, so nothing is
shuffled, and a task leaves at most one sequence that needs padding. Sequences of a tier
are dealt into step groups of equal token counts.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIERS = (256, 512, 1024, 2048)
END_ID = 1
STEP_TOKENS = 1 << 16
CACHED_WORDS = 1_000_000
#: A word of Latin letters, then marks that the tokenizer splits off as one run.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
PIECES = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, tier int, step_group long"
)


class WordIds(dict):
    """Token ids, as little-endian 32-bit bytes, of the parts of a text between blanks.

    The tokenizer never joins text across white space, so parts can be encoded once and
    kept. Words are kept in lower case, as the tokenizer sees them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, part: str) -> bytes:
        plain = PLAIN.fullmatch(part)
        if plain and (plain[2] or not part.islower()):
            ids = self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
        elif plain and part.isascii():
            ids = _as_bytes([t.id for t in self.tokenizer.model.tokenize(part)])
        else:
            ids = _as_bytes(self.tokenizer.encode(part, add_special_tokens=False).ids)
        self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _as_bytes(ids: Sequence[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


@functools.lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


class TierPacker:
    """Pieces waiting for a sequence, by tier and length, and the sequences made so far."""

    def __init__(self, tiers: Sequence[int], task: int):
        self.tiers, self.task, self.made = sorted(tiers), task << 32, 0
        self.waiting: list[list[tuple]] = [[] for _ in tiers]
        self.filled = [0 for _ in tiers]

    def add(self, doc: int, ids: bytes) -> None:
        """Wait with all ids of a document; ``doc`` is its row in the output."""
        longest, n = self.tiers[-1], len(ids) // 4
        for start in range(0, n, longest):
            self._wait((min(longest, n - start), doc, start, n, ids[4 * start : 4 * (start + longest)]))

    def _wait(self, piece: tuple) -> None:
        tier = next(k for k, size in enumerate(self.tiers) if piece[0] <= size)
        insort(self.waiting[tier], piece, key=lambda x: x[0])

    def _take(self, tier: int, gap: int) -> tuple | None:
        """The longest waiting piece of up to ``tier`` that fits, or the front of one that doesn't."""
        for k in range(tier, -1, -1):
            at = bisect_right(self.waiting[k], gap, key=lambda x: x[0])
            if at:
                return self.waiting[k].pop(at - 1)
        for pieces in self.waiting[: tier + 1]:
            if pieces:
                length, doc, start, n, ids = pieces.pop(0)
                self._wait((length - gap, doc, start + gap, n, ids[4 * gap :]))
                return gap, doc, start, n, ids[: 4 * gap]
        return None

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Full sequences from the waiting pieces, and with ``last`` also the rest."""
        for tier in range(len(self.tiers) - 1, -1, -1):
            while self.waiting[tier]:
                size = self.tiers[tier]
                if not last and sum(x[0] for k in self.waiting[: tier + 1] for x in k[:size]) < size:
                    break
                offset, sequence = 0, self.task + self.made
                step = self.task + (self.filled[tier] * size // STEP_TOKENS) * len(self.tiers) + tier
                piece = self.waiting[tier].pop()
                while piece:
                    length, doc, start, n, ids = piece
                    yield doc, start, length, zlib.crc32(ids), n, sequence, offset, size, step
                    offset += length
                    piece = self._take(tier, size - offset) if offset < size else None
                self.made += 1
                self.filled[tier] += 1


def pack(docs: DataFrame, tokenizer: str | None = None, tiers: Sequence[int] = TIERS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    ``tokenizer`` is the path of a tokenizer file on every machine, by default the lower-case
    word vocabulary in ``$TOKENIZER_DIR``. A document's ids end with ``END_ID``, so null and
    empty texts have one. ``tier`` is the length for which a sequence was packed; only the
    last one of a task can be shorter and needs padding. Sequence ids are unique and rise
    within a task.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_ids(path), TierPacker(tiers, TaskContext.get().partitionId())
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for doc, value in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    packer.add(doc, words.encode(value.as_py() or "") + _as_bytes([END_ID]))
                yield from rows(packer.pack(), batch.schema.field(0).type)
                key_type = batch.schema.field(0).type
        if packer.made or any(packer.waiting):
            yield from rows(packer.pack(last=True), key_type)

    def rows(pieces: Iterator[tuple], key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        found = list(pieces)
        if found:
            names = [key, *(p.split()[0] for p in PIECES.split(", "))]
            kinds = [key_type, *(pa.int32() if p.endswith("int") else pa.int64() for p in PIECES.split(", "))]
            columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col(key), F.col(text)).mapInArrow(run, f"`{key}` {kind}, {PIECES}")
