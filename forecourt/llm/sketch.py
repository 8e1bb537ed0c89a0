"""Which hashes occur more than once in a whole table, and about how often.

Tasks write their hashes sorted and cut to 36 bits, as small steps from one to the next. Each
part of the range of hashes is then counted by itself. Only hashes that repeat enter the
tables that callers get, so their size follows the repeats: about one byte for each, up to a
limit of 256 MB. A hash that is not in them occurs once; the reverse isn't certain, so
callers use the answer to leave out what can't match, never to decide a match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

CELL_BITS, PART_BITS = 36, 10
#: Hashes that a task holds before it writes them out.
FLUSH = 1 << 21
#: Bits for each repeated hash, and the most bits of one part.
SPACE, MOST = 8, 1 << (31 - PART_BITS)
#: Hashes with fewer occurrences count as occurring twice; others have a level, in eighths of a doubling.
COUNTED = 4
FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
SCHEMA = "part int, cells binary"
TABLES = "part int, bits binary, levels binary"


def _place(cells: np.ndarray, factor: np.uint64, size: np.ndarray | np.uint64) -> np.ndarray:
    """A place below ``size`` for each cell."""
    return ((cells * factor >> np.uint64(32)) * size) >> np.uint64(32)


def _pack(cells: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as compressed steps, byte by byte of equal weight."""
    steps = np.diff(cells, prepend=np.uint32(0))
    return zstandard.ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(steps.T).view(np.uint32).ravel().cumsum(dtype=np.uint32)


class Occurrences:
    """The tables of all parts; small enough to send to every task."""

    def __init__(self, parts: dict[int, tuple[bytes, bytes]]):
        tables = [parts.get(k, (b"\0", b"\0")) for k in range(1 << PART_BITS)]
        self.bits, self.levels = (np.frombuffer(b"".join(t[k] for t in tables), np.uint8) for k in (0, 1))
        sizes = np.array([[len(bits), len(levels)] for bits, levels in tables], np.uint64).T
        self.starts = np.cumsum(sizes, axis=1, dtype=np.uint64) - sizes
        self.sizes = sizes * np.array([[8], [1]], np.uint64)

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        cells = hashes >> np.uint64(64 - CELL_BITS)
        part = hashes >> np.uint64(64 - PART_BITS)
        start, size = self.starts[0][part], self.sizes[0][part]
        found = np.uint8(1)
        for factor in FACTORS:
            at = _place(cells, factor, size)
            found = found & (self.bits[start + (at >> np.uint64(3))] >> (at & np.uint64(7)).astype(np.uint8))
        return found > 0

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """About the number of occurrences of hashes that repeat."""
        part = hashes >> np.uint64(64 - PART_BITS)
        at = _place(hashes >> np.uint64(64 - CELL_BITS), FACTORS[0], self.sizes[1][part])
        return np.exp2(np.maximum(self.levels[self.starts[1][part] + at], 8) / 8).astype(np.int64)


def _tables(part: int, cells: np.ndarray) -> tuple[bytes, bytes]:
    """The bits and levels of one part from all its cells."""
    cells.sort()
    edges = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
    counts = np.diff(edges)
    whole = cells[edges[:-1]].astype(np.uint64) | np.uint64(part << (CELL_BITS - PART_BITS))
    repeated, often = whole[counts > 1], counts >= COUNTED
    bits = np.zeros(min(MOST, -(-max(1, len(repeated)) * SPACE // 8) * 8), bool)
    for factor in FACTORS:
        bits[_place(repeated, factor, np.uint64(len(bits)))] = True
    levels = np.zeros(min(MOST // 8, max(1, 4 * int(often.sum()))), np.uint8)
    level = np.minimum(8 * np.log2(counts[often]), 255).astype(np.uint8)
    np.maximum.at(levels, _place(whole[often], FACTORS[0], np.uint64(len(levels))), level)
    return np.packbits(bits, bitorder="little").tobytes(), levels.tobytes()


def occurrences(docs: DataFrame, hashes_of: Callable[[pa.Array], Iterator[np.ndarray]]) -> Occurrences:
    """Count the hashes that ``hashes_of`` finds in the only column of ``docs``."""
    low = CELL_BITS - PART_BITS

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        """One row for each part of the hashes."""
        cells = np.sort(np.concatenate(held))
        bounds = np.searchsorted(cells, np.arange((1 << PART_BITS) + 1, dtype=np.uint64) << np.uint64(low))
        parts = np.flatnonzero(np.diff(bounds))
        cells = (cells & np.uint64((1 << low) - 1)).astype(np.uint32)
        rows = [_pack(cells[bounds[k] : bounds[k + 1]]) for k in parts]
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(rows, pa.binary())], names=["part", "cells"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for hashes in hashes_of(batch.column(0)):
                held.append(hashes >> np.uint64(64 - CELL_BITS))
                n += len(hashes)
                if n >= FLUSH:
                    yield packed(held)
                    held, n = [], 0
        if n:
            yield packed(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows stay packed until their part's turn."""
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for part, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.setdefault(part, []).append(cells)
        for part in list(held):
            bits, levels = _tables(part, np.concatenate([_unpack(c) for c in held.pop(part)]))
            columns = [pa.array([part], pa.int32()), pa.array([bits], pa.binary()), pa.array([levels], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "bits", "levels"])

    parts = docs.mapInArrow(count, SCHEMA).repartition("part").mapInArrow(merge, TABLES)
    return Occurrences({part: (bytes(bits), bytes(levels)) for part, bits, levels in parts.collect()})
