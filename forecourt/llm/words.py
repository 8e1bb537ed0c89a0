"""Word hashes of whole batches of texts, computed on their UTF-8 bytes."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FACTOR = 0x9E3779B97F4A7C15
#: Bytes of text worked on at a time; a single longer text is taken whole.
CHUNK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of FACTOR and of its inverse modulo 2**64."""
    out = []
    for base in (FACTOR, pow(FACTOR, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def word_hashes(texts: pa.Array, fold_case: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the words ``[^\\x20\\x09-\\x0D]+`` of texts, in chunks.

    Yields the number of the chunk's first text, the hashes, and the bounds of each text's
    words among them. Null texts have no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, side="right")) - 1)
        at = offsets[first : last + 1]
        yield first, *_hash_words(data[at[0] : at[-1]], at - at[0], fold_case)
        first = last


def _hash_words(data: np.ndarray, at: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    n = len(data)
    if n == 0:
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    gap = WHITE[data]
    begins, ends = edge[:-1].copy(), edge[1:].copy()
    begins[1:] |= gap[:-1]
    ends[:-1] |= gap[1:]
    starts, stops = np.flatnonzero(begins & ~gap), np.flatnonzero(ends & ~gap) + 1
    power, inverse = _powers(1 << max(20, int(n).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    codes = (FOLD[data] if fold_case else data).astype(np.uint64) + np.uint64(0x1F3D5B79)
    np.cumsum(codes * power[:n], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, at)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words; runs across texts are for the caller to leave out."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * np.uint64(FACTOR) + hashes[k : k + count]
    return mix(out)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of runs of words of any length."""
    power, inverse = _powers(1 << max(20, len(hashes).bit_length()))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))
