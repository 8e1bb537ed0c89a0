"""Document fingerprints by locally consistent parsing.

A text is cut into phrases where deterministic coin tossing puts a mark: each character is
labelled by the lowest bit in which it differs from the one before, three times over, and
a phrase begins at every highest label. A cut depends on a few neighbours only, so equal
substrings are cut alike wherever they stand. Phrases get names from what they hold, and
names are parsed again, level by level. The names of the upper levels, which stand for
some ten to thirty characters each, make up the signature; its smallest hashes are the
fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.llm.words import FACTOR, mix

LEVELS = 3
#: Hashes in a fingerprint, and hexadecimal digits of each.
KEPT, DIGITS = 64, 8
_WEIGHTS = np.cumprod(np.full(64, FACTOR, np.uint64), dtype=np.uint64)


def _joined(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A name for each run of values that begins at one of ``starts``."""
    lengths = np.diff(starts, append=len(values))
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(values * _WEIGHTS[place & 63], starts) + lengths.astype(np.uint64))


def _labels(x: np.ndarray) -> np.ndarray:
    """Three rounds of coin tossing; neighbours differ before and after. Three shorter."""
    for _ in range(3):
        differ = x[1:] ^ x[:-1]
        lowest = np.bitwise_count((differ & -differ) - differ.dtype.type(1)).astype(differ.dtype)
        x = (lowest << differ.dtype.type(1)) | ((x[1:] >> lowest) & differ.dtype.type(1))
        x = x.astype(np.uint8)
    return x


def parse(names: np.ndarray) -> np.ndarray:
    """The names of the next level. Runs of one name count as a single one with a length."""
    change = np.flatnonzero(names[1:] != names[:-1]) + 1
    starts = np.concatenate(([0], change))
    runs = np.diff(starts, append=len(names))
    names = names[starts]
    if runs.max() > 1:
        names = np.where(runs > 1, mix(names + runs.astype(np.uint64) * np.uint64(FACTOR)), names)
    if len(names) < 6:
        return _joined(names, np.array([0]))
    labels = _labels(names)
    peaks = np.flatnonzero((labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])) + 4
    return _joined(names, np.concatenate(([0], peaks)))


def fingerprint(text: str | None) -> str:
    """The smallest phrase hashes of a text in hexadecimal; empty for null and empty texts."""
    if not text:
        return ""
    names = mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1))
    found = []
    for level in range(LEVELS):
        names = parse(names)
        if level:
            found.append(names)
    smallest = np.unique(np.concatenate(found) >> np.uint64(64 - 4 * DIGITS))[:KEPT]
    return smallest.astype(">u4").tobytes().hex()


def document_fingerprint(text: Column) -> Column:
    """Fingerprints of whole texts. Equal texts have equal ones."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(fingerprint)

    return run(text)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of phrases, 0 to 1, that two fingerprinted texts have in common.

    Taken over the smallest hashes of both together. Two empty texts are alike.
    """

    @F.pandas_udf("double")
    def run(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([_likeness(p, q) for p, q in zip(x, y, strict=True)], dtype=float)

    return run(a, b)


def _likeness(a: str | None, b: str | None) -> float:
    if (a or "") == (b or ""):
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(s or ""), ">u4") for s in (a, b))
    smallest = np.union1d(x, y)[:KEPT]
    return float((np.isin(smallest, x) & np.isin(smallest, y)).mean())
