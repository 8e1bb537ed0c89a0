"""Removal of long word sequences that occurred before, with compressed FM-indexes.

Every window of ``WINDOW`` words belongs to the lowest hash among its short word runs, its
anchor. Equal windows have equal anchors, so a document is cut into segments of one anchor
each, and a segment only has to be held against the segments of its own anchor. A sketch
of all anchors shows which occur once in the table; most text is never shuffled.

A shard indexes the distinct segments of some anchors: their Burrows-Wheeler transform,
sorted as deep as a window, in a wavelet matrix of packed bits with rank counts. Backward
search takes the segments' words from last to first and finds, for each place, the rows of
the index that match a whole window: its matching statistic has reached the threshold. The
first place of each row range in table order stays, all others are reported as intervals.

Where many documents go on differently after a shared passage, one anchor can have more
segments than a shard should hold. The windows of such an anchor become segments of their
own: two of them are equal or share no window, so counting them takes the place of an index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.sketch import Occurrences, occurrences
from forecourt.llm.words import grams, run_hashes, word_hashes
from forecourt.session import work_dir

WINDOW, ANCHOR_WORDS, PLACE_BITS = 20, 8, 20
#: The upper bits of a place tell texts under one key apart, the others count its words.
COPY_BITS, COUNT_BITS = 22, 41
NO_KEY = -(1 << 63)
#: Words of segments aimed at for a shard.
SHARD_WORDS = 400_000
SEGMENTS = "anchor long, segment long, doc long, start long, windows long, again boolean"


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[: len(x) - span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


class Segments:
    """The segments of a chunk's texts: anchors, first words, numbers of windows and texts."""

    def __init__(self, words: np.ndarray, at: np.ndarray, window: int):
        self.words, self.window = words, window
        self.anchors = self.places = np.empty(0, np.uint64)
        self.starts = self.windows = self.texts = np.empty(0, np.int64)
        self.again = np.empty(0, bool)  # the anchor comes more than once
        if len(words) < window:
            return
        runs = grams(words, ANCHOR_WORDS)
        # The last bits of a hash give way to its place, so that a run of words that is an
        # anchor again within its own segment shows up as often.
        low = np.uint64((1 << PLACE_BITS) - 1)
        lowest = _lowest((runs & ~low) | (np.arange(len(runs), dtype=np.uint64) & low), window - ANCHOR_WORDS + 1)
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        whole = text[: len(lowest)] == text[window - 1 :]  # windows within one text
        fresh = np.append(True, ~whole[:-1])
        places = np.flatnonzero(whole & (fresh | np.append(True, lowest[1:] != lowest[:-1])))
        self.places = lowest[places] & ~low
        lowest &= ~low
        self.starts = np.flatnonzero(whole & (fresh | np.append(True, lowest[1:] != lowest[:-1])))
        stops = np.flatnonzero(~np.append(whole, False))  # the first window after each that isn't whole
        ends = np.minimum(np.append(self.starts[1:], len(whole)), stops[np.searchsorted(stops, self.starts)])
        self.anchors, self.windows, self.texts = lowest[self.starts], ends - self.starts, text[self.starts]
        self.again = np.searchsorted(places, ends) - np.searchsorted(places, self.starts) > 1

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("anchors", "starts", "windows", "texts", "again"):
            setattr(self, name, getattr(self, name)[chosen])

    def split(self) -> None:
        """Make every window a segment."""
        before = np.cumsum(self.windows) - self.windows
        index = np.repeat(np.arange(len(self.windows)), self.windows)
        self.keep(index)
        self.starts = self.starts + np.arange(len(index)) - before[index]
        self.windows = np.ones(len(index), np.int64)

    def names(self) -> np.ndarray:
        """A hash of each segment's words."""
        return run_hashes(self.words, self.starts, self.starts + self.windows + self.window - 1)

    def contents(self) -> pa.Array:
        """Each segment's words as hashes."""
        lengths = self.windows + self.window - 1
        before = np.cumsum(lengths) - lengths
        index = np.repeat(self.starts - before, lengths) + np.arange(lengths.sum())
        data = self.words[index]
        offsets = np.append(before, lengths.sum()).astype(np.int64) * data.itemsize
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


class WaveletMatrix:
    """Symbols as one row of packed bits for each binary digit, with counts for ranks."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.rows = []
        for digit in range(digits - 1, -1, -1):
            bits = (symbols >> digit) & 1 == 1
            packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)))
            zeros = len(bits) - int(before[-1])
            self.rows.append((digit, packed, before, zeros))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Places of symbols, each counted before ``at``, in the order of the last row."""
        for digit, packed, before, zeros in self.rows:
            low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[at >> 6] + np.bitwise_count(packed[at >> 6] & low)
            at = np.where((symbols >> digit) & 1 == 1, zeros + ones, at - ones)
        return at


class FMIndex:
    """An index of texts of symbols from 1 up, joined by 0, for patterns of up to ``depth``."""

    def __init__(self, text: np.ndarray, depth: int):
        order = self._sorted(text, depth)
        self.size = len(text)
        self.last = text[order - 1]
        top = int(text.max()) + 1
        self.matrix = WaveletMatrix(self.last, top.bit_length())
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=top))))
        self.base = self.matrix.rank(np.arange(top), np.zeros(top, np.int64))

    @staticmethod
    def _sorted(text: np.ndarray, depth: int) -> np.ndarray:
        """Places of the text in the order of the next ``depth`` symbols or more."""
        rank, span = text.astype(np.int64), 1
        while True:
            key = rank * (int(rank.max()) + 1) + np.roll(rank, -span)
            order = np.argsort(key, kind="stable")
            new = np.cumsum(np.concatenate(([0], key[order][1:] != key[order][:-1])))
            rank = np.empty_like(new)
            rank[order] = new
            span *= 2
            if span >= depth or new[-1] == len(text) - 1:
                return order

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the patterns with one more symbol in front."""
        start = self.first[symbols] - self.base[symbols]
        return start + self.matrix.rank(symbols, low), start + self.matrix.rank(symbols, high)


def window_rows(text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of a joined text where a whole window starts, and the first index row of each.

    Equal windows have equal rows, and only they.
    """
    index = FMIndex(text, window)
    length = np.zeros(len(text), np.int64)  # symbols up to the next separator
    stops = np.flatnonzero(text == 0)
    length = stops[np.searchsorted(stops, np.arange(len(text)))] - np.arange(len(text))
    at = np.flatnonzero(length >= window)
    low, high = np.zeros(len(at), np.int64), np.full(len(at), index.size, np.int64)
    for k in range(window - 1, -1, -1):
        low, high = index.extend(text[at + k], low, high)
    return at, low


def _places(found: Segments, first: int, at: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The segments' first words, counted from the place at which their text begins."""
    return found.starts - at[found.texts] + firsts[first + found.texts]


def _segments(docs: DataFrame, chosen, window: int, contents: bool, without=None) -> DataFrame:
    """Segments of documents ``(id, text, first)`` whose anchors are in a sketch, with their words if asked.

    The sketch can't tell all anchors apart, so those to leave out are named.
    """
    names = ["anchor", "segment", "doc", "start", "windows", "again"] + ["words"] * contents

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: Occurrences = chosen.value
        for batch in batches:
            ids, firsts = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 2))
            for first, hashes, at in word_hashes(batch.column(1)):
                found = Segments(hashes, at, window)
                found.keep(table.may_repeat(found.anchors))
                if without is not None:
                    found.keep(~np.isin(found.anchors.view(np.int64), without.value))
                columns = [found.anchors.view(np.int64), found.names().view(np.int64), ids[first + found.texts], _places(found, first, at, firsts), found.windows]
                arrays = [*(pa.array(c, pa.int64()) for c in columns), pa.array(found.again)] + [found.contents()] * contents
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.mapInArrow(run, SEGMENTS + ", words binary" * contents)


def _single_windows(docs: DataFrame, anchors, window: int) -> DataFrame:
    """``(segment, doc, start)`` of every window of documents ``(id, text, first)`` that has one of the anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, firsts = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 2))
            for first, hashes, at in word_hashes(batch.column(1)):
                found = Segments(hashes, at, window)
                found.keep(np.isin(found.anchors.view(np.int64), anchors.value))
                found.split()
                columns = [found.names().view(np.int64), ids[first + found.texts], _places(found, first, at, firsts)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["segment", "doc", "start"])

    return docs.mapInArrow(run, "segment long, doc long, start long")


def _keyed(docs: DataFrame, key: str, text: str) -> list[Column]:
    """``id``, ``text`` and ``first``, the place of its first word.

    Texts that share a key get places far apart, by their hash; a null key comes before all others.
    """
    copy = F.xxhash64(docs[text]).bitwiseAND((1 << COPY_BITS) - 1)
    return [F.coalesce(docs[key].cast("long"), F.lit(NO_KEY)).alias("id"), docs[text].alias("text"), F.shiftleft(copy, COUNT_BITS).alias("first")]


def repeated_windows(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Intervals ``(id, start, stop)`` of windows, by place, whose words started earlier.

    Earlier means a smaller key, or an earlier place in the same document. ``id`` and the place of a
    text's first word are those of :func:`_keyed`.
    """
    spark = docs.sparkSession
    root = work_dir(spark, "substrings")
    rows = docs.select(*_keyed(docs, key, text))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{root}/{name}")

    def all_anchors(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, hashes, at in word_hashes(texts):
            yield Segments(hashes, at, window).places

    anchors = spark.sparkContext.broadcast(occurrences(rows.select("text"), all_anchors))
    segments = stored(_segments(rows, anchors, window, False), "segments")

    # A segment that repeats as a whole goes, except at its first place.
    place = F.struct("doc", "start")
    distinct = stored(segments.groupBy("anchor", "segment").agg(F.min(place).alias("first"), F.count("*").alias("n"), F.max("windows").alias("windows"), F.max("again").alias("again")), "distinct")
    repeats = segments.join(distinct.where("n > 1").select("anchor", "segment", "first"), ["anchor", "segment"]).where(place != F.col("first"))
    copies = repeats.select(F.col("doc").alias("id"), "start", (F.col("start") + F.col("windows")).alias("stop"))

    # Only anchors with differing segments, or one that holds its anchor twice, need an index.
    size = F.sum(F.col("windows") + window - 1).alias("words")
    mixed = distinct.groupBy("anchor").agg(F.min("segment").alias("a"), F.max("segment").alias("b"), F.max("again").alias("again"), size)
    mixed = stored(mixed.where((F.col("a") != F.col("b")) | F.col("again")).select("anchor", "words"), "mixed")

    # At most one anchor for every SHARD_WORDS words of the table.
    large = mixed.where(F.col("words") > SHARD_WORDS).select("anchor").collect()
    crowded = spark.sparkContext.broadcast(np.array([r.anchor for r in large], np.int64))
    if large:
        singles = stored(_single_windows(rows, crowded, window), "singles")
        firsts = singles.groupBy("segment").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
        later = singles.join(firsts, "segment").where(place != F.col("first"))
        copies = copies.union(later.select(F.col("doc").alias("id"), "start", (F.col("start") + 1).alias("stop")))

    mixed = mixed.where(F.col("words") <= SHARD_WORDS)
    marked = spark.sparkContext.broadcast(occurrences(mixed.select("anchor"), lambda x: iter([np.repeat(x.to_numpy().view(np.uint64), 2)])))
    indexed = _segments(rows, marked, window, True, crowded).groupBy("anchor", "segment").agg(F.min(F.struct("doc", "start", "words")).alias("first"))
    indexed = stored(indexed.select("anchor", "first.*"), "indexed")
    total = indexed.agg(F.sum(F.octet_length("words") / 8)).first()[0] or 0
    shards = int(total // SHARD_WORDS) + 1

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc", "start"])
        pieces = [np.frombuffer(w, np.uint64) for w in part["words"]]
        lengths = np.array([len(p) for p in pieces])
        _, symbols = np.unique(np.concatenate(pieces), return_inverse=True)
        begins = np.cumsum(lengths + 1) - lengths - 1
        joined = np.zeros(int((lengths + 1).sum()), np.int64)
        joined[np.arange(lengths.sum()) + np.repeat(np.arange(len(pieces)), lengths)] = symbols + 1
        at, row = window_rows(joined, window)
        # Places are in table order, so the first one of a row range is its earliest.
        _, earliest = np.unique(row, return_index=True)
        later = np.delete(at, earliest)
        piece = np.searchsorted(begins, later, side="right") - 1
        cut = np.flatnonzero(np.diff(later, prepend=-2) != 1)  # runs of windows; a separator lies between pieces
        own, width = part.iloc[piece[cut]], np.diff(cut, append=len(later))
        start = own["start"].to_numpy() + (later - begins[piece])[cut]
        return pd.DataFrame({"id": own["doc"].to_numpy(), "start": start, "stop": start + width})

    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards))
    found = indexed.withColumn("shard", shard).groupBy("shard").applyInPandas(search, "id long, start long, stop long")
    return found.union(copies)


def drop_repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word that a repeated window covers.

    Adds to ``row``, a struct of the given columns, ``n_words``, ``n_removed`` and
    ``kept_text``: the kept words joined by one space. Null texts have no words. Rows with the
    same key and text are one document and lose the same words. Other texts under that key
    are documents of their own, in the order of a hash; those without a key come first.
    """
    found = repeated_windows(docs, window, key, text)
    begins = F.shiftleft(F.shiftright("start", COUNT_BITS), COUNT_BITS)
    own = found.select("id", begins.alias("first"), (F.col("start") - begins).alias("start"), (F.col("stop") - begins).alias("stop"))
    cuts = own.groupBy("id", "first").agg(F.collect_list(F.struct("start", "stop")).alias("cuts"))
    id_, _, first = _keyed(docs, key, text)
    rows = docs.select(F.struct("*").alias("row"), id_, first)

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        out = []
        for value, begin, end in zip(texts, starts, stops, strict=True):
            words = (value or "").encode().split()  # bytes split at ASCII white space only
            if begin is None:
                out.append((len(words), 0, b" ".join(words).decode()))
                continue
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, np.asarray(begin), 1)
            np.add.at(change, np.asarray(end) + window - 1, -1)
            keep = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            out.append((len(words), len(words) - len(keep), b" ".join([words[k] for k in keep]).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])

    return rows.join(cuts, ["id", "first"], "left").select("row", cut(f"row.{text}", "cuts.start", "cuts.stop").alias("out")).select("row", "out.*")
