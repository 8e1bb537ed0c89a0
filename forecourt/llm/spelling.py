"""Spelling variants: words one letter apart, and the common form that each goes back to.

Two words are near when one inserted, deleted or replaced letter tells them apart, that is when
their common prefix and suffix together reach the longer length less one. Words are laid out as
padded matrices of code points, and every pair within a tile is compared at once.

Only words that can be near meet in a tile. The edit lies in one of three pieces of the longer
word, so near words agree on all letters outside that piece: each word is dealt once per piece and
length to the group of words with the same outer letters. A pair counts only in the piece where
its common prefix ends, so it counts once. Groups larger than a tile are cut into blocks, and
every two blocks form a tile of their own, on any executor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.staging import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
PIECES = 3
#: Words in a block of a crowded group, and the letters they may have together.
BLOCK_WORDS = 256
BLOCK_LETTERS = 1 << 16
#: Small groups are compared together until a tile has so many words.
TILE_WORDS = 64
#: The side of a word in a tile: both blocks are one, first block, second block; and whom it meets.
OTHER_SIDE = np.array([0, 2, 1])
NEAR = "word string, n_near long, best_n long, best string"


def word_counts(texts: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)`` of the runs of letters in ``text``, with A-Z in lower case.

    Null and empty texts have no words. Texts are read whole, whatever their length.
    """
    runs = F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{min_length},}})"), F.lit(1))
    word = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word")
    counts = texts.select(F.explode(runs).alias("run")).select(word).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def _groups(word: Column) -> Column:
    """The groups of a word: one per piece, as a word of the longer and of the shorter length."""
    size = F.length(word)
    groups = []
    for longer in (size, size + 1):
        for piece in range(PIECES):
            head = F.floor(longer * piece / PIECES).cast("int")
            tail = longer - F.floor(longer * (piece + 1) / PIECES).cast("int")
            slot = longer * PIECES + piece
            outer = F.xxhash64(slot, F.substring(word, F.lit(1), head), F.right(word, tail))
            groups.append(F.struct(slot.alias("slot"), outer.alias("outer")))
    return F.explode(F.array(*groups))


def _tiles(words: DataFrame) -> DataFrame:
    """Deal words to tiles: ``slot``, ``outer`` and ``tile`` name a tile, ``side`` the word's block in it."""
    dealt = words.select("word", "n", _groups(F.col("word")).alias("g")).select("word", "n", "g.*")
    longer = F.floor(F.col("slot") / PIECES)
    room = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.lit(BLOCK_LETTERS) / longer)))
    sizes = dealt.groupBy("slot", "outer").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > room)
    crowded = sizes.select("slot", "outer", F.ceil(F.col("size") / room).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            (F.least(own, other).cast("long") * F.col("blocks") + F.greatest(own, other)).alias("tile"),
            F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"),
        ),
    )
    alone = F.array(F.struct(F.lit(0).cast("long").alias("tile"), F.lit(0).alias("side")))
    placed = dealt.join(crowded, ["slot", "outer"], "left").withColumn("t", F.explode(F.coalesce(meets, alone)))
    placed = placed.select("slot", "outer", "t.tile", "t.side", "n", "word")
    return placed.repartition("slot", "outer", "tile").sortWithinPartitions("slot", "outer", "tile", F.desc("n"), "word")


def _matrix(words: list[str], sizes: np.ndarray) -> np.ndarray:
    """Code points of words, one word a row, padded with zeros."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    out = np.zeros((len(words), int(sizes.max())), np.min_scalar_type(int(points.max())))
    out[np.arange(out.shape[1]) < sizes[:, None]] = points
    return out


def near_words(words: list[str], longer: int, piece: int, own: np.ndarray, meets: np.ndarray) -> np.ndarray:
    """Which words of a tile are near, as a square matrix.

    Compares words with ``own`` equal to the other's ``meets``, where the longer one has
    ``longer`` letters and the common prefix ends in ``piece``.
    """
    sizes = np.array([len(w) for w in words])
    front, back = _matrix(words, sizes), _matrix([w[::-1] for w in words], sizes)
    # The first difference is the length of the common prefix; equal words, which have none, are left out.
    prefix = (front[:, None] != front).argmax(2)
    suffix = (back[:, None] != back).argmax(2)
    near = (prefix + suffix >= longer - 1) & (np.maximum.outer(sizes, sizes) == longer) & (meets[:, None] == own)
    near &= (prefix >= longer * piece // PIECES) & (prefix < longer * (piece + 1) // PIECES)
    np.fill_diagonal(near, False)
    return near


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each tile: how many a word has, and the most frequent of them."""
    kept = None
    for batch in _with_end(batches):
        if batch is not None:
            rows = pa.Table.from_batches([batch])
            kept = rows if kept is None else pa.concat_tables([kept, rows])
        if kept is None or not len(kept):
            continue
        names = [kept[c].to_numpy() for c in ("slot", "outer", "tile")]
        starts = np.flatnonzero(np.concatenate([[True], np.any([a[1:] != a[:-1] for a in names], axis=0)]))
        ends = np.append(starts[1:], len(kept))
        if batch is not None:  # the last tile may go on in the next batch
            starts, ends = starts[:-1], ends[:-1]
        slots, side, n = names[0], kept["side"].to_numpy(), kept["n"].to_numpy()
        words, found, k = kept["word"].to_pylist(), [], 0
        while k < len(starts):
            first, slot = starts[k], slots[starts[k]]
            room = min(TILE_WORDS, max(1, BLOCK_LETTERS * PIECES // int(slot)))
            last = k + 1
            while last < len(starts) and slots[starts[last]] == slot and ends[last] - first <= room:
                last += 1
            stop = ends[last - 1]
            if stop - first > 1:
                tile = np.repeat(np.arange(k, last), ends[k:last] - starts[k:last]) * 4
                sides = side[first:stop]
                near = near_words(words[first:stop], slot // PIECES, slot % PIECES, tile + sides, tile + OTHER_SIDE[sides])
                counts = near.sum(1)
                # Words of a tile stand by falling frequency, so the first near one is the best.
                found += [(first + i, counts[i], first + near[i].argmax()) for i in np.flatnonzero(counts)]
            k = last
        if found:
            rows, counts, best = np.array(found).T
            columns = [[words[i] for i in rows], counts, n[best], [words[i] for i in best]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n_near", "best_n", "best"])
        kept = kept.slice(ends[-1] if len(ends) else 0)


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each word with a form: the last word reached by following forms.

    Each round doubles the steps taken. A form is more frequent than its word, so paths end.
    """
    paths = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        on = paths.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(paths.join(on, "root", "left").select("word", "root", "further"), "spelling-roots")
        paths = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where("further IS NOT NULL").isEmpty():
            return paths


def spelling_variants(texts: DataFrame, min_length: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """Words of ``text`` with their near words, the form each is a variant of, and that form's root.

    A word's ``form`` is its most frequent near word (of equally frequent ones the first by code
    point), if that is at least ``factor`` times as frequent; else null. ``root`` is the word that
    forms lead to, or the word itself. ``n`` counts the word, ``n_near`` its near words and
    ``form_n`` the form. Repeated rows count each time; null, empty and wordless texts add
    nothing, and a table without words gives no rows. Other columns are left alone.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more, or forms could lead back to a word")
    if min_length < 1:
        raise ValueError("min_length must be 1 or more")
    words = stored(word_counts(texts, min_length, min_count), "spelling-words")
    order = F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))
    near = _tiles(words).mapInArrow(_compare, NEAR).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(order).alias("best"))
    often = -F.col("best.n") >= F.col("n") * factor
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(often, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.n")).alias("form_n"),
    )
    forms = stored(forms, "spelling-forms")
    rooted = forms.join(_roots(forms), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
