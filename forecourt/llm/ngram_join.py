"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

A document's n-grams are ordered from rare to frequent. Two sets that are similar enough
share one of the first few (the prefix), so documents are joined on prefix n-grams only.
Sizes, positions and the spread of hashes rule out most joined pairs; the others are
verified on their whole sets, each pair once.

Equal sets are joined as one. N-grams that occur once in the table are known from a sketch
and never shuffled, so a document with enough wording of its own costs nothing beyond its
scan. A group of near copies isn't expanded into all pairs. Its members are compared with a
central one. Two members that don't both link with the centre can only be similar if they
share an n-gram that the centre lacks, or enough of the centre's own; so they are joined again
on the n-grams outside the centre, round by round, until groups are small.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.components import connected_components
from forecourt.llm.sketch import Occurrences, occurrences
from forecourt.llm.words import grams, mix, word_hashes
from forecourt.session import work_dir

WORDS, PERCENT = 5, 75
#: Occurrences of an n-gram that one task joins; a more frequent one is dealt to several.
SPREAD = 10_000
#: Sets under one n-gram that are compared pair by pair; more are compared with a centre first.
PAIRED = 8
CENTRE_ROUNDS = 2


def gram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text; the whole text if it has fewer words."""
    for _, hashes, at in word_hashes(texts, fold_case=True):
        every = grams(hashes, words)
        for start, end in zip(at[:-1], at[1:], strict=True):
            if end - start >= words:
                yield np.unique(every[start : end - words + 1])
            elif end > start:
                yield grams(np.append(hashes[start:end], np.uint64(end - start)), int(end - start) + 1)
            else:
                yield np.empty(0, np.uint64)


def set_id(found: np.ndarray) -> int:
    """A 64-bit identity of a sorted set."""
    return int((found * (np.arange(len(found), dtype=np.uint64) * np.uint64(2) + np.uint64(0x9E3779B97F4A7C15))).sum(dtype=np.uint64).astype(np.int64))


def _prefixes(docs: DataFrame, seen, words: int, percent: int) -> DataFrame:
    """Per document: its set's id and size, and the prefix n-grams that may occur elsewhere."""
    schema = "id long, set long, n long, own long, prefix array<struct<gram:long,part:int,pos:int>>"
    entry = pa.struct([("gram", pa.int64()), ("part", pa.int32()), ("pos", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: Occurrences = seen.value
        for batch in batches:
            sets, sizes, owned, offsets, parts = [], [], [], [0], []
            for found in gram_sets(batch.column(1), words):
                n = len(found)
                sets.append(set_id(found))
                sizes.append(n)
                may, length = table.may_repeat(found), n - -(-percent * n // 100) + 1 if n else 0
                unique = n - int(may.sum())
                owned.append(unique)
                if unique < length:
                    found = found[may]
                    count = table.count(found)
                    first = np.lexsort((found, count))[: length - unique]
                    part = set_part(sets[-1], count[first])
                    parts.append((found[first].astype(np.int64), part, np.arange(unique, length, dtype=np.int32)))
                offsets.append(offsets[-1] + max(0, length - unique))
            columns = [np.concatenate(c) if parts else np.empty(0, np.int64) for c in (zip(*parts, strict=True) if parts else [[]] * 3)]
            values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, entry, strict=True)], fields=list(entry))
            prefix = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sets, sizes, owned)), prefix], names=["id", "set", "n", "own", "prefix"]
            )

    return docs.mapInArrow(run, schema)


def set_part(identity: int, count: np.ndarray) -> np.ndarray:
    """The part of a frequent n-gram's documents that a set belongs to."""
    return ((identity & 0x7FFFFFFF) % (count // SPREAD + 1)).astype(np.int32)


def _may_link(a: str, b: str, percent: int) -> str:
    """Size and positional filter: if all were shared that can be, would it be enough?

    N-grams that occur once come first in the order and can't be shared.
    """
    shared = f"least({a}.pos - {a}.own, {b}.pos - {b}.own) + least({a}.n - {a}.pos, {b}.n - {b}.pos)"
    return f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n) AND {100 + percent} * ({shared}) >= {percent} * ({a}.n + {b}.n)"


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar enough."""

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        enough = percent * (len(x) + len(y))
        cuts = np.arange(1, 16, dtype=np.uint64) << np.uint64(60)
        spread = [np.diff(np.searchsorted(s, cuts), prepend=0, append=len(s)) for s in (x, y)]
        for s, z in zip(spread, (x, y), strict=True):
            s[-1] = len(z) - s[:-1].sum()
        if (100 + percent) * int(np.minimum(*spread).sum()) < enough:  # suffix filter: parts of the hash range
            return False
        both = np.concatenate((x, y))
        both.sort()
        return (100 + percent) * int((both[1:] == both[:-1]).sum()) >= enough

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(k) for k in (2, 3))
            keep = [similar(np.frombuffer(p.as_py(), np.uint64), np.frombuffer(q.as_py(), np.uint64)) for p, q in zip(x, y, strict=True)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    one, two = sets.toDF("a", "grams_a"), sets.toDF("b", "grams_b")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "grams_a", "grams_b").mapInArrow(run, "a long, b long")


def _pairs(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets ``(a, b)`` under one key that aren't connected and may link.

    Similar sets have enough left after the first n-gram that they share; later ones needn't find them again.
    """
    left = f"{100 + percent} * least(x.n - x.pos, y.n - y.pos) >= {percent} * (x.n + y.n)"
    pairs = rows.alias("x").join(rows.alias("y"), F.expr(f"x.key = y.key AND x.component < y.component AND {left}"))
    return pairs.select(F.col("x.set").alias("a"), F.col("y.set").alias("b"))


def _compared(pairs: DataFrame, sets: DataFrame, seen, percent: int) -> DataFrame:
    """Compare sets with their centres.

    Adds ``shared`` (n-grams in common), ``linked``, and ``rest``: the set's prefix in an
    order that puts the centre's n-grams last, without these and without unique ones.
    """
    entry = pa.struct([("gram", pa.int64()), ("pos", pa.int32())])
    schema = "set long, n long, own long, component long, centre long, centre_n long, shared long, linked boolean, rest array<struct<gram:long,pos:int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: Occurrences = seen.value
        for batch in batches:
            shared, linked, rest = [], [], []
            for own, x, y in zip(*(batch.column(c).to_pylist() for c in ("own", "grams", "centre_grams")), strict=True):
                found, centre = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                n = len(found)
                outside = found[~np.isin(found, centre, assume_unique=True)]
                shared.append(n - len(outside))
                linked.append((100 + percent) * shared[-1] >= percent * (n + len(centre)))
                outside = outside[table.may_repeat(outside)]
                first = np.lexsort((outside, table.count(outside)))[: max(0, n - -(-percent * n // 100) + 1 - own)]
                rest.append([{"gram": g, "pos": own + k} for k, g in enumerate(outside[first].astype(np.int64).tolist())])
            columns = [pa.array(shared, pa.int64()), pa.array(linked, pa.bool_()), pa.array(rest, pa.list_(entry))]
            kept = batch.schema.names[:6]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, *columns], names=[*kept, "shared", "linked", "rest"])

    one, two = sets.toDF("set", "grams"), sets.toDF("centre", "centre_grams")
    wide = pairs.join(one, "set").join(two, "centre")
    return wide.select("set", "n", "own", "component", "centre", "centre_n", "grams", "centre_grams").mapInArrow(run, schema)


def _pairs_within_centre(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs that may link by what both share with their centre alone.

    Sets that link with the centre are connected through it. One that doesn't shares too little
    with it for any partner of the centre's size or more, so partners are smaller than the centre.
    """
    enough = lambda shared, sizes: f"{100 + percent} * {shared} >= {percent} * ({sizes})"
    smaller = compared.where("n < centre_n")
    least = smaller.groupBy("centre").agg(F.min("n").alias("least"))
    apart = compared.where("NOT linked").join(least, "centre").where(enough("shared", "n + least"))
    meet = f"x.centre = y.centre AND x.component <> y.component AND {enough('least(x.shared, y.shared)', 'x.n + y.n')}"
    pairs = apart.alias("x").join(smaller.alias("y"), F.expr(meet))
    return pairs.select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b"))


def _marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents ``(id, text)`` that ``ids`` may name, so that a join moves few other texts."""
    hashed = lambda column: mix(column.drop_null().to_numpy().view(np.uint64))
    marks = occurrences(ids.select("id"), lambda column: iter([np.repeat(hashed(column), 2)]))
    marks = rows.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marks.value.may_repeat(hashed(batch.column(0)))))

    return rows.where("id IS NOT NULL").mapInArrow(run, rows.schema)


def _gram_sets_of(docs: DataFrame, words: int) -> DataFrame:
    """``(set, grams)`` of documents ``(set, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in gram_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["set", "grams"])

    return docs.mapInArrow(run, "set long, grams binary")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``(key, n_shingles, component_id)``.

    Documents link when their sets share at least ``percent`` of their union. Words are
    compared without the case of A-Z. A document with fewer than ``words`` words has one
    n-gram, all of it; one without words has none and links with nothing. The component is
    the smallest key reachable by links. Sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    root = work_dir(spark, "ngram-join")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{root}/{name}")

    rows = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    seen = spark.sparkContext.broadcast(occurrences(rows.select("text"), lambda texts: gram_sets(texts, words)))
    found = stored(_prefixes(rows, seen, words, percent), "prefixes")

    own = found.where("n > 0").groupBy("set").agg(F.min("id").alias("first"))
    joined = (
        found.where("size(prefix) > 0")
        .select("set", "n", "own", F.explode("prefix").alias("p"))
        .select(F.col("p.gram").alias("gram"), F.col("p.part").alias("part"), "set", "n", "own", F.col("p.pos").alias("pos"))
        .distinct()
    )
    group = Window.partitionBy("gram", "part").orderBy("pos", "set")
    centre = F.first(F.struct("set", "n", "own", "pos")).over(group)
    live = stored(joined.withColumn("centre", centre), "joined")

    # First each set with the centre it shares most n-grams with.
    near = live.where(f"set <> centre.set AND {_may_link('live', 'centre', percent)}".replace("live.", ""))
    best = near.groupBy("set", F.col("centre.set").alias("b")).count().groupBy("set").agg(F.max(F.struct("count", "b"))["b"].alias("b"))
    needed = live.groupBy("gram").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low < high").select("gram")
    live = stored(live.drop("centre", "part").join(needed, "gram", "left_semi"), "live")
    ids = stored(live.select("set").distinct().join(own, "set").select("set", F.col("first").alias("id")), "ids")
    texts = _marked(rows, ids).join(ids, "id").select("set", "text").dropDuplicates(["set"])
    sets = stored(_gram_sets_of(texts, words), "sets")
    links = stored(_verified(best.withColumnRenamed("set", "a"), sets, percent), "links")

    # Then, round by round, the groups of sets that share an n-gram and aren't connected yet.
    groups = connected_components(links)
    live = live.join(groups.withColumnRenamed("id", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    open_rows, pairs = live.withColumn("key", F.col("gram")), []
    for k in range(CENTRE_ROUNDS):
        group = open_rows.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("rows"), F.min(F.struct("own", "n", "set")).alias("centre")
        )
        open_rows = stored(open_rows.join(group.where("low < high").select("key", "rows", "centre"), "key"), f"open-{k}")
        if k == 0:  # most sets are settled by now and needn't move again
            sets = stored(sets.join(open_rows.select("set").distinct(), "set", "left_semi"), "open-sets")
        large = open_rows.where((F.col("rows") > PAIRED) & (F.col("set") != F.col("centre.set")))
        compared = large.select("set", "n", "own", "component", F.col("centre.set").alias("centre"), F.col("centre.n").alias("centre_n")).distinct()
        compared = stored(_compared(compared, sets, seen, percent), f"compared-{k}")
        pairs += [_pairs(open_rows.where(F.col("rows") <= PAIRED), percent), _pairs_within_centre(compared, percent)]
        links = links.union(compared.where("linked").select(F.col("set").alias("a"), F.col("centre").alias("b")))
        open_rows = compared.select("set", "n", "own", "component", "centre", F.explode("rest").alias("p"))
        open_rows = open_rows.select(F.xxhash64("centre", "p.gram").alias("key"), "set", "n", "own", "component", F.col("p.pos").alias("pos"))
    pairs = stored(functools.reduce(DataFrame.union, pairs, _pairs(open_rows, percent)).distinct(), "pairs")
    links = links.union(stored(_verified(pairs, sets, percent), "more-links"))

    whole = connected_components(links).toDF("set", "component")
    classes = own.join(whole, "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    members = classes.join(smallest, "component").select("set", "component_id")
    return found.join(members, "set", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )
