"""Near duplicates among embeddings by a forest of random projection trees.

Each tree splits all vectors at a random direction's median, again and again; vectors next
to a split go to both sides, so close pairs are rarely torn apart, and hardly ever in every
tree. The upper splits are fitted on a bounded sample and deal all vectors into leaves of
a size that a task can hold; below, a leaf's own vectors are split until few are left to
compare. Every split can tear a pair apart, so deeper tables get more trees. Links of all
trees are united into components. A set of query vectors is then compared with all vectors,
and trees are added until the components hold nearly all links of these queries. Last, a
vector's links are counted exactly within its component, block against block, without
listing them.

Equal vectors are one vector with a weight throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.components import connected_components
from forecourt.session import work_dir

TREES, SPILL = 8, 0.05
#: Vectors used to fit upper splits, aimed at for a task, and compared at once.
SAMPLE, TASK_ROWS, LEAF_ROWS = 20_000, 20_000, 256
BLOCK_ROWS = 4096
#: Query vectors compared with all vectors, at least, and the share of their links to be found.
QUERIES, RECALL = 2048, 0.99


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Unit vectors in double precision."""
    x = np.array(vectors.tolist(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _split(x: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, float, float]:
    """A direction, every row's place along it, and the bounds of what goes to both sides."""
    direction = rng.standard_normal(x.shape[1])
    place = x @ direction
    low, high = np.quantile(place, [0.5 - SPILL, 0.5 + SPILL])
    return direction, place, low, high


def _fit(x: np.ndarray, depth: int, rng: np.random.Generator) -> tuple | None:
    if depth == 0 or len(x) < 2:
        return None
    direction, place, low, high = _split(x, rng)
    return direction, low, high, _fit(x[place <= high], depth - 1, rng), _fit(x[place >= low], depth - 1, rng)


def _deal(tree: tuple | None, x: np.ndarray, rows: np.ndarray, leaf: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    if tree is None or not len(rows):
        yield leaf, rows
        return
    direction, low, high, left, right = tree
    place = x[rows] @ direction
    yield from _deal(left, x, rows[place <= high], 2 * leaf)
    yield from _deal(right, x, rows[place >= low], 2 * leaf + 1)


def _leaf_links(x: np.ndarray, rows: np.ndarray, least: float, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Split rows until few are left; link each to the first of its group there."""
    if len(rows) > LEAF_ROWS:
        _, place, low, high = _split(x[rows], rng)
        sides = rows[place <= high], rows[place >= low]
        if max(map(len, sides)) == len(rows):  # the direction can't tell the rows apart
            order, half, more = np.argsort(place, kind="stable"), len(rows) // 2, len(rows) // 16
            sides = rows[order[: half + more]], rows[order[half - more :]]
        for side in sides:
            yield from _leaf_links(x, side, least, rng)
        return
    close = x[rows] @ x[rows].T >= least
    np.fill_diagonal(close, True)
    label = np.arange(len(rows))
    while True:
        lower = np.where(close, label[None, :], len(rows)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    moved = np.flatnonzero(label != np.arange(len(rows)))
    yield np.column_stack((rows[moved], rows[label[moved]]))


def near_links(vectors: DataFrame, least: float, trees: int = TREES, seed: int = 11) -> DataFrame:
    """Links ``(a, b)`` that connect the vectors ``(id, vector)`` found to be close.

    Not every close pair is listed: a leaf gives each of its vectors one link to another of
    its group. Vectors of different lengths never link. Each split above and below the
    leaves that tasks get adds a tree there.
    """
    spark = vectors.sparkSession
    stats = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count")).limit(1).collect()
    if not stats:
        return spark.createDataFrame([], "a long, b long")
    width, count = stats[0]
    depth = max(0, int(np.ceil(np.log2(max(1, count / TASK_ROWS)))))
    trees += depth
    forest = [None] * trees
    if depth:
        sample = vectors.where(F.size("vector") == width).orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()
        x = _matrix(sample.sort_values("id")["vector"])
        forest = [_fit(x, depth, np.random.default_rng(seed + k)) for k in range(trees)]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                x = _matrix(part["vector"])
                for k, tree in enumerate(forest):
                    for leaf, rows in _deal(tree if size == width else None, x, np.arange(len(x))):
                        yield part.iloc[rows].assign(tree=k, leaf=leaf, width=size)

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        rng = np.random.default_rng(seed + int(part["tree"].iloc[0]))
        x, rows = _matrix(part["vector"]), np.arange(len(part))
        levels = int(np.ceil(np.log2(max(1, len(part) / LEAF_ROWS))))
        found = np.unique(np.concatenate([links for _ in range(1 + levels) for links in _leaf_links(x, rows, least, rng)]), axis=0)
        ids = part["id"].to_numpy()
        return pd.DataFrame({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    dealt = vectors.select("id", "vector").mapInPandas(deal, "id long, vector array<float>, tree int, leaf long, width int")
    return dealt.groupBy("tree", "leaf", "width").applyInPandas(compare, "a long, b long")


def _share_found(members: DataFrame, least: float) -> float:
    """The mean share of a query vector's links that lie within its component.

    ``members`` are ``(id, vector, component)``. Queries without links don't count.
    """
    step = max(1, members.count() // QUERIES)
    queries = members.where(F.pmod(F.xxhash64("id"), F.lit(step)) == 0).toPandas()
    sides = {size: (part.index.to_numpy(), _matrix(part["vector"]), part["component"].to_numpy()) for size, part in queries.groupby(queries["vector"].map(len))}
    sent = members.sparkSession.sparkContext.broadcast(sides)
    total = len(queries)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, held = np.zeros(total, np.int64), np.zeros(total, np.int64)
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                if size not in sent.value:
                    continue
                index, y, own = sent.value[size]
                x, component = _matrix(part["vector"]), part["component"].to_numpy()
                for at in range(0, len(x), 1024):
                    # Just above the bound, so that rounding can't make a link that no leaf sees.
                    close = x[at : at + 1024] @ y.T >= least + 1e-9
                    n[index] += close.sum(axis=0)
                    held[index] += (close & (component[at : at + 1024, None] == own)).sum(axis=0)
        found = np.flatnonzero(n)
        yield pd.DataFrame({"query": found, "n": n[found], "held": held[found]})

    counts = members.mapInPandas(count, "query long, n long, held long").groupBy("query").agg(F.sum("n").alias("n"), F.sum("held").alias("held"))
    # Every query is close to itself.
    share = counts.where("n > 1").agg(F.avg((F.col("held") - 1) / (F.col("n") - 1))).first()[0]
    return 1.0 if share is None else share


def near_groups(vectors: DataFrame, least: float) -> DataFrame:
    """``(id, component)`` of the vectors ``(id, vector)`` that link with others."""
    links, trees, seed = near_links(vectors, least), TREES, 11
    while True:
        groups = connected_components(links)
        members = vectors.join(groups, "id", "left").select("id", "vector", F.coalesce("component", "id").alias("component"))
        if _share_found(members, least) >= RECALL:
            return groups
        trees, seed = 2 * trees, seed + 1000 * trees
        links = near_links(vectors, least, trees, seed).union(groups)


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """``(id, n)``: the weight of all vectors of the component that are close to each."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    rows = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda k: F.struct(F.least("block", k).alias("low"), F.greatest("block", k).alias("high")),
    )
    dealt = rows.select("component", "id", "vector", "weight", "block", F.explode(cells).alias("cell")).select("*", "cell.low", "cell.high").drop("cell")

    def count(part: pd.DataFrame) -> pd.DataFrame:
        x, weight = _matrix(part["vector"]), part["weight"].to_numpy()
        low, high = part["low"].iloc[0], part["high"].iloc[0]
        block = part["block"].to_numpy()
        n = np.zeros(len(part), np.int64)
        for own, other in {(low, high), (high, low)}:
            a, b = np.flatnonzero(block == own), np.flatnonzero(block == other)
            for at in range(0, len(a), 512):
                n[a[at : at + 512]] += (x[a[at : at + 512]] @ x[b].T >= least) @ weight[b]
        return pd.DataFrame({"id": part["id"], "n": n})

    # Dealt by block pair: rows that lie together by component would all stay in one task.
    dealt = dealt.repartition("component", "low", "high")
    found = dealt.groupBy("component", "low", "high").applyInPandas(count, "id long, n long")
    return found.groupBy("id").agg(F.sum("n").alias("n"))


def near_duplicate_vectors(table: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: ``(key, n_links, component_id, kept)``.

    Vectors link when their cosine is at least ``least``. Null and zero vectors, and those
    with null or non-finite components, link with nothing.
    """
    spark = table.sparkSession
    root = work_dir(spark, "embeddings")
    value = table[vector].cast("array<float>")
    fit = F.coalesce(F.forall(value, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) & F.exists(value, lambda v: v != 0), F.lit(False))
    rows = table.select(table[key].alias("key"), F.when(fit, value).alias("vector"))
    usable = rows.where("vector IS NOT NULL")
    # 0.0 and -0.0 are one component value, in groups and joins alike.
    usable.groupBy("vector").agg(F.min("key").alias("id"), F.count("*").alias("weight")).write.parquet(f"{root}/vectors")
    vectors = spark.read.parquet(f"{root}/vectors")

    groups = near_groups(vectors, least)
    members = vectors.join(groups, "id")
    counts = _count_links(members, least)
    known = vectors.join(groups, "id", "left").join(counts, "id", "left")
    known = known.select("vector", F.coalesce("component", "id").alias("component"), (F.coalesce("n", "weight") - 1).alias("n_links"))
    found = rows.join(known, "vector", "left")
    component = F.coalesce("component", "key")
    return found.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"), (F.col("key") == component).alias("kept"))
