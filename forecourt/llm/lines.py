"""Removal of lines that many documents share, with a store that grows batch by batch.

A line's key is the line without white space at its ends, A-Z in lower case. The store
keeps, per key, the number of documents that hold it, as sorted runs on levels: every
batch adds one run to level 0, and a full level is merged into one run of the next
level, so a key is rewritten only once per level however many batches arrive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A 64-bit key of a line, or null for a line of white space only."""
    bare = F.btrim(line, F.lit(WHITE))
    return F.when(bare != "", F.xxhash64(F.translate(bare, UPPER, UPPER.lower())))


class LineRuns:
    """Levelled runs of ``(key, n_docs)`` under ``root``, each sorted by key.

    ``runs`` lists the live runs per level and can be kept by the caller and passed to
    a later session. Merged runs are left in place for readers that still use them.
    """

    def __init__(self, spark: SparkSession, root: str, fanout: int = 4, runs: list[list[str]] | None = None):
        self.spark, self.root, self.fanout = spark, root, fanout
        self.runs = [list(level) for level in runs or []]

    def add(self, docs: DataFrame, text: str = "text") -> None:
        """Add the lines of a batch as a run; merge levels that are full."""
        keys = F.array_distinct(F.transform(split_lines(docs[text]), line_key))
        counts = docs.select(F.explode(keys).alias("key")).where("key IS NOT NULL")
        self._write(counts.groupBy("key").agg(F.count("*").alias("n_docs")), 0)
        level = 0
        while len(self.runs[level]) >= self.fanout:
            merged, self.runs[level] = self._merged(self.runs[level]), []
            level += 1
            self._write(merged, level)

    def frequent(self, min_docs: int) -> DataFrame:
        """Keys that at least ``min_docs`` of the documents added so far hold."""
        paths = [p for level in self.runs for p in level]
        if not paths:
            return self.spark.createDataFrame([], "key long")
        return self._merged(paths).where(F.col("n_docs") >= min_docs).select("key")

    def clean(self, docs: DataFrame, min_docs: int, text: str = "text") -> DataFrame:
        """The documents with every line dropped whose key is frequent.

        Adds ``kept_text``, ``n_lines`` (before) and ``n_dropped`` to ``row``, a struct of
        the given columns, so that no column name can clash. Lines are matched per
        distinct text; a text that loses nothing stays as it is (null becomes empty).
        """
        rows = docs.select(F.struct("*").alias("row"), F.xxhash64(docs[text]).alias("body_key"))
        body = F.col(f"row.{text}")
        keys = F.array_distinct(F.transform(split_lines(body), line_key))
        held = rows.select("body_key", F.explode(keys).alias("key")).where("key IS NOT NULL")
        bad = (
            held.join(self.frequent(min_docs), "key", "left_semi")
            .groupBy("body_key")
            .agg(F.collect_set("key").alias("bad"))
        )
        lines = split_lines(body)
        kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("bad", line_key(x)), F.lit(False)))
        return (
            rows.join(bad, "body_key", "left")
            .select("row", F.size(lines).alias("n_lines"), F.when(F.col("bad").isNull(), lines).otherwise(kept).alias("kept"))
            .select("row", F.array_join("kept", "\n").alias("kept_text"), "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"))
        )

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths).groupBy("key").agg(F.sum("n_docs").alias("n_docs"))

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.root}/level={level}-{uuid.uuid4().hex[:12]}"
        counts.sortWithinPartitions("key").write.parquet(path)
        while len(self.runs) <= level:
            self.runs.append([])
        self.runs[level].append(path)


def index_in_batches(docs: DataFrame, root: str, batches: int = 4, fanout: int = 4, key: str = "doc_id") -> LineRuns:
    """Fill a new store from a table, dealt into batches by a hash of its key."""
    store = LineRuns(docs.sparkSession, root, fanout)
    for k in range(batches):
        store.add(docs.where(F.pmod(F.xxhash64(docs[key]), F.lit(batches)) == k))
    return store
