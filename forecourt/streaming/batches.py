"""Exactly-once micro-batch outputs for ``foreachBatch`` jobs.

``foreachBatch`` may run a micro-batch again after a failure, with the same batch
id. Each run of a batch writes its outputs to a fresh attempt folder and then adds a
commit record; readers only see committed attempts, one per batch id. Outputs are a
pure function of the batch's input and of earlier committed batches, so any two
committed attempts of one batch hold the same rows. Nothing is overwritten or
deleted, and a crash between writing and committing leaves only an unread folder.

Layout under ``root``: ``<output>/b<n>-<attempt>/`` for each output and
``commits/b<n>-<attempt>/`` with one record per committed attempt. The commit log
has one small row per micro-batch, so reading it is cheap.

Outputs that later batches read again can be compacted: once enough runs of one level
exist, a commit merges them into a run of the next level, and its record lists the runs that
hold the output now. A batch then reads a number of runs that grows with the logarithm of
the number of batches. Merged runs are left for a retention job to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

#: Runs of one level that are merged into one of the next.
FAN_IN = 8

RUN_SCHEMA = StructType(
    [StructField("output", StringType(), False), StructField("level", IntegerType(), False), StructField("folder", StringType(), False)]
)

COMMIT_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("attempt", StringType(), False),
        StructField("last_id", LongType(), True),
        StructField("rows", LongType(), True),
        StructField("runs", ArrayType(RUN_SCHEMA), True),
    ]
)


class BatchStore:
    """Committed per-batch outputs of one streaming job under ``root``.

    ``merged`` names the outputs to compact, each with the function that merges the rows of
    several runs. Only the writer needs it.
    """

    def __init__(self, spark: SparkSession, root: str, merged: dict[str, Callable[[DataFrame], DataFrame]] | None = None, fan_in: int = FAN_IN):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merged = merged or {}
        self.fan_in = fan_in
        # The query that owns this store is its only writer, so after one read of
        # the commit log its own commits keep this copy current.
        self._known: list[dict] | None = None

    def _path(self, name: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{name}/b{batch_id:010d}-{attempt}"

    def commits(self, before: int | None = None) -> list[dict]:
        """One committed attempt per batch id (the smallest attempt id), in batch order."""
        try:
            log = (
                self.spark.read.schema(COMMIT_SCHEMA)
                .option("recursiveFileLookup", "true")
                .parquet(f"{self.root}/commits")
            )
            log.limit(1).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []  # no commit yet
        if before is not None:
            log = log.where(F.col("batch_id") < F.lit(before))
        chosen = log.groupBy("batch_id").agg(F.min_by(F.struct("attempt", "last_id", "rows", "runs"), "attempt").alias("c"))
        rows = chosen.select("batch_id", "c.attempt", "c.last_id", "c.rows", "c.runs").orderBy("batch_id").collect()
        return [r.asDict() for r in rows]

    def read(
        self,
        name: str,
        schema: StructType,
        before: int | None = None,
        last_only: bool = False,
        commits: list[dict] | None = None,
    ) -> DataFrame:
        """The committed rows of output ``name`` (all batches, or the latest one).

        ``commits`` may pass an already read commit list to save a job.
        """
        done = commits if commits is not None else self.commits(before)
        paths = self.paths(name, done[-1:] if last_only else done)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def paths(self, name: str, commits: list[dict] | None = None) -> list[str]:
        """The folders that hold output ``name`` after these commits (all by default)."""
        done = commits if commits is not None else self.commits()
        runs = [r for r in (done[-1]["runs"] or []) if r["output"] == name] if done else []
        return [f"{self.root}/{r['folder']}" for r in runs] or [self._path(name, c["batch_id"], c["attempt"]) for c in done]

    def last_id(self, before: int, commits: list[dict] | None = None) -> int:
        """The greatest id handed out by committed batches before ``before`` (0 if none)."""
        done = commits if commits is not None else self.commits(before)
        ids = [c["last_id"] for c in done if c["last_id"] is not None and c["batch_id"] < before]
        return max(ids) if ids else 0

    def prior(self, batch_id: int) -> list[dict] | None:
        """Commits before ``batch_id``, or None when ``batch_id`` itself is committed."""
        if self._known is None:
            self._known = self.commits()
        done = [c for c in self._known if c["batch_id"] <= batch_id]
        if any(c["batch_id"] == batch_id for c in done):
            return None
        return [c for c in done if c["batch_id"] < batch_id]

    def commit(
        self,
        batch_id: int,
        outputs: dict[str, DataFrame],
        id_column: str | None = None,
        count: str | None = None,
        previous_id: int = 0,
    ) -> dict:
        """Write every output of this attempt, then record the commit.

        With ``id_column`` the commit keeps the greatest id written to output
        ``count`` (or the previous greatest when the batch stored nothing).
        """
        attempt = uuid.uuid4().hex
        for name, df in outputs.items():
            df.write.mode("errorifexists").parquet(self._path(name, batch_id, attempt))
        last_id = None
        rows = None
        if count is not None:
            written = self.spark.read.parquet(self._path(count, batch_id, attempt))
            agg = written.agg(F.count(F.lit(1)).alias("n"), *([F.max(id_column).alias("m")] if id_column else [])).collect()[0]
            rows = int(agg["n"])
            if id_column:
                last_id = int(agg["m"]) if agg["m"] is not None else previous_id
        runs = self._compacted(batch_id, attempt, outputs)
        record = self.spark.createDataFrame([(batch_id, attempt, last_id, rows, [tuple(r.values()) for r in runs])], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").parquet(self._path("commits", batch_id, attempt))
        done = {"batch_id": batch_id, "attempt": attempt, "last_id": last_id, "rows": rows, "runs": runs}
        if self._known is not None:
            self._known = sorted(self._known + [done], key=lambda c: c["batch_id"])
        return done

    def _compacted(self, batch_id: int, attempt: str, outputs: dict[str, DataFrame]) -> list[dict]:
        """The runs of the merged outputs after this batch: those before it and its own, merged where due."""
        earlier = [c for c in (self._known if self._known is not None else self.commits(batch_id)) if c["batch_id"] < batch_id]
        runs = [{k: r[k] for k in RUN_SCHEMA.names} for r in (earlier[-1]["runs"] or [])] if earlier else []
        for name, merge in self.merged.items():
            level, folder = 0, f"{name}/b{batch_id:010d}-{attempt}"
            schema = outputs[name].schema
            while True:
                runs.append({"output": name, "level": level, "folder": folder})
                same = [r for r in runs if r["output"] == name and r["level"] == level]
                if len(same) < self.fan_in:
                    break
                level, folder = level + 1, f"{name}/b{batch_id:010d}-{attempt}-merged{level + 1}"
                rows = self.spark.read.schema(schema).parquet(*[f"{self.root}/{r['folder']}" for r in same])
                merge(rows).write.mode("errorifexists").parquet(f"{self.root}/{folder}")
                runs = [r for r in runs if r not in same]
        return runs
