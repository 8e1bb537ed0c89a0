"""Landed line feeds: one row per delivered text line, as the landing zone records them.

A line table has ``feed_file`` (the delivered file's path), ``line_no`` (1-based line
number in that file, the header being line 1), ``landed_at`` (when that delivery
landed) and ``line`` (the text without its line feed; CRLF files keep a trailing CR).
A *delivery* is the set of rows with one ``(feed_file, landed_at)``. Files may be
delivered again later; only the earliest delivery of each file counts. Rows equal in
``(feed_file, landed_at, line_no)`` are copies of one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import drop_trailing_cr

LINE_COLUMNS = ["feed_file", "line_no", "landed_at", "line"]


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed line table (Parquet) with just its four columns."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def first_landings(lines: DataFrame) -> DataFrame:
    """One row per file: ``feed_file`` and ``first_landed_at``.

    A grouped aggregate with map-side combine: its size is the number of files, not
    lines, so joining it back is broadcast by adaptive execution once measured.
    """
    return lines.groupBy("feed_file").agg(F.min("landed_at").alias("first_landed_at"))


def earliest_delivery(lines: DataFrame) -> DataFrame:
    """The rows of each file's earliest delivery, one per line number.

    Columns: ``feed_file``, ``line_no``, ``first_landed_at`` and ``line`` (as landed,
    trailing CR kept). Later deliveries are left out and copies collapse to one row.
    Spark sorts rows to find the least text of a group, so a task keeps its lines once, and can
    spill them, where a ``distinct`` holds them in two hash tables. Rows are dealt by file and line number first: dealt by file alone, as a join
    may leave them, one large file would be one task.
    """
    firsts = first_landings(lines).withColumnRenamed("feed_file", "_first_file")
    cond = (F.col("feed_file") == F.col("_first_file")) & (F.col("landed_at") == F.col("first_landed_at"))
    return (
        lines.join(firsts, cond, "inner")
        .select("feed_file", "line_no", "first_landed_at", "line")
        .repartition("feed_file", "line_no")
        .groupBy("line_no", "feed_file", "first_landed_at")
        .agg(F.min("line").alias("line"))
        .select("feed_file", "line_no", "first_landed_at", "line")
    )


def skip_header(lines: DataFrame, n: int = 1) -> DataFrame:
    """Drop the first ``n`` lines of every file (``line_no`` is 1-based per file)."""
    return lines.where(F.col("line_no") > F.lit(n))


def data_lines(lines: DataFrame, skip: int = 1) -> DataFrame:
    """Data lines of each file's earliest delivery, header skipped, one trailing CR dropped."""
    return skip_header(earliest_delivery(lines), skip).withColumn("line", drop_trailing_cr("line"))


def data_line_keys(lines: DataFrame, skip: int = 1) -> DataFrame:
    """``(feed_file, line_no)`` of each data line of the earliest deliveries.

    For counting: the same rows as :func:`data_lines` without moving the text.
    """
    firsts = first_landings(lines).withColumnRenamed("feed_file", "_first_file")
    keys = skip_header(lines.select("feed_file", "landed_at", "line_no"), skip)
    cond = (F.col("feed_file") == F.col("_first_file")) & (F.col("landed_at") == F.col("first_landed_at"))
    return keys.join(firsts, cond, "inner").select("feed_file", "line_no").distinct()
