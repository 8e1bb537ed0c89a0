"""Counts, previews, lookups and row rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from forecourt.functions.text import display_line


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``n``: the number of rows (partial and final aggregate)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def reconcile_counts(spark: SparkSession, layers: list[tuple[str, DataFrame]], against: str | None = None) -> DataFrame:
    """Row count per layer and its drift from a reference layer (the first by default).

    Each layer is counted by its own partial aggregate; the counts form a table with
    one row per layer, so the drift is computed on a handful of rows.
    """
    if not layers:
        raise ValueError("at least one layer is needed")
    ref = against or layers[0][0]
    counted = None
    for name, df in layers:
        one = df.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit(name).alias("layer"), "n")
        counted = one if counted is None else counted.unionByName(one)
    ref_n = counted.where(F.col("layer") == ref).select(F.col("n").alias("_ref"))
    return counted.crossJoin(ref_n).select("layer", "n", (F.col("n") - F.col("_ref")).alias("delta"))


def preview(df: DataFrame, n: int = 9, order: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order``, the first ``n`` in that order.

    Unordered, it stops reading once ``n`` rows are found; ordered, it plans as a
    per-task top-n followed by a final merge (``TakeOrderedAndProject``).
    """
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)


def lookup_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """The rows whose ``key`` equals ``value``; empty when there is none.

    The equality filter is pushed into the Parquet scan, and row groups whose key
    statistics exclude the value are skipped.
    """
    return df.where(F.col(key) == F.lit(value))


def format_rows(df: DataFrame, label: str, parts: list[tuple[str, Column | str]], keep: list[str] | None = None) -> DataFrame:
    """Render each row as ``Label row : { a: 1 - b: 2}`` in a ``line`` column."""
    return df.select(*(keep or []), display_line(label, parts).alias("line"))


def outcome_table(spark: SparkSession, outcomes: list[str], counts: DataFrame, name: str = "outcome") -> DataFrame:
    """Counts per outcome with every listed outcome present (0 where none fell there).

    ``counts`` has ``outcome`` and ``n``; the fixed list of outcome names is joined
    to it, so the result has exactly one row per listed outcome.
    """
    names = spark.createDataFrame([(o,) for o in outcomes], StructType([StructField(name, StringType(), False)]))
    return names.join(counts, name, "left").select(name, F.coalesce(F.col("n"), F.lit(0)).cast(LongType()).alias("n"))
