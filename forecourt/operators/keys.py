"""Dense surrogate keys that follow a stated order, computed without a single task.

A global ``row_number()`` over an unpartitioned window funnels every row through one
task, and ``monotonically_increasing_id`` leaves gaps. Instead rows are cut into
blocks: the ordering prefix plus ``minor div block_rows``. Each block holds at most
``block_rows`` rows, so a window numbering rows inside a block is bounded however
skewed the data is (one huge file becomes many blocks). A running sum over the block
sizes (one row per block) gives each block its offset: blocks are cut into ranges, summed
within each range by its own task, and the ranges' totals are added. The result is exactly
``row_number() OVER (ORDER BY order)`` and does not depend on how data is split.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.session import work_dir

DEFAULT_BLOCK_ROWS = 1 << 18


def assign_surrogate_key(
    df: DataFrame,
    name: str,
    order: list[str],
    start: int = 1,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    stage: str | None = None,
) -> DataFrame:
    """Add ``name``: start, start+1, ... without gaps, in ``order``.

    The last ``order`` column must be integral; the others form the major order. The
    order must be unique per row for the numbering to be reproducible. The input is
    read twice (block sizes, then numbering); with ``stage`` it is first written
    there as Parquet, so an expensive input is computed once.
    """
    if not order:
        raise ValueError("an order is required")
    *major, minor = order
    block = F.struct(*[F.col(c) for c in major], F.floor(F.col(minor) / F.lit(block_rows)).alias("_b"))
    if stage is not None:
        df.write.mode("errorifexists").parquet(stage)
        df = df.sparkSession.read.parquet(stage)
    tagged = df.withColumn("_block", block)
    within = Window.partitionBy("_block").orderBy(*[F.col(c) for c in order])
    numbered = tagged.withColumn("_rn", F.row_number().over(within))
    # block sizes: a partial count per task, then one row per block
    sizes = tagged.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _running_sum(sizes)
    joined = numbered.join(offsets, numbered["_block"].eqNullSafe(offsets["_block_o"]), "inner")
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_rn") + F.lit(start - 1)).cast("bigint")
    ).drop("_block", "_block_o", "_offset", "_rn")


def _running_sum(sizes: DataFrame) -> DataFrame:
    """``(_block_o, _offset)``: the rows in all blocks before each block, from ``(_block, _n)``.

    The ranges are as many as the session's shuffle partitions; their totals are the only
    rows that reach the driver. They are stored, since sampling may cut them otherwise next time.
    """
    spark = sizes.sparkSession
    path = work_dir(spark, "key-blocks")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes.repartitionByRange(ranges, "_block").withColumn("_range", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    totals = stored.groupBy("_range").agg(F.sum("_n").alias("n")).orderBy("_range").collect()
    before = itertools.accumulate([0, *(r["n"] for r in totals)])
    bases = spark.createDataFrame([(r["_range"], n) for r, n in zip(totals, before)], "_range int, _base long")
    earlier = Window.partitionBy("_range").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    summed = stored.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return summed.join(F.broadcast(bases), "_range").select(F.col("_block").alias("_block_o"), (F.col("_before") + F.col("_base")).alias("_offset"))
