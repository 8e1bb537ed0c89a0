"""Mixing of sources to target weights by entropy balancing.

The mix closest to the given documents (least relative entropy over their words) that
meets a word target per source gives every document of a source the rate exp(lambda).
The convex dual is solved by Newton steps, one source per row, so sources are solved in
parallel where their sums lie. Rates become whole copies: every document gets the whole
part of its rate, and one more copy goes to those whose hash lies below a threshold,
chosen so that the source meets its target. One document per source lies on the
threshold and gives only its leading words.

Only counts per source, and per slice of a source's hash range, leave the documents;
texts are never shuffled, and no source is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """Add ``target`` to one row per source ``(source, source_size)``.

    Weights repeat over the sources in code point order, null last, and share the sum of
    all sizes. No target exceeds ``cap`` times its source; what is over is shared again by
    weight. Sources in the order of cap * size / weight fill up one after the other, so
    the level that the rest reach is the first that its own source can hold.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    values = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sources.withColumn("weight", F.element_at(values, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    limit = F.lit(float(cap)) * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", rest / open_weight).withColumn("fits", F.col("level") * F.col("weight") <= limit)
    level = F.min(F.when(F.col("fits"), F.struct(limit / F.col("weight"), "level"))).over(everything)["level"]
    return levels.withColumn("target", F.least(limit, F.col("weight") * F.coalesce(level, F.lit(0.0)))).drop("weight", "level", "fits")


def newton_rate(size: Column, target: Column) -> Column:
    """exp(lambda) with lambda the root of size * exp(lambda) = target, by Newton steps."""
    step = lambda x, _: x - 1 + target / (size * F.exp(x))
    dual = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)
    return F.when((size > 0) & (target > 0), F.exp(dual)).otherwise(0.0)


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: float = 3.0, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: how often the mix takes it, and how many of its words.

    Returns ``row`` (a struct of the given columns), ``size``, ``source_size``, ``target``,
    ``rate``, ``copies`` (whole copies) and ``part`` (leading words of one more, cut copy).
    Null and empty texts have size 0 and no copies beyond the whole part of the rate.
    Rows that repeat a key share its hash and are treated alike.
    """
    spark = docs.sparkSession
    staged = work_dir(spark, "mixing")
    draw = F.xxhash64(docs[key], F.lit("mix"))
    docs.select(docs[source].alias("source"), draw.alias("draw"), word_count(docs[text]).alias("size")).groupBy("source", "draw").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    ).write.parquet(staged)
    sizes = spark.read.parquet(staged).withColumn("slice", F.shiftright("draw", 52))

    slices = sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    totals = share_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, cap)
    totals = totals.withColumn("rate", newton_rate(F.col("source_size"), F.col("target")))
    totals = totals.withColumn("whole", F.floor(F.col("rate") + 1e-9))
    totals = totals.withColumn("extra", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))
    table = f"{staged}-sources"
    totals.write.parquet(table)
    totals = spark.read.parquet(table)

    by_slice = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(by_slice), F.lit(0)))
    edge = _same_source(slices, totals.select("source", "extra")).where("before <= extra AND extra < before + slice_size")
    inside = _same_source(sizes, edge.select("source", F.col("slice").alias("edge_slice"), "before", "extra")).where("slice = edge_slice")
    by_draw = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(by_draw), F.lit(0)))
    edges = inside.where("before <= extra AND extra < before + size").select(
        "source", F.col("draw").alias("edge"), F.floor((F.col("extra") - F.col("before")) / F.col("rows")).alias("edge_part")
    )
    # Written, so that its size is known: one row per source, which joins without moving texts.
    _same_source(totals, edges, "left").write.parquet(f"{staged}-plan")
    plan = spark.read.parquet(f"{staged}-plan")

    rows = docs.select(F.struct("*").alias("row"), docs[source].alias("source"), draw.alias("draw"), word_count(docs[text]).alias("size"))
    found = _same_source(rows, plan)
    below = F.when(F.col("edge").isNull(), F.col("extra") > 0).otherwise(F.col("draw") < F.col("edge"))
    return found.select(
        "row",
        "size",
        "source_size",
        "target",
        "rate",
        (F.col("whole") + F.when(below, 1).otherwise(0)).cast("int").alias("copies"),
        F.when(F.col("draw") == F.col("edge"), F.least("edge_part", "size")).otherwise(0).cast("long").alias("part"),
    )


def copies(mixed: DataFrame) -> DataFrame:
    """The mixed documents themselves: each copy is a row with the columns of ``row``.

    Texts stay whole. The one document per source that the mix takes in part is taken once
    more if that part is half of it or longer, so a source misses its target by at most half a document.
    """
    once_more = F.when((F.col("part") > 0) & (2 * F.col("part") >= F.col("size")), 1).otherwise(0)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies") + once_more))).select("row.*")


def _same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")
