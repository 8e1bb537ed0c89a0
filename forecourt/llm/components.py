"""Connected components of links that never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in links ``(a, b)``; the component is its smallest id.

    Every round moves each id to the neighbour that comes first in a random order, which
    leaves a fraction of the ids, and follows with the links. Rounds therefore grow with
    the logarithm of a component's width. Hot ids are reduced before the shuffle.
    """
    spark = links.sparkSession
    root = work_dir(spark, "components")
    links = _stored(links.select("a", "b").where("a <> b").distinct(), f"{root}/links-0")
    labels, k = None, 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(c, F.lit(k)), F.col(c).alias("id"))
        nearest = both.groupBy(F.col("a").alias("id")).agg(F.min(order("b")).alias("near"))
        moved = nearest.select("id", F.least(order("id"), F.col("near"))["id"].alias("to"))
        moved = _stored(moved, f"{root}/moved-{k}")
        if labels is None:
            labels = moved.withColumnRenamed("to", "at")
        else:
            step = moved.withColumnRenamed("id", "at")
            labels = labels.join(step, "at", "left").select("id", F.coalesce("to", "at").alias("at"))
            labels = _stored(labels, f"{root}/labels-{k}")
        to_a, to_b = moved.toDF("a", "to_a"), moved.toDF("b", "to_b")
        rest = links.join(to_a, "a").join(to_b, "b").where("to_a <> to_b")
        rest = rest.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct()
        k += 1
        links = _stored(rest, f"{root}/links-{k}")
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = labels.groupBy("at").agg(F.min("id").alias("component"))
    return labels.join(smallest, "at").select("id", "component")


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
