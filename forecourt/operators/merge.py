"""Set-based merges into keyed tables: pick each key's winning change, then upsert.

A key-value store applies one put per row; here the whole batch of changes is
reduced to one winner per key with a grouped ``max`` over a struct (the ordering
columns first, then the values), which Spark combines map-side, so a key with
millions of changes still leaves one row per task before the shuffle. The merge is a
single full outer join on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(changes: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the change greatest by ``order`` then by ``values``.

    Comparison is left to right; strings compare in byte order and NULL is lowest.
    Exact repeats collapse, so the winner is the same whatever the input order.
    """
    ranked = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_w")
    win = changes.groupBy(key).agg(ranked)
    return win.select(key, *[F.col(f"_w.{c}").alias(c) for c in order + values])


def upsert_by_key(
    current: DataFrame,
    changes: DataFrame,
    key: str,
    values: list[str],
    carry: list[str] | None = None,
) -> DataFrame:
    """Rows of ``current`` without a change stay; every changed key takes the change.

    ``changes`` holds one row per key. ``carry`` columns of ``changes`` (such as the
    change time) are kept, NULL on untouched rows. No field is merged: a change
    replaces the whole row.
    """
    carry = carry or []
    c = current.alias("c")
    n = changes.withColumn("_changed", F.lit(True)).alias("n")
    joined = c.join(n, F.col(f"c.{key}") == F.col(f"n.{key}"), "full_outer")
    changed = F.col("n._changed").isNotNull()
    cols = [F.coalesce(F.col(f"n.{key}"), F.col(f"c.{key}")).alias(key)]
    cols += [F.when(changed, F.col(f"n.{v}")).otherwise(F.col(f"c.{v}")).alias(v) for v in values]
    for k in carry:
        if k in current.columns:
            cols.append(F.when(changed, F.col(f"n.{k}")).otherwise(F.col(f"c.{k}")).alias(k))
        else:
            cols.append(F.col(f"n.{k}").alias(k))
    return joined.select(*cols)


def merge_summary(current: DataFrame, changes: DataFrame, winners: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Counts that describe a merge of ``changes`` (reduced to ``winners``) into ``current``."""
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"w.{v}").eqNullSafe(F.col(f"c.{v}"))
    stored = current.select(key, *values).alias("c")
    joined = stored.join(winners.alias("w"), F.col(f"c.{key}") == F.col(f"w.{key}"), "full_outer")
    in_c = F.col(f"c.{key}").isNotNull()
    in_w = F.col(f"w.{key}").isNotNull()
    merged = joined.agg(
        F.sum(F.when(in_w & ~in_c, 1).otherwise(0)).cast("bigint").alias("inserted"),
        F.sum(F.when(in_w & in_c, 1).otherwise(0)).cast("bigint").alias("replaced"),
        F.sum(F.when(in_w & in_c & same, 1).otherwise(0)).cast("bigint").alias("same_values"),
        F.sum(F.when(in_c & ~in_w, 1).otherwise(0)).cast("bigint").alias("untouched"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    )
    received = changes.agg(
        F.count(F.lit(1)).cast("bigint").alias("update_rows"),
        F.countDistinct(key).cast("bigint").alias("update_keys"),
    )
    return received.crossJoin(merged).select(
        "update_rows", "update_keys", "inserted", "replaced", "same_values", "untouched", "rows_after"
    )
