"""Every version of a keyed table's rows, with the period in which each was valid.

A version begins at the time of its change and ends where the key's next one begins. Periods
follow from the change times alone, so late, resent and reordered changes lead to the same
history. The version of a table without any change time, such as its first load, comes first.

A key with very many versions is cut into spans of time. Its versions are numbered within a
span, so that no task holds them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Versions of one key that a task numbers at once; keys with more are cut into months.
CROWDED_VERSIONS = 100_000


def distinct_versions(changes: DataFrame, key: str, at: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per key and time: the change greatest by ``order``, then by ``values``.

    Repeats collapse before the shuffle.
    """
    greatest = F.max(F.struct(*order, *values)).alias("_v")
    return changes.groupBy(key, at).agg(greatest).select(key, at, "_v.*")


def version_history(
    changes: DataFrame,
    key: str,
    at: str,
    order: list[str],
    values: list[str],
    crowded: int = CROWDED_VERSIONS,
) -> DataFrame:
    """``(key, version, valid_from, valid_to, order..., values...)`` from rows with a change time ``at``.

    A null time comes before all others. ``version`` counts 1, 2, 3 ... in time order and
    ``valid_to`` is null for a key's last version. Of several changes at one time, the greatest
    by ``order`` and ``values`` counts (nulls lowest). A history's own rows can be given again
    with further changes, ``valid_from`` as their time, which extends it.
    """
    versions = distinct_versions(changes, key, at, order, values).withColumnRenamed(at, "valid_from")
    many = versions.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > crowded).select(key, F.lit(True).alias("_cut"))
    spans = versions.join(many, key, "left").withColumn("_span", F.when(F.col("_cut"), F.trunc("valid_from", "month")))
    within = Window.partitionBy(key, "_span").orderBy("valid_from")
    numbered = spans.withColumn("_n", F.row_number().over(within)).withColumn("_next", F.lead("valid_from").over(within))
    # Only keys that were cut have more than one span; theirs go on where the last one stopped.
    sizes = spans.where("_cut").groupBy(key, "_span").agg(F.count(F.lit(1)).alias("_size"), F.min("valid_from").alias("_first"))
    by_span = Window.partitionBy(key).orderBy("_span")
    steps = sizes.select(
        F.col(key).alias("_key"),
        F.col("_span").alias("_of"),
        F.sum("_size").over(by_span.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.lead("_first").over(by_span).alias("_after"),
    )
    both = numbered.join(steps, (F.col(key) == F.col("_key")) & F.col("_span").eqNullSafe(F.col("_of")), "left")
    return both.select(
        key,
        (F.col("_n") + F.coalesce("_before", F.lit(0))).cast("int").alias("version"),
        "valid_from",
        F.coalesce("_next", "_after").alias("valid_to"),
        *order,
        *values,
    )


def as_of(history: DataFrame, moment) -> DataFrame:
    """The versions valid at ``moment``, at most one per key: the table as it was then.

    A version holds from its ``valid_from`` on and no longer at its ``valid_to``.
    """
    when = F.lit(moment)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= when)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > when)))
