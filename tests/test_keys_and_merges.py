"""Dense keys against a brute-force row_number, and key-based merges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forecourt.operators.keys import assign_surrogate_key
from forecourt.operators.merge import latest_per_key, merge_summary, upsert_by_key
from forecourt.operators.tables import replace_table_rows
from forecourt.session import unique_name, work_dir


def _rows(n, files, seed):
    rng = random.Random(seed)
    out = set()
    while len(out) < n:
        out.add((f"f{rng.randrange(files)}", rng.randrange(1, 500)))
    return [(f, ln, rng.randrange(3)) for f, ln in out]


def test_dense_keys_equal_row_number(spark):
    for seed, block in [(1, 3), (2, 7), (3, 1000)]:
        rows = _rows(300, 5, seed)
        df = spark.createDataFrame(rows, "feed_file string, line_no long, grp int").repartition(7)
        # a skewed major order: one group holds most rows
        df = df.withColumn("first", F.when(F.col("feed_file") == "f0", F.lit(0)).otherwise(F.lit(1)))
        got = assign_surrogate_key(df, "id", ["first", "feed_file", "line_no"], block_rows=block)
        w = Window.orderBy("first", "feed_file", "line_no")
        want = df.withColumn("id", F.row_number().over(w))
        assert sorted(got.select("feed_file", "line_no", "id").collect()) == sorted(
            want.select("feed_file", "line_no", "id").collect()
        )


def test_dense_keys_start_and_split_independence(spark):
    rows = [("a", i) for i in range(1, 51)]
    one = spark.createDataFrame(rows, "feed_file string, line_no long").coalesce(1)
    many = spark.createDataFrame(rows, "feed_file string, line_no long").repartition(11)
    a = assign_surrogate_key(one, "id", ["feed_file", "line_no"], start=101, block_rows=4)
    b = assign_surrogate_key(many, "id", ["feed_file", "line_no"], start=101, block_rows=4)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(r["id"] for r in a.collect()) == list(range(101, 151))


def test_latest_change_wins_with_ties_and_nulls(spark):
    rows = [
        (1, "2020-01-02", 1, "a"),
        (1, "2020-01-01", 5, "z"),  # later batch but older change
        (2, "2020-01-01", 1, None),
        (2, "2020-01-01", 1, "b"),  # tie on time and batch: greatest value wins, NULL lowest
        (3, "2020-01-01", 2, "c"),
        (3, "2020-01-01", 2, "c"),  # exact repeat
    ]
    df = spark.createDataFrame(rows, "k int, t string, b int, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, "k", ["t", "b"], ["v"]).collect()}
    assert got == {1: "a", 2: "b", 3: "c"}
    by_arrival = {r["k"]: r["v"] for r in latest_per_key(df, "k", ["b", "t"], ["v"]).collect()}
    assert by_arrival[1] == "z"


def test_upsert_and_summary(spark):
    current = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    changes = spark.createDataFrame([(2, "b", "x"), (3, "C", "y"), (4, "d", "z")], "k int, v string, at string")
    merged = upsert_by_key(current, changes, "k", ["v"], carry=["at"])
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a", None), (2, "b", "x"), (3, "C", "y"), (4, "d", "z")]
    summary = merge_summary(current, changes, changes, "k", ["v"]).first().asDict()
    assert summary == {
        "update_rows": 3,
        "update_keys": 3,
        "inserted": 1,
        "replaced": 2,
        "same_values": 1,
        "untouched": 1,
        "rows_after": 4,
    }


def test_a_failed_replacement_leaves_the_table(spark, monkeypatch):
    """The old rows answer even if the last step fails, with the same columns and with others."""
    name, root = unique_name("replaced"), work_dir(spark, "replaced")
    replace_table_rows(spark, name, spark.createDataFrame([(1, "a")], "k long, v string"), root, bucket_by=("k", 2))
    run = type(spark).sql

    def failing(self, query, *args, **kwargs):
        if "SET LOCATION" in query or f"RENAME TO `{name}`" in query and "coming" in query:
            raise RuntimeError("lost the catalog")
        return run(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", failing)
    for row, schema in [((2, "b"), "k long, v string"), ((2, "b", 1), "k long, v string, w int")]:
        with pytest.raises(RuntimeError):
            replace_table_rows(spark, name, spark.createDataFrame([row], schema), root, bucket_by=("k", 2))
        assert [tuple(r) for r in spark.table(name).collect()] == [(1, "a")]
    monkeypatch.undo()
    for row, schema in [((2, "b"), "k long, v string"), ((3, "c", 1), "k long, v string, w int")]:
        replace_table_rows(spark, name, spark.createDataFrame([row], schema), root, bucket_by=("k", 2))
        assert [tuple(r) for r in spark.table(name).collect()] == [row]
