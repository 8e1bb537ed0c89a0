"""Checks, reject reasons, the primary-key rule, reject limits and safe replacement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forecourt.operators.loads import truncate_load, validate_lines
from forecourt.operators.validate import (
    LOAD_CHECKS,
    RejectLimitExceeded,
    apply_reject_limit,
    check_primary_key,
    coerce_and_check,
)
from forecourt.plans.marketing import load_prospects_without_ids
from forecourt.plans.schemas import MARKETING
from forecourt.spec import ColumnSpec, TableSpec

SPEC = TableSpec(
    "t",
    (
        ColumnSpec("id", precision=3, nullable=False),
        ColumnSpec("age", precision=3, nullable=False, lo=18, hi=74),
        ColumnSpec("sex", width=1, nullable=False, domain=("F", "M")),
    ),
    key="id",
)


def _lines(spark, lines):
    rows = [("f1", i + 2, None, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "feed_file string, line_no long, first_landed_at timestamp, line string")
    return df.withColumn("first_landed_at", F.lit("2020-01-01").cast("timestamp"))


def test_first_failing_check_and_column(spark):
    lines = [
        "1,20,F",  # valid
        "2,20",  # arity
        ",,F",  # not_null on id (first column)
        "3,x,F",  # type on age
        "4,20,FF",  # width on sex
        "5,17,F",  # range
        "6,75,M",  # range
        "7,74,m",  # domain (case-sensitive)
        "8,18,M,extra",  # extra field ignored: valid
        "x,17,FF",  # type beats width and range
    ]
    got = validate_lines(_lines(spark, lines), SPEC).orderBy("line_no").select("reason", "column").collect()
    assert [tuple(r) for r in got] == [
        (None, None),
        ("arity", None),
        ("not_null", "id"),
        ("type", "age"),
        ("width", "sex"),
        ("range", "age"),
        ("range", "age"),
        ("domain", "sex"),
        (None, None),
        ("type", "id"),
    ]


def test_duplicate_key_first_valid_line_wins(spark):
    lines = ["1,10,F", "1,20,F", "1,30,M", "2,40,F", "2,50,F"]
    got = validate_lines(_lines(spark, lines), SPEC).orderBy("line_no").select("reason").collect()
    # line 2 is out of range, so line 3 is the first valid holder of id 1
    assert [r[0] for r in got] == ["range", None, "duplicate_key", None, "duplicate_key"]


def test_numbers_are_keys_after_conversion(spark):
    lines = ["7,20,F", "7.0,20,F", " 7,20,F"]
    got = validate_lines(_lines(spark, lines), SPEC).orderBy("line_no").select("reason").collect()
    assert [r[0] for r in got] == [None, "duplicate_key", "duplicate_key"]


def test_view_checks_keep_text_unchanged(spark):
    spec = TableSpec("v", (ColumnSpec("a", width=3), ColumnSpec("n", precision=2)))
    df = spark.createDataFrame([(" ab", "1"), ("", ""), ("abcd", "x"), ("abc", "100")], "a string, n string")
    rows = coerce_and_check(df, spec).collect()
    assert [tuple(r) for r in rows] == [
        (" ab", 1, None, None),
        (None, None, None, None),
        ("abcd", None, "type", "n"),
        ("abc", None, "type", "n"),
    ]


def test_reject_limit(spark):
    df = spark.createDataFrame([("a", None), ("b", "type"), ("c", "width")], "x string, reason string")
    with pytest.raises(RejectLimitExceeded) as err:
        apply_reject_limit(df, 1)
    assert err.value.rejected == 2 and "2" in str(err.value)
    accepted, rejects, counts = apply_reject_limit(df, 2)
    assert accepted.count() == 1 and rejects.count() == 2 and counts["accepted"] == 1


def test_truncate_load_replaces_only_after_validation(spark, scratch):
    name = "marketing_load_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    good = ["1,20,F,100,En Couple,0,TRUE", "2,30,M,200,Seul,1,FALSE"]
    first = truncate_load(spark, _lines(spark, good), name, MARKETING, scratch)
    assert sorted(r["marketing_id"] for r in first.accepted.collect()) == [1, 2]
    bad = ["3,20,F,100,En Couple,0,TRUE", "4,99,M,200,Seul,1,FALSE", "5,x,M,200,Seul,1,FALSE"]
    with pytest.raises(RejectLimitExceeded):
        truncate_load(spark, _lines(spark, bad), name, MARKETING, scratch, max_errors=1)
    assert sorted(r["marketing_id"] for r in spark.table(name).collect()) == [1, 2]
    result = truncate_load(spark, _lines(spark, bad), name, MARKETING, scratch, max_errors=2)
    assert sorted(r["marketing_id"] for r in spark.table(name).collect()) == [3]
    assert result.counts == {"accepted": 1, "range": 1, "type": 1}
    rejects = sorted((r["line_no"], r["reason"], r["column"], r["raw"]) for r in result.rejects.collect())
    assert rejects == [(3, "range", "age", bad[1]), (4, "type", "age", bad[2])]


def test_primary_key_ignores_rejected_rows(spark):
    df = spark.createDataFrame(
        [(1, 1, "type"), (1, 2, None), (1, 3, None), (2, 4, None)], "k int, o int, reason string"
    ).withColumn("column", F.lit(None).cast("string"))
    got = check_primary_key(df, "k", ["o"]).orderBy("o").select("reason").collect()
    assert [r[0] for r in got] == ["type", None, "duplicate_key", None]
    assert LOAD_CHECKS[0] == "arity"


def test_managed_tables_are_never_replaced(spark, scratch):
    from forecourt.operators.tables import replace_table_rows

    spark.sql("DROP TABLE IF EXISTS managed_marketing_test")
    spark.createDataFrame([(1,)], "x int").write.saveAsTable("managed_marketing_test")
    with pytest.raises(ValueError):
        replace_table_rows(spark, "managed_marketing_test", spark.createDataFrame([(2,)], "x int"), scratch)
    assert [r[0] for r in spark.table("managed_marketing_test").collect()] == [1]
    spark.sql("DROP TABLE managed_marketing_test")


def test_generated_keys_skip_rejects(spark):
    """Prospects as a dealer supplies them: six fields, no id. Ages over 74 are rejected."""
    lines = ["21,F,1396,Single,0,FALSE", "80,M,530,Couple,3,FALSE", "35,M,223,Single,0,FALSE", "48,F,401,Single", "26,F,420,Couple,3,TRUE", "26,F,420,Couple,3,TRUE"]
    rows = [(f, i + 1, line) for f in ("a", "b") for i, line in enumerate(["age,sexe,taux,status,children,second", *lines])]
    feed = spark.createDataFrame(rows, "feed_file string, line_no long, line string").withColumn("landed_at", F.lit("2020-01-01").cast("timestamp"))
    result = load_prospects_without_ids(spark, feed)
    loaded = sorted(tuple(r)[:2] for r in result.accepted.collect())
    assert loaded == [(1, 21), (2, 35), (3, 26), (4, 26), (5, 21), (6, 35), (7, 26), (8, 26)]
    assert sorted(r["reason"] for r in result.rejects.collect()) == ["arity", "arity", "range", "range"]
    assert result.rejects.where("reason = 'range'").first()["raw"] == lines[1]
    # a second load replaces the rows
    again = load_prospects_without_ids(spark, feed.where("feed_file = 'a'"), name=result.table)
    assert again.accepted.count() == 4
    with pytest.raises(RejectLimitExceeded):
        load_prospects_without_ids(spark, feed, name=result.table, max_errors=3)
    assert spark.table(result.table).count() == 4
