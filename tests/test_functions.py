"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forecourt.functions import (
    display_line,
    drop_trailing_cr,
    field_count,
    has_plate_form,
    number_check,
    split_fields,
)

# (text, expected value, expected failure) for NUMBER(4)
NUMBER_CASES = [
    ("12", 12, False),
    ("12.5", 13, False),
    ("12.4", 12, False),
    ("-3", -3, False),
    ("-0.5", -1, False),
    ("-0.4", 0, False),
    (" 7 ", 7, False),
    ("+4", 4, False),
    (".5", 1, False),
    ("5.", 5, False),
    ("00012", 12, False),
    ("0000000000000000000001", 1, False),
    ("9999", 9999, False),
    ("9999.4", 9999, False),
    ("9999.5", None, True),
    ("10000", None, True),
    ("1e3", None, True),
    (" ", None, True),
    ("?", None, True),
    ("1 250", None, True),
    ("\t5", None, True),
    ("5-", None, True),
    ("", None, True),
    (None, None, False),
]


def test_number_conversion(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBER_CASES], "t string")
    nc = number_check(F.col("t"), 4)
    got = {r["t"]: (r["v"], r["f"]) for r in df.select("t", nc.value.alias("v"), nc.failed.alias("f")).collect()}
    for text, value, failed in NUMBER_CASES:
        assert got[text] == (value, failed), text


def test_number_precision_bounds():
    with pytest.raises(ValueError):
        number_check(F.col("t"), 10)


def test_split_keeps_or_drops_empty_fields(spark):
    df = spark.createDataFrame([("a,,b,",), ("",), (" , ",)], "line string")
    rows = df.select(
        split_fields("line").alias("keep"),
        split_fields("line", drop_empty=True).alias("drop"),
        field_count("line").alias("n"),
    ).collect()
    assert rows[0]["keep"] == ["a", "", "b", ""] and rows[0]["drop"] == ["a", "b"] and rows[0]["n"] == 4
    assert rows[1]["keep"] == [""] and rows[1]["drop"] == [] and rows[1]["n"] == 1
    assert rows[2]["drop"] == [" ", " "]


def test_drop_one_trailing_cr(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",), ("",), ("\r",)], "line string")
    got = [r[0] for r in df.select(drop_trailing_cr("line")).collect()]
    assert got == ["a", "a\r", "a", "", ""]


def test_plate_form(spark):
    cases = {
        "4127 KD 58": True,
        "412 KD 58": True,
        "4127 kd 58": False,
        "4127  KD 58": False,
        "4127 KD 58\n": False,
        "41 KD 58": False,
        " 4127 KD 58": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r["p"]: r["ok"] for r in df.select("p", has_plate_form("p").alias("ok")).collect()}
    assert got == cases


def test_display_line_prints_null(spark):
    df = spark.createDataFrame([(7, None, "?")], "id long, a string, b string")
    line = df.select(display_line("Client", [("clientid", "id"), ("a", "a"), ("b", "b")])).first()[0]
    assert line == "Client row : { clientid: 7 - a: null - b: ?}"
