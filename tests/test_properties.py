"""Property tests: conversion against exact decimal arithmetic, and load accounting."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions import number_check
from forecourt.operators.loads import validate_lines
from forecourt.plans.schemas import MARKETING

DIGITS = st.text(alphabet="0123456789", min_size=0, max_size=12)
TEXT = st.one_of(
    st.builds(
        lambda s, a, p, b, pad: f"{' ' * pad}{s}{a}{p}{b}{' ' * pad}",
        st.sampled_from(["", "-", "+"]),
        DIGITS,
        st.sampled_from(["", "."]),
        DIGITS,
        st.integers(0, 2),
    ),
    st.text(alphabet="0123456789 .-+e?x", max_size=8),
)


def expected(text: str, precision: int):
    t = text.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    if not body or body == "." or body.count(".") > 1 or not all(c in "0123456789." for c in body):
        return None, True
    try:
        value = Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if abs(value) >= 10**precision:
        return None, True
    return int(value), False


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=40), st.integers(1, 9))
def test_number_conversion_matches_decimal_arithmetic(spark, texts, precision):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    nc = number_check(F.col("t"), precision)
    got = [(r["v"], r["f"]) for r in df.select(nc.value.alias("v"), nc.failed.alias("f")).collect()]
    assert got == [expected(t, precision) for t in texts]


FIELD = st.sampled_from(["1", "18", "74", "75", "17", "12.5", "?", " ", "", "F", "M", "m", "x" * 51, "Seul", "-3"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=5, max_size=8), min_size=1, max_size=30))
def test_every_line_gets_exactly_one_outcome(spark, records):
    lines = [",".join(r) for r in records]
    rows = [("f", i + 2, None, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "feed_file string, line_no long, first_landed_at timestamp, line string")
    checked = validate_lines(df, MARKETING).collect()
    assert len(checked) == len(lines)
    accepted = [r for r in checked if r["reason"] is None]
    ids = [r["marketing_id"] for r in accepted]
    assert len(ids) == len(set(ids))
    assert all(18 <= r["age"] <= 74 and r["sexe"] in ("F", "M") for r in accepted)


LINE = st.text(alphabet="ab ,?\r\t.", max_size=20)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=1, max_size=30))
def test_splitting_matches_plain_string_split(spark, lines):
    from forecourt.functions import drop_trailing_cr, split_fields

    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select(
        split_fields(drop_trailing_cr("line")).alias("keep"),
        split_fields(drop_trailing_cr("line"), drop_empty=True).alias("drop"),
    ).collect()
    for line, row in zip(lines, got):
        text = line[:-1] if line.endswith("\r") else line
        assert row["keep"] == text.split(",")
        assert row["drop"] == [f for f in text.split(",") if f != ""]
