"""Landing files and reading them back with line numbers; late-file ranking."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from forecourt.operators.loads import land_dataset
from forecourt.operators.ranking import count_later_and_earlier


def test_land_and_read_back_keeps_bytes_and_order(spark, scratch):
    rows = [
        ("in/a.csv", 1, "h1,h2\r"),
        ("in/a.csv", 2, "1,x\r"),
        ("in/a.csv", 3, "\r"),
        ("in/a.csv", 4, ""),
        ("in/a.csv", 5, "2,y\r"),
        ("in/b.csv", 1, "h1,h2"),
        ("in/b.csv", 2, "3,z"),
    ]
    df = spark.createDataFrame(rows, "feed_file string, line_no long, line string")
    folder = f"{scratch}/landed"
    back = land_dataset(spark, df, folder)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    # landing again never writes a file twice
    again = land_dataset(spark, df, folder)
    assert again.count() == len(rows)
    with open(f"{folder}/in/a.csv", "rb") as f:
        assert f.read() == b"h1,h2\r\n1,x\r\n\r\n\n2,y\r\n"
    assert sorted(os.listdir(folder)) == ["in"] and sorted(f for f in os.listdir(f"{folder}/in") if f[0] != ".") == ["a.csv", "b.csv"]


def test_names_that_readers_skip_are_refused(spark, scratch):
    for name in ("../up.csv", "in/_hidden.csv", "/root.csv"):
        df = spark.createDataFrame([(name, 1, "h")], "feed_file string, line_no long, line string")
        with pytest.raises(ValueError):
            land_dataset(spark, df, scratch)


def _brute(frame):
    out = []
    for _, a in frame.iterrows():
        out.append(
            sum(1 for _, b in frame.iterrows() if b["name"] > a["name"] and b["t"] < a["t"])
        )
    return out


def test_late_file_ranking_matches_brute_force():
    rng = random.Random(5)
    base = datetime(2020, 1, 1)
    for _ in range(20):
        n = rng.randrange(1, 30)
        names = rng.sample(range(1000), n)
        frame = pd.DataFrame(
            {"name": [f"f{x:04d}" for x in names], "t": [base + timedelta(days=rng.randrange(8)) for _ in names]}
        )
        ranked = count_later_and_earlier(frame.copy(), "name", "t", "k")
        want = dict(zip(frame["name"], _brute(frame)))
        assert dict(zip(ranked["name"], ranked["k"])) == want
