"""Versions of a keyed table: the same periods for changes in any order, and reading it as of a date."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest

from forecourt.operators.history import as_of, version_history
from forecourt.plans import clients
from forecourt.session import unique_name, work_dir
from tests.compare import normalise

SCHEMA = "k long, at timestamp, batch int, v string"


def _changes():
    rng = random.Random(4)
    start = datetime(2020, 1, 1)
    rows = [(k, None, None, f"first {k}") for k in range(1, 8)]
    for _ in range(300):
        k = 1 if rng.random() < 0.5 else rng.randint(2, 12)  # one key has half of all changes
        rows.append((k, start + timedelta(days=rng.randint(0, 400)), rng.randint(1, 3), rng.choice(["a", "b", None])))
    return rows + rng.sample(rows, 50)


def _expected(rows):
    best = {}
    for k, at, batch, v in rows:
        rank = (batch is not None, batch or 0, v is not None, v or "")
        if (k, at) not in best or rank > best[k, at][0]:
            best[k, at] = (rank, batch, v)
    out = []
    for key in {k for k, _ in best}:
        times = sorted((at for k, at in best if k == key), key=lambda t: (t is not None, t))
        out += [(key, n + 1, at, (times + [None])[n + 1], *best[key, at][1:]) for n, at in enumerate(times)]
    return out


@pytest.mark.parametrize("crowded", [20, 100_000])
def test_periods_do_not_depend_on_order(spark, crowded):
    rows = _changes()
    expected = normalise(_expected(rows))
    for seed in range(2):
        random.Random(seed).shuffle(rows)
        frame = spark.createDataFrame(rows, SCHEMA).repartition(3 + seed)
        assert normalise(version_history(frame, "k", "at", ["batch"], ["v"], crowded=crowded).collect()) == expected


def test_reading_as_of_a_date(spark):
    frame = spark.createDataFrame(_changes(), SCHEMA)
    history = version_history(frame, "k", "at", ["batch"], ["v"])
    for moment in (datetime(2019, 1, 1), datetime(2020, 7, 1), datetime(2030, 1, 1)):
        then = {k: v for k, _, start, end, _, v in _expected(_changes()) if (start is None or start <= moment) and (end is None or end > moment)}
        found = as_of(history, moment).collect()
        assert {r["k"]: r["v"] for r in found} == then and len(found) == len(then)


def test_history_extended_batch_by_batch(spark, data_dir):
    """Batches in any order lead to the history built at once, whose open versions are the merged table."""
    base = os.path.join(data_dir, "odd")
    table, root = unique_name("history"), work_dir(spark, "history-test")
    store = clients.client_store(spark, base).selectExpr("*", "cast(null as timestamp_ntz) changed_at", "cast(null as int) batch_no")
    updates = clients.client_updates(spark, base)
    for part in (updates.where("batch_no > 30"), store, updates.where("batch_no <= 30"), updates.where("batch_no = 40")):
        clients.write_client_history(spark, part, table, root)
    at_once = clients.client_history(spark, base)
    assert normalise(spark.table(table).select(clients.HISTORY_COLUMNS).collect()) == normalise(at_once.collect())
    current = at_once.where("valid_to IS NULL").select(clients.KEY, *clients.CLIENT_FIELDS, "valid_from")
    assert normalise(current.collect()) == normalise(clients.upsert_clients(spark, base).collect())
