"""Streaming ingestion with stops and restarts ends equal to the batch jobs."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.loads import number_lines
from forecourt.operators.merge import latest_per_key, upsert_by_key
from forecourt.plans.clients import BY_CHANGE_TIME, CLIENT_FIELDS, KEY
from forecourt.sources.feeds import data_lines
from forecourt import streaming
from forecourt.streaming.batches import BatchStore

LINE_SCHEMA = "feed_file string, line_no long, landed_at timestamp_ntz, line string"
T0 = datetime(2021, 1, 1)


def _deliveries():
    """Made-up client files for the test: headers, CRLF, a short line, a redelivery."""
    header = "age,sexe,taux,situationFamiliale,nbEnfantsAcharge,deuxiemeVoiture,immatriculation"
    files = {
        "in/c_00001.csv": [header + "\r", "30,F,500,Seul,0,FALSE,123 AB 45\r", "41,M,600,En Couple,2,TRUE,124 AB 45\r"],
        "in/c_00002.csv": [header, "50,M,700,Seule,1,FALSE,125 AB 45", "", "22,F,?,Seul,0,FALSE,126 AB 45,extra"],
        "in/c_00003.csv": [header, "19,F, ,Veuf,0,TRUE"],
    }
    out = []
    for i, (name, lines) in enumerate(files.items()):
        out.append([(name, n + 1, T0 + timedelta(days=i), line) for n, line in enumerate(lines)])
    # the first file delivered again, changed, later: it must be ignored
    out.append([("in/c_00001.csv", 1, T0 + timedelta(days=9), header), ("in/c_00001.csv", 2, T0 + timedelta(days=9), "99,F,1,X,0,FALSE,999 ZZ 99")])
    return out


def _land(spark, folder, groups, first, last):
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        staging = f"{folder}-staging-{i}"
        spark.createDataFrame(groups[i], LINE_SCHEMA).coalesce(1).write.parquet(staging)
        part = [p for p in os.listdir(staging) if p.endswith(".parquet")][0]
        target = f"{folder}/g{i:04d}.parquet"
        os.replace(f"{staging}/{part}", target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))


def test_client_ingest_restarts_without_gaps_or_repeats(spark, scratch):
    groups = _deliveries()
    folder, root, ckpt = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt"
    for lo, hi in ((0, 2), (2, len(groups))):
        _land(spark, folder, groups, lo, hi)
        stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        streaming.start_client_ingest(spark, stream, root, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in streaming.client_ingest_table(spark, root).collect())
    every = spark.createDataFrame([r for g in groups for r in g], LINE_SCHEMA)
    want = sorted(tuple(r) for r in number_lines(data_lines(every), KEY, CLIENT_FIELDS).collect())
    assert got == want
    assert [r[0] for r in got] == [1, 2, 3, 4]  # the six-field line of c_00003 is not stored
    assert not any(r[1] == "99" for r in got)


def test_registration_counts_stream(spark, scratch):
    header = "immatriculation,marque,nom,puissance,longueur,nbPlaces,nbPortes,couleur,occasion,prix"
    groups = [
        [("r/1.csv", 1, T0, header), ("r/1.csv", 2, T0, "1 AB 22,Norvik,Aster,100,longue,5,5,noir,TRUE,1000")],
        [("r/2.csv", 1, T0 + timedelta(days=1), header), ("r/2.csv", 2, T0 + timedelta(days=1), "2 AB 22,Norvik,Aster,100,longue,5,5,noir,TRUE,1000"),
         ("r/2.csv", 3, T0 + timedelta(days=1), "3 AB 22,Norvik,Aster Very Long Name,100,longue,5,5,noir,TRUE,1000")],
        [("r/1.csv", 1, T0 + timedelta(days=2), header), ("r/1.csv", 2, T0 + timedelta(days=2), "1 AB 22,Norvik,Aster,100,longue,5,5,noir,TRUE,1000")],
    ]
    folder, root, ckpt = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt"
    for lo, hi in ((0, 1), (1, 3)):
        _land(spark, folder, groups, lo, hi)
        stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        streaming.start_registrations_per_model(spark, stream, root, ckpt).awaitTermination()
    got = [tuple(r) for r in streaming.registrations_per_model_table(spark, root).collect()]
    assert got == [("Norvik", "Aster", 2)]


def test_a_backlog_is_one_batch_with_counts_after_each_delivery(spark, scratch):
    """Made-up files: twelve wait when the job starts, one lands later."""
    row = "1 AB 22,Norvik,{},100,longue,5,5,noir,TRUE,1000"
    groups = [
        [(f"r/{k:02d}.csv", n, T0 + timedelta(days=k), line) for n, line in enumerate(["header", row.format("Aster"), row.format(f"M{k % 2}")], 1)]
        for k in range(13)
    ]
    folder, root, ckpt = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt"
    for lo, hi in ((0, 12), (12, 13)):
        _land(spark, folder, groups, lo, hi)
        streaming.start_registrations_per_model(spark, streaming.landed_files(spark, LINE_SCHEMA, folder), root, ckpt).awaitTermination()
    assert len(BatchStore(spark, root).commits()) == 2
    published = streaming.registrations_per_model_by_delivery(spark, root).collect()
    assert {(r.feed_file, r.nom, r.n) for r in published} == {
        row for k in range(13) for row in ((f"r/{k:02d}.csv", "Aster", k + 1), (f"r/{k:02d}.csv", f"M{k % 2}", k // 2 + 1))
    }
    assert {(r.nom, r.n) for r in streaming.registrations_per_model_table(spark, root).collect()} == {("Aster", 13), ("M0", 7), ("M1", 6)}


def test_client_updates_stream_never_lets_late_changes_win(spark, scratch):
    schema = "client_id long, batch_no int, changed_at timestamp_ntz, " + ", ".join(f"{c} string" for c in CLIENT_FIELDS)
    vals = ["40", "F", "500", "Seul", "0", "FALSE", "1 AB 22"]
    groups = [
        [(1, 1, T0 + timedelta(days=5), *vals), (2, 1, T0, *vals)],
        [(1, 2, T0 + timedelta(days=1), "99", *vals[1:]), (3, 2, T0, *vals), (3, 2, T0, *vals)],
        [(2, 3, T0 + timedelta(days=9), "77", *vals[1:])],
    ]
    store = spark.createDataFrame([(1, *vals), (5, *vals)], f"client_id long, " + ", ".join(f"{c} string" for c in CLIENT_FIELDS))
    folder, root, ckpt = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt"
    os.makedirs(folder, exist_ok=True)
    for lo, hi in ((0, 2), (2, 3)):
        for i in range(lo, hi):
            staging = f"{folder}-staging-{i}"
            spark.createDataFrame(groups[i], schema).coalesce(1).write.parquet(staging)
            part = [p for p in os.listdir(staging) if p.endswith(".parquet")][0]
            os.replace(f"{staging}/{part}", f"{folder}/b{i:04d}.parquet")
            os.utime(f"{folder}/b{i:04d}.parquet", (1_000_000 + i, 1_000_000 + i))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        streaming.start_client_updates_merge(spark, stream, root, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in streaming.client_updates_merged_table(spark, store, root).collect())
    every = spark.createDataFrame([r for g in groups for r in g], schema)
    winners = latest_per_key(every, KEY, BY_CHANGE_TIME, CLIENT_FIELDS).select(KEY, *CLIENT_FIELDS, "changed_at")
    want = sorted(tuple(r) for r in upsert_by_key(store, winners, KEY, CLIENT_FIELDS, carry=["changed_at"]).collect())
    assert got == want
    assert {r[0]: r[1] for r in got}[1] == "40"  # the late change of client 1 lost
    assert {r[0]: r[1] for r in got}[2] == "77"


def test_merged_batches_and_a_restart(spark, scratch):
    """Twenty batches, merged three by three and restarted halfway, read as if never merged."""
    schema = "k long, v long"
    newest = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")).select("k", "v")
    most = 0
    for batch in range(20):
        if batch % 10 == 0:
            store = BatchStore(spark, scratch, {"state": newest}, fan_in=3)
        prior = store.prior(batch)
        if prior:
            most = max(most, len(prior[-1]["runs"]))
            assert newest(store.read("state", StructType.fromDDL(schema), commits=prior)).count() == min(batch, 7)
        store.commit(batch, {"state": spark.createDataFrame([(batch % 7, batch)], schema)})
    assert most <= 6  # two runs a level
    assert BatchStore(spark, scratch).prior(19) is None
    state = newest(BatchStore(spark, scratch).read("state", StructType.fromDDL(schema)))
    assert sorted(tuple(r) for r in state.collect()) == sorted((k % 7, k) for k in range(13, 20))
