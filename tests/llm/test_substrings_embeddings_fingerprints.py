"""Repeated passages, close vectors and fingerprints against plain comparisons."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import embeddings, fingerprints, substrings
from forecourt.llm.words import word_hashes
from tests.llm.conftest import sentence


def kept_words(rows: list[tuple], window: int = 20) -> dict[int, tuple]:
    seen, out = set(), {}
    for k, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        out[k] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def removed(frame) -> dict[int, tuple]:
    return {r.row.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substrings.drop_repeats(frame).collect()}


def test_repeats_of_made_up_documents(documents, no_documents):
    assert removed(documents) == kept_words([(r.doc_id, r.text) for r in documents.collect()])
    assert removed(no_documents) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeats_of_tables(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").dropDuplicates(["doc_id"]).cache()
    assert removed(docs) == kept_words([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_a_passage_that_many_documents_continue(spark, scratch, monkeypatch):
    """No anchor brings more words to an index than a shard should hold."""
    monkeypatch.setattr(substrings, "SHARD_WORDS", 2000)
    monkeypatch.setattr(substrings, "work_dir", lambda *_: f"{scratch}/work")
    rng = random.Random(8)
    passage, ends = sentence(rng, 40), [sentence(rng, 15) for _ in range(20)]
    texts = [f"{sentence(rng, 10)} {passage} {rng.choice(ends) if k % 3 == 0 else ''} {sentence(rng, 25)}" for k in range(300)]
    rows = [*enumerate(texts), (300, "again " * 5000)]
    assert removed(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)) == kept_words(rows)
    indexed = spark.read.parquet(f"{scratch}/work/indexed")
    sizes = indexed.selectExpr("anchor", "octet_length(words) / 8 AS n").groupBy("anchor").sum("n").collect()
    assert sizes and max(r[1] for r in sizes) <= 2000


def test_words_with_similar_hashes_differ(spark):
    """Made-up words whose hashes share their upper half, in passages that differ in that word alone."""
    upper = [int(next(iter(word_hashes(pa.array([w]))))[1][0]) >> 32 for w in ("ref91020", "ref292062")]
    assert upper[0] == upper[1]
    rng = random.Random(9)
    rows = []
    for k in range(0, 40, 2):
        before, after = sentence(rng, 18), sentence(rng, 18)
        rows += [(k, f"{before} ref91020 {after}"), (k + 1, f"{before} ref292062 {after}")]
    assert all(r[1] == 0 for r in removed(spark.createDataFrame(rows, "doc_id long, text string")).values())


def test_repeated_and_missing_keys(spark):
    """Texts under one key are told apart; only exact repeats of a row are one document."""
    rng = random.Random(10)
    passage = sentence(rng, 30)
    rows = [(5, f"{sentence(rng, 40)} {passage}"), (5, passage), (5, passage), (None, sentence(rng, 50)), (None, None), (7, f"{passage} {sentence(rng, 9)}")]
    found = substrings.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.row.doc_id or 0, r.n_words) for r in found) == sorted((k or 0, len((t or "").split())) for k, t in rows)
    gone = {k: [r.n_removed for r in found if r.row.doc_id == k] for k in (None, 5, 7)}
    assert gone[None] == [0, 0] and gone[7] == [30]
    # One of the two texts under key 5 comes first and keeps the passage; a repeated row fares alike.
    assert sorted(gone[5]) in ([0, 0, 30], [0, 30, 30])


def test_index_rows_tell_windows_apart():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 4, 5000)
    text[-1] = 0
    at, row = substrings.window_rows(text, 6)
    windows = [tuple(text[i : i + 6]) for i in at]
    assert list(at) == [i for i in range(len(text) - 5) if 0 not in text[i : i + 6]]
    assert len(set(zip(windows, row, strict=True))) == len(set(windows)) == len(set(row))


def test_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TASK_ROWS", 300)
    monkeypatch.setattr(embeddings, "LEAF_ROWS", 64)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((400, 24))
    x = np.concatenate([centres, *(centres[:60] + rng.standard_normal((60, 24)) * s for s in (0.1, 0.2, 0.3)), centres[0] + rng.standard_normal((150, 24)) * 0.15])
    vectors = [v.astype("f4").tolist() for v in x] + [x[5].astype("f4").tolist()] * 40
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] * 24, [1.0, 2.0], [2.0, 4.0], [-0.0, 1.0], [0.0, 1.0]]
    rows = [(k, v, 0, 0) for k, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component long, n int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_vectors(table).collect()}
    y = np.array(vectors, dtype="f8")
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    close = y @ y.T >= 0.9
    links = {k: int(close[k].sum()) - 1 for k in range(len(y))}
    right = sum(min(found[k][0], links[k]) for k in links)
    assert all(found[k][0] <= links[k] for k in links) and right >= 0.97 * sum(links.values())
    assert all((found[k][1] == k) == found[k][2] for k in found)
    n = len(vectors)
    assert [found[n + k][:2] for k in range(10)] == [(0, n + k) for k in range(6)] + [(1, n + 6), (1, n + 6), (1, n + 8), (1, n + 8)]
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def test_pairs_in_a_crowded_direction(spark, monkeypatch):
    """Pairs that nothing else connects, among vectors that all point much the same way."""
    monkeypatch.setattr(embeddings, "TASK_ROWS", 1500)
    rng = np.random.default_rng(4)
    n, width = 6000, 64
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    common, own, other = unit(rng.standard_normal(width)), *unit(rng.standard_normal((2, n, width)))
    x = np.concatenate([common * 0.7**0.5 + part * 0.3**0.5 for part in (own, unit(0.72 * own + 0.69 * other))]).astype("f4")
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = np.array([r.n_links for r in embeddings.near_duplicate_vectors(table).orderBy("vec_id").collect()])
    y = unit(x.astype("f8"))
    links = (y @ y.T >= 0.9).sum(axis=1) - 1
    assert (links > 0).mean() > 0.5
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum()


def test_fingerprints_follow_shared_text(spark):
    rng = random.Random(5)
    a, b = sentence(rng, 600), sentence(rng, 600)
    texts = {"same": (a, a), "shifted": (a, "xy" + a), "part": (a, a[: len(a) * 2 // 3] + b[: len(a) // 3]), "other": (a, b), "empty": ("", None), "runs": ("a" * 9999, "a" * 9998 + "b")}
    rows = spark.createDataFrame([(k, *v) for k, v in texts.items()], "k string, x string, y string")
    marks = rows.select("k", *(fingerprints.document_fingerprint(rows[c]).alias(c) for c in "xy"))
    found = {r.k: (r.x == r.y, r.like) for r in marks.withColumn("like", fingerprints.likeness(marks.x, marks.y)).collect()}
    assert found["same"] == (True, 1.0) and found["empty"] == (True, 1.0)
    assert found["shifted"][1] > 0.9 and 0.3 < found["part"][1] < 0.7 and found["other"][1] < 0.1
    assert not found["runs"][0]


def test_equal_substrings_share_phrases():
    text = sentence(random.Random(6), 300)
    codes = lambda s: fingerprints.mix(np.frombuffer(s.encode("utf-32-le"), np.uint32).astype(np.uint64))
    one, two = fingerprints.parse(codes(text)), fingerprints.parse(codes("some other start " + text))
    assert len(set(one) & set(two)) >= len(set(one)) - 4
