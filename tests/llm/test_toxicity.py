"""Toxicity scores: accuracy on texts held out from training, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from forecourt.llm import jobs, toxicity


def test_scores_of_held_out_texts_tell_the_labels(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    rows = jobs.score_toxicity(spark, base).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    hits = sum(r["predicted"] == r["toxic"] == 1 for r in rows)
    assert hits >= 0.8 * sum(r["toxic"] == 1 for r in rows)
    assert hits >= 0.8 * sum(r["predicted"] == 1 for r in rows)


def test_odd_rows_and_labels_get_a_score(spark, documents, no_documents):
    labels = documents.select("doc_id", F.when(F.col("doc_id") % 5 < 3, F.col("doc_id") % 2).alias("toxic"), "row", "text")
    for train_docs, known in [(documents.union(documents), labels.union(labels)), (no_documents, labels), (documents, labels.limit(0))]:
        model = toxicity.train_on(train_docs, known)
        scored = documents.select("*", toxicity.toxicity_score(model, F.col("text")).alias("p")).collect()
        assert len(scored) == documents.count()
        assert all(0 <= r["p"] <= 1 for r in scored)


def test_a_task_trains_the_model(spark, monkeypatch):
    """The driver gets the model that training on the same rows gives, without training itself."""
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.expr("concat_ws(' ', 'plain', if(id % 4 = 0, 'dreadful', 'friendly'), id)").alias("text"))
    labels = docs.select("doc_id", F.expr("int(doc_id % 4 = 0)").alias("toxic"))
    rows = docs.join(labels, "doc_id").orderBy(F.xxhash64("doc_id")).collect()
    want = toxicity.train([r["text"] for r in rows], [r["toxic"] for r in rows])
    train, in_driver = toxicity.train, []
    monkeypatch.setattr(toxicity, "train", lambda *given: in_driver.append(given) or train(*given))
    assert toxicity.train_on(docs, labels) == want
    assert not in_driver
