"""Jobs over a folder of text tables: documents, pages, conversations, embeddings and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import credentials, embeddings, lines, mixing, ngram_join, packing, substrings, toxicity, warc
from forecourt.session import work_dir

ARCHIVE_DATE = "2024-01-01T00:00:00Z"


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of near duplicates: five-word shingles, similarity 0.75 or more."""
    return ngram_join.near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out from training."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train_on(docs, labels.where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into training sequences of up to 2048 tokens."""
    return packing.pack(spark.read.parquet(f"{base}/documents.parquet"))


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes of each document, for source weights of 5, 2, 1 in turn."""
    mixed = mixing.mix(spark.read.parquet(f"{base}/documents.parquet"))
    taken = (F.col("copies") * F.col("size") + F.col("part")).alias("taken")
    return mixed.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", taken, "rate", "copies")


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and describe the records read back."""
    path = work_dir(spark, "archives")
    warc.write_archives(warc.resolve_revisits(spark.read.parquet(f"{base}/pages.parquet")), path, ARCHIVE_DATE)
    found = warc.read_archives(spark, path)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def drop_common_lines(spark: SparkSession, base: str) -> DataFrame:
    """Drop the lines that ten or more documents hold, from every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    cleaned = lines.index_in_batches(docs, work_dir(spark, "lines")).clean(docs, min_docs=10)
    return cleaned.select(
        F.col("row.doc_id").alias("doc_id"),
        F.col("n_lines").cast("long").alias("n_lines"),
        F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embeddings.near_duplicate_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))


def drop_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Remove words that lie in a run of 20 words which started earlier in the table."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    cut = substrings.drop_repeats(docs)
    return cut.select(F.col("row.doc_id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def scan_for_secrets(spark: SparkSession, base: str) -> DataFrame:
    """The secrets in every document: those of known form counted and digested, and all of them listed."""
    found = credentials.find_secrets(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id",
        *[count(kind) for kind in ("assign", "access", "hex")],
        F.sha2(credentials.describe(known), 256).alias("base_sha256"),
        credentials.describe(F.col("spans")).alias("spans"),
    )
