"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, as a table that was written and read again.
All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import lines, mixing, ngram_join, packing, toxicity
from forecourt.session import work_dir


def _with_text(rows: DataFrame, text: str) -> DataFrame:
    """The documents in ``row`` with a new text and its length."""
    row = F.col("row").withField("text", F.col(text)).withField("n_chars", F.length(text).cast("long"))
    return rows.select(row.alias("row")).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score stays below the threshold."""
    model = toxicity.train_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(model, docs["text"]) < toxicity.THRESHOLD)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents hold; every document stays."""
    return _with_text(lines.index_in_batches(docs, work_dir(spark, "lines")).clean(docs, min_docs=10), "kept_text")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, by ``doc_id``.

    Ids can be missing or repeated, so each row gets a number of its own, stored to stay the same.
    """
    path = f"{work_dir(spark, 'numbered')}/rows"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = ngram_join.near_duplicates(rows, key="_row").select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("first"))
    later = groups.join(first, "component_id").where("_row <> first").select("_row")
    return rows.join(later, "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that sources meet their target weights."""
    mixed = mixing.copies(mixing.mix(docs))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of up to 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    root = work_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
