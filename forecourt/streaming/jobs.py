"""Incremental ingestion: the feed jobs as Structured Streaming queries.

Each job reads a stream of landed rows (a file source over a landing folder, for
example), handles each micro-batch in ``foreachBatch`` and commits its outputs
through a :class:`BatchStore`. Progress through the source lives in the query's
checkpoint; what has been ingested lives in the committed outputs, so a stopped job
restarts where it left off and a replayed micro-batch produces the same rows again.

A delivery (all rows of one ``(feed_file, landed_at)``) is ingested only if its file
has not been ingested by an earlier batch; within one micro-batch, the earliest
delivery of each file wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from forecourt.functions.text import drop_trailing_cr
from forecourt.operators.loads import number_lines
from forecourt.operators.merge import latest_per_key, upsert_by_key
from forecourt.plans.clients import BY_CHANGE_TIME, CLIENT_FIELDS, KEY
from forecourt.plans.registrations import checked_registrations
from forecourt.plans.schemas import REGISTRATION_FIELDS
from forecourt.session import tune
from forecourt.sources.feeds import skip_header
from forecourt.streaming.batches import BatchStore

FILES_SCHEMA = StructType([StructField("feed_file", StringType()), StructField("first_landed_at", TimestampNTZType())])

CLIENT_ROWS_SCHEMA = StructType(
    [StructField(KEY, LongType())] + [StructField(c, StringType()) for c in CLIENT_FIELDS]
)

RAW_REGISTRATION_SCHEMA = StructType(
    [StructField("feed_file", StringType()), StructField("line_no", LongType())]
    + [StructField(c, StringType()) for c in REGISTRATION_FIELDS]
)

MODEL_COUNTS_SCHEMA = StructType(
    [StructField("marque", StringType()), StructField("nom", StringType()), StructField("n", LongType())]
)

PUBLISHED_SCHEMA = StructType(
    [StructField("landed_at", TimestampNTZType()), StructField("feed_file", StringType()), *MODEL_COUNTS_SCHEMA]
)

APPLIED_SCHEMA = StructType(
    [StructField(KEY, LongType()), StructField("changed_at", TimestampNTZType()), StructField("batch_no", IntegerType())]
    + [StructField(c, StringType()) for c in CLIENT_FIELDS]
)


#: Bytes of landed files that one micro-batch takes at most; a larger file is taken alone.
BATCH_BYTES = 1 << 30


def landed_files(spark: SparkSession, schema: StructType | str, folder: str) -> DataFrame:
    """A stream of the Parquet files that land in a folder, oldest first.

    A micro-batch takes all files that wait, so a backlog costs by its size, not by its number of files.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(folder)


def new_deliveries(store: BatchStore, batch: DataFrame, prior: list[dict]) -> tuple[DataFrame, DataFrame]:
    """(files, lines): files first seen in this batch and their earliest delivery's lines.

    Files ingested by committed earlier batches are left out. Lines keep the file's
    ``first_landed_at`` and are deduplicated (copies of a line collapse). Earlier file lists are
    sorted by name, so only the part between the batch's first and last name is read.
    """
    names = batch.agg(F.min("feed_file").alias("first"), F.max("feed_file").alias("last")).first()
    seen = store.read("files", FILES_SCHEMA, commits=prior).select("feed_file").where(F.col("feed_file").between(names["first"], names["last"]))
    firsts = batch.groupBy("feed_file").agg(F.min("landed_at").alias("first_landed_at"))
    files = firsts.join(seen, "feed_file", "left_anti")
    f = files.withColumnRenamed("feed_file", "_file")
    lines = (
        batch.join(f, (F.col("feed_file") == F.col("_file")) & (F.col("landed_at") == F.col("first_landed_at")))
        .select("feed_file", "line_no", "first_landed_at", "line")
        .distinct()
    )
    return files, lines


#: File lists of earlier batches become one, sorted by name.
MERGED_FILES = {"files": lambda files: files.orderBy("feed_file")}


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change of each client that counts: greatest by change time, then batch, then values."""
    return latest_per_key(changes, KEY, BY_CHANGE_TIME, CLIENT_FIELDS).select(*APPLIED_SCHEMA.names)


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_client_ingest(
    spark: SparkSession, lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keyed client ingestion as a stream: dense ids continue across batches and restarts.

    ``lines`` is a streaming frame of client feed rows. Each micro-batch stores the
    data lines (header skipped, one trailing CR dropped, at least seven fields) of
    newly landed files under ids that continue after the last committed id, in
    (landing, file, line) order.
    """
    tune(spark)
    store = BatchStore(spark, root, MERGED_FILES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        prior = store.prior(batch_id)
        if prior is None:
            return
        files, delivered = new_deliveries(store, batch, prior)
        data = skip_header(delivered, 1).withColumn("line", drop_trailing_cr("line"))
        last = store.last_id(batch_id, prior)
        rows = number_lines(data, KEY, CLIENT_FIELDS, start=last + 1)
        store.commit(batch_id, {"rows": rows, "files": files}, id_column=KEY, count="rows", previous_id=last)

    return _start(lines, handle, checkpoint, trigger, None)


def client_ingest_table(spark: SparkSession, root: str) -> DataFrame:
    """The keyed client rows stored so far by :func:`start_client_ingest`."""
    return BatchStore(spark, root).read("rows", CLIENT_ROWS_SCHEMA)


def start_registration_files(
    spark: SparkSession, lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append newly landed registration files to the raw table, exactly once."""
    tune(spark)
    store = BatchStore(spark, root, MERGED_FILES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        prior = store.prior(batch_id)
        if prior is None:
            return
        files, delivered = new_deliveries(store, batch, prior)
        raw = raw_registrations_from(delivered).select("feed_file", "line_no", *REGISTRATION_FIELDS)
        store.commit(batch_id, {"rows": raw, "files": files}, count="rows")

    return _start(lines, handle, checkpoint, trigger, None)


def raw_registrations_from(delivered: DataFrame) -> DataFrame:
    """Raw registration rows from already selected earliest-delivery lines."""
    data = skip_header(delivered, 1).withColumn("line", drop_trailing_cr("line"))
    from forecourt.functions.text import bind_fields, split_fields

    split = data.select("feed_file", "line_no", "first_landed_at", split_fields("line").alias("_fields"))
    return split.select("feed_file", "line_no", "first_landed_at", *bind_fields("_fields", REGISTRATION_FIELDS))


def registration_files_table(spark: SparkSession, root: str) -> DataFrame:
    """The raw registration rows appended so far by :func:`start_registration_files`."""
    return BatchStore(spark, root).read("rows", RAW_REGISTRATION_SCHEMA)


def start_registrations_per_model(
    spark: SparkSession, lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep typed registration counts per (brand, model) current as files land.

    Each micro-batch counts the typed rows of newly landed files and adds them to
    the last published counts (one row per model, a small table); the sum is
    published as this batch's counts. The counts that each single delivery changed are
    published with it, see :func:`registrations_per_model_by_delivery`.
    """
    tune(spark)
    store = BatchStore(spark, root, MERGED_FILES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        prior = store.prior(batch_id)
        if prior is None:
            return
        files, delivered = new_deliveries(store, batch, prior)
        checked = checked_registrations(raw_registrations_from(delivered)).where(F.col("reason").isNull())
        fresh = checked.groupBy(F.col("first_landed_at").alias("landed_at"), "feed_file", "marque", "nom").agg(F.count(F.lit(1)).alias("n"))
        before = store.read("counts", MODEL_COUNTS_SCHEMA, last_only=True, commits=prior)
        earlier = before.select(F.lit(None).cast("timestamp_ntz").alias("landed_at"), F.lit(None).cast("string").alias("feed_file"), "marque", "nom", "n")
        so_far = Window.partitionBy("marque", "nom").orderBy("landed_at", "feed_file")  # earlier counts come first
        published = earlier.union(fresh).withColumn("n", F.sum("n").over(so_far)).where("feed_file IS NOT NULL")
        counts = earlier.union(fresh).groupBy("marque", "nom").agg(F.sum("n").alias("n"))
        store.commit(batch_id, {"published": published, "counts": counts, "files": files})

    return _start(lines, handle, checkpoint, trigger, None)


def registrations_per_model_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest published counts of :func:`start_registrations_per_model`."""
    return BatchStore(spark, root).read("counts", MODEL_COUNTS_SCHEMA, last_only=True)


def registrations_per_model_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """For each delivery, the models it added to and their counts after it."""
    return BatchStore(spark, root).read("published", PUBLISHED_SCHEMA)


def start_client_updates_merge(
    spark: SparkSession, updates: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Apply client change batches as they arrive; late changes never win.

    Each micro-batch stores the changes that count among its own. Which of a client's stored
    changes counts is settled when the table is read, and when old batches are merged, so a
    batch costs the same however many clients changed before.
    """
    tune(spark)
    store = BatchStore(spark, root, {"applied": latest_changes})

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.prior(batch_id) is not None:
            store.commit(batch_id, {"applied": latest_changes(batch)})

    return _start(updates, handle, checkpoint, trigger, None)


def client_updates_merged_table(spark: SparkSession, store_rows: DataFrame, root: str) -> DataFrame:
    """The keyed client table: stored rows with every applied change, and its time."""
    applied = latest_changes(BatchStore(spark, root).read("applied", APPLIED_SCHEMA))
    return upsert_by_key(store_rows, applied.select(KEY, *CLIENT_FIELDS, "changed_at"), KEY, CLIENT_FIELDS, carry=["changed_at"])
