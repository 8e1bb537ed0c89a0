"""Loads: landing files, truncate-and-load with rejects, keyed ingestion and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from forecourt.functions.text import bind_fields, split_fields
from forecourt.operators.keys import assign_surrogate_key
from forecourt.operators.merge import upsert_by_key
from forecourt.operators.tables import bucket_count, replace_table_rows
from forecourt.operators.validate import (
    LOAD_CHECKS,
    apply_reject_limit,
    check_primary_key,
    coerce_and_check,
)
from forecourt.session import ensure_checkpointing
from forecourt.sources.landed import read_landed_lines, write_landed_files
from forecourt.spec import LoadResult, TableSpec

#: Order of lines across a feed: the file's first landing, its path, then line number.
FEED_ORDER = ["first_landed_at", "feed_file", "line_no"]


def land_dataset(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Write each file's lines as one text file of its name under ``folder`` and read them back.

    ``lines`` holds ``feed_file``, ``line_no`` and ``line`` for one delivery per file. Each line is
    followed by a line feed, so a CRLF file keeps its bytes. Files already present in
    ``folder`` are never written again.
    """
    write_landed_files(spark, lines, folder)
    return read_landed_lines(spark, folder)


def bind_spec(lines: DataFrame, spec: TableSpec, keep: list[str], sep: str = ",") -> DataFrame:
    """Split ``line`` keeping empty fields and bind fields to the spec's columns by position."""
    split = lines.select(*[F.col(k) for k in keep], split_fields("line", sep).alias("_fields"))
    return split.select(
        *[F.col(k) for k in keep],
        F.size("_fields").alias("n_fields"),
        *bind_fields("_fields", spec.names),
    )


def validate_lines(
    lines: DataFrame, spec: TableSpec, order: list[str] = FEED_ORDER, materialize: bool | str = False
) -> DataFrame:
    """Validate data lines against a constrained table's spec, one reason per reject.

    Checks: arity, not_null, type, width, range, domain and, when the spec has a
    key, duplicate_key among otherwise valid lines (the first line in ``order`` keeps
    the key). Keeps ``feed_file``, ``line_no``, ``first_landed_at`` and the raw line.
    With ``materialize`` (True, or a folder to write to) the per-line checks are
    written once as Parquet before the key check, which reads them twice (for each
    key's first holder, and to flag the others). Generated columns are no fields of a line.
    """
    spec = spec.delivered
    keep = ["feed_file", "line_no", "first_landed_at", "line"]
    bound = bind_spec(lines, spec, keep)
    checked = coerce_and_check(bound, spec, LOAD_CHECKS, n_fields="n_fields", keep=keep)
    if materialize:
        checked = _stage(lines.sparkSession, checked, materialize if isinstance(materialize, str) else None)
    if spec.key:
        checked = check_primary_key(checked, spec.key, order, label=spec.column(spec.key).report_name)
    return checked


def write_rejects(rejects: DataFrame, path: str, order: list[str] = FEED_ORDER) -> None:
    """Keep rejects twice: as a table with reasons, and as raw text for reloading.

    ``path/table`` holds ``feed_file, line_no, raw, reason, column``; ``path/raw`` holds
    the rejected lines verbatim, globally sorted (range-partitioned) in feed order.
    """
    (
        rejects.select("feed_file", "line_no", F.col("line").alias("raw"), "reason", "column")
        .write.mode("errorifexists")
        .parquet(f"{path}/table")
    )
    rejects.orderBy(*order).select("line").write.mode("errorifexists").text(f"{path}/raw")


def truncate_load(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    spec: TableSpec,
    root: str,
    max_errors: int | None = None,
) -> LoadResult:
    """Replace ``table``'s rows with the lines that pass every check of ``spec``.

    The checked lines are written once (under ``root/runs``), so counts, accepted
    rows and rejects come from the same rows. Rejects are counted before the target is touched; over
    the limit a :class:`RejectLimitExceeded` names the count and the table keeps its
    rows. Otherwise rejects are written beside them and the accepted rows become the
    table's new version. A generated column numbers them in feed order, so that rejects use
    up no number.
    """
    ensure_checkpointing(spark)
    run = f"{root.rstrip('/')}/runs/{_run_id()}"
    # Line checks are written once; the key check over them is deterministic, so the
    # counts and both writes below all see the same outcomes.
    validated = validate_lines(lines, spec, materialize=f"{run}/checked")
    return replace_with_accepted(spark, validated, table, spec, root, f"{run}/rejects", FEED_ORDER, max_errors)


def replace_with_accepted(
    spark: SparkSession,
    checked: DataFrame,
    table: str,
    spec: TableSpec,
    root: str,
    rejects_path: str,
    order: list[str],
    max_errors: int | None = None,
) -> LoadResult:
    """The second half of a load: ``table`` takes the checked rows without a ``reason``.

    ``checked`` also has ``feed_file``, ``line_no`` and the raw ``line``; the others are kept as
    rejects under ``rejects_path``. ``order`` is the order of the feed.
    """
    accepted, rejects, counts = apply_reject_limit(checked, max_errors)
    write_rejects(rejects, rejects_path, order)
    for column in spec.columns:
        if column.generated:
            accepted = assign_surrogate_key(accepted, column.name, order)
    rows = accepted.select(*spec.names)
    replace_table_rows(spark, table, rows, f"{root.rstrip('/')}/data", sort_by=[spec.key] if spec.key else None)
    return LoadResult(
        accepted=spark.table(table),
        rejects=spark.read.parquet(f"{rejects_path}/table"),
        counts=counts,
        table=table,
    )


def _run_id() -> str:
    import uuid

    return uuid.uuid4().hex[:16]


def keyed_schema(key: str, columns: list[str]) -> StructType:
    return StructType([StructField(key, LongType(), False)] + [StructField(c, StringType(), True) for c in columns])


def keyed_buckets(spark: SparkSession, table: str) -> int:
    """The buckets ``table`` was created with; for a new one, the session's shuffle partitions.

    Merges join the table to the changes on the key; a table bucketed on the key is not
    shuffled for it. Create it with as many buckets as its expected size needs tasks.
    """
    return bucket_count(spark, table) or int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_keyed_table(
    spark: SparkSession, table: str, key: str, columns: list[str], root: str, buckets: int | None = None
) -> None:
    """Create the keyed table (integer key, text fields, bucketed on the key) if absent."""
    if not spark.catalog.tableExists(table):
        empty = spark.createDataFrame([], keyed_schema(key, columns))
        replace_table_rows(spark, table, empty, f"{root.rstrip('/')}/data", bucket_by=(key, buckets or keyed_buckets(spark, table)))


def number_lines(
    lines: DataFrame, key: str, columns: list[str], start: int = 1, sep: str = ",", stage: str | None = None
) -> DataFrame:
    """Store-ready rows: lines with at least ``len(columns)`` fields, keyed densely.

    Extra fields are ignored; values stay text, unchecked. Keys follow the feed
    order (file's first landing, file, line number) and start at ``start``.
    """
    split = lines.select(*FEED_ORDER, split_fields("line", sep).alias("_fields"))
    bound = split.where(F.size("_fields") >= F.lit(len(columns))).select(*FEED_ORDER, *bind_fields("_fields", columns))
    return assign_surrogate_key(bound, key, FEED_ORDER, start=start, stage=stage).select(key, *columns)


def upsert_table(
    spark: SparkSession,
    table: str,
    changes: DataFrame,
    key: str,
    columns: list[str],
    root: str,
    carry: list[str] | None = None,
    buckets: int | None = None,
) -> str:
    """Replace rows of ``table`` by key with ``changes`` (one row per key), staged.

    The new version is bucketed on the key, so the next merge reads the table
    without shuffling it.
    """
    merged = upsert_by_key(spark.table(table), changes, key, columns, carry=carry)
    buckets = buckets or keyed_buckets(spark, table)
    return replace_table_rows(spark, table, merged, f"{root.rstrip('/')}/data", bucket_by=(key, buckets))


def ingest_keyed(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    key: str,
    columns: list[str],
    root: str,
) -> LoadResult:
    """Store each data line's fields as text under a dense generated key.

    ``lines`` are data lines (header skipped). Keys restart at 1 on every run, as a
    fresh counter does, so rows already stored under those keys are replaced and the
    others stay. The table is created if absent; the write is staged.
    """
    ensure_keyed_table(spark, table, key, columns, root)
    run = f"{root.rstrip('/')}/runs/{_run_id()}"
    stored = number_lines(lines, key, columns, stage=f"{run}/numbered")
    upsert_table(spark, table, stored, key, columns, root)
    short = lines.where(F.size(split_fields("line")) < len(columns))
    # lines stored and lines left out, counted from the staged numbering and the input
    n_stored = spark.read.parquet(f"{run}/numbered").count()
    n_short = short.count()
    return LoadResult(
        accepted=spark.table(table),
        rejects=short,
        counts={"stored": n_stored, "short": n_short},
        table=table,
    )



def _stage(spark: SparkSession, df: DataFrame, path: str | None) -> DataFrame:
    """Write ``df`` once as Parquet and read it back, cutting its lineage."""
    if path is None:
        from forecourt.session import work_dir

        path = work_dir(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
