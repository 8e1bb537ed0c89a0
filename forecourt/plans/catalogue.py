"""The vehicle catalogue: raw table, typed view, update merge and price report.

The catalogue arrives already split into text fields, one row per file line, with
each file's header line kept as data at line 1. A main file and a later update file
may both describe an id; the later file's version is the current one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from forecourt.operators.loads import replace_with_accepted
from forecourt.operators.merge import latest_per_key
from forecourt.operators.summaries import count_rows, reconcile_counts
from forecourt.operators.tables import create_table, drop_table, replace_table_rows
from forecourt.operators.validate import VIEW_CHECKS, check_primary_key, coerce_and_check
from forecourt.plans.schemas import CATALOGUE, CATALOGUE_FIELDS, CATALOGUE_VIEW, table_path
from forecourt.plans.sqltext import checked_cte
from forecourt.session import job, unique_name, work_dir
from forecourt.sources.delimited import scan_delimited
from forecourt.sources.feeds import skip_header
from forecourt.sources.landed import write_landed_files
from forecourt.spec import LoadResult

RAW_COLUMNS = ["catalogue_id", *CATALOGUE_FIELDS, "src_file", "line_no"]
TYPED_COLUMNS = ["catalogue_id", *CATALOGUE_FIELDS]


def catalogue_rows(spark: SparkSession, base: str) -> DataFrame:
    """The landed catalogue rows, header lines included."""
    return spark.read.parquet(table_path(base, "catalogue_raw")).select(*RAW_COLUMNS)


def raw_catalogue(rows: DataFrame) -> DataFrame:
    """The raw table: every row but each file's header line, values unchanged."""
    return skip_header(rows, 1)


def checked_catalogue(raw: DataFrame) -> DataFrame:
    """Raw rows converted to warehouse types, with ``reason`` and ``column``.

    The id becomes its decimal text (at most 12 characters), NUMBER(p) fields ints,
    and the text fields keep their value within 12 characters.
    """
    text = raw.select(
        "src_file",
        "line_no",
        F.col("catalogue_id").cast("string").alias("catalogue_id"),
        *CATALOGUE_FIELDS,
    )
    return coerce_and_check(text, CATALOGUE_VIEW, VIEW_CHECKS, keep=["src_file", "line_no"])


def typed_catalogue(rows: DataFrame) -> DataFrame:
    checked = checked_catalogue(raw_catalogue(rows))
    return checked.where(F.col("reason").isNull()).drop("reason", "column")


def current_catalogue(rows: DataFrame) -> DataFrame:
    """One entry per id: the typed version from the greatest file, then line."""
    typed = typed_catalogue(rows).where(F.col("catalogue_id").isNotNull())
    win = latest_per_key(typed, "catalogue_id", ["src_file", "line_no"], list(CATALOGUE_FIELDS))
    return win.select(*TYPED_COLUMNS, "src_file")


@job
def catalogue_raw_table(spark: SparkSession, base: str) -> DataFrame:
    """The raw catalogue table, registered as ``catalogue_raw_table``."""
    raw = raw_catalogue(catalogue_rows(spark, base))
    raw.createOrReplaceTempView("catalogue_raw_table")
    return raw


@job
def catalogue_typed_view(spark: SparkSession, base: str) -> DataFrame:
    """The typed catalogue, registered as ``catalogue_typed``; failing rows left out."""
    typed = typed_catalogue(catalogue_rows(spark, base)).select(*TYPED_COLUMNS, "src_file", "line_no")
    typed.createOrReplaceTempView("catalogue_typed")
    return typed


@job
def catalogue_view_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows the typed view leaves out, with reason (type or width) and column."""
    checked = checked_catalogue(raw_catalogue(catalogue_rows(spark, base)))
    return checked.where(F.col("reason").isNotNull()).select("src_file", "line_no", "reason", "column")


@job
def count_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the raw table (header lines excluded)."""
    return count_rows(raw_catalogue(catalogue_rows(spark, base)))


@job
def catalogue_layer_counts(spark: SparkSession, base: str) -> DataFrame:
    """File rows, raw table rows and typed rows, with drift against the raw table."""
    rows = catalogue_rows(spark, base)
    return reconcile_counts(
        spark,
        [("file_rows", rows), ("raw_table", raw_catalogue(rows)), ("typed", typed_catalogue(rows))],
        against="raw_table",
    )


@job
def merge_catalogue_updates(spark: SparkSession, base: str) -> DataFrame:
    """Apply the update file: the current catalogue, written as a table after the merge."""
    current = current_catalogue(catalogue_rows(spark, base))
    name = unique_name("current_catalogue")
    replace_table_rows(spark, name, current, work_dir(spark, "current-catalogue"), sort_by=["catalogue_id"])
    return spark.table(name)


@job
def catalogue_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Ids whose raw rows disagree: rows and distinct versions per id (two or more)."""
    raw = raw_catalogue(catalogue_rows(spark, base)).where(F.col("catalogue_id").isNotNull())
    versions = raw.groupBy("catalogue_id", F.struct(*CATALOGUE_FIELDS).alias("_v")).agg(F.count(F.lit(1)).alias("k"))
    return (
        versions.groupBy("catalogue_id")
        .agg(F.sum("k").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_versions"))
        .where(F.col("n_versions") >= 2)
    )


@job
def catalogue_price_stats(spark: SparkSession, base: str) -> DataFrame:
    """Entries, price range and mean price of the current catalogue per brand and used flag."""
    current = current_catalogue(catalogue_rows(spark, base))
    return current.groupBy("marque", "occasion").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("prix").alias("min_prix"),
        F.max("prix").alias("max_prix"),
        F.avg("prix").cast("double").alias("avg_prix"),
    )


def run_catalogue_load(spark: SparkSession, rows: DataFrame, max_errors: int | None = None, name: str | None = None) -> LoadResult:
    """Replace the rows of the constrained catalogue table (``name`` or a new one) with those that pass every check.

    The first valid row in file order keeps its id. Rejects are kept with reason and column;
    their ``raw`` is the row as a delimited line.
    """
    root = work_dir(spark, "catalogue")
    raw = raw_catalogue(rows)
    text = raw.select("src_file", "line_no", F.col("catalogue_id").cast("string").alias("catalogue_id"), *CATALOGUE_FIELDS)
    lines = text.select(F.col("src_file").alias("feed_file"), "line_no", delimited_line(TYPED_COLUMNS).alias("line"), *TYPED_COLUMNS)
    keep, order = ["feed_file", "line_no", "line"], ["feed_file", "line_no"]
    coerce_and_check(lines, CATALOGUE, ("not_null", "type", "width"), keep=keep).write.parquet(f"{root}/checked")
    checked = check_primary_key(spark.read.parquet(f"{root}/checked"), "catalogue_id", order)
    return replace_with_accepted(spark, checked, name or unique_name("catalogue"), CATALOGUE, root, f"{root}/rejects", order, max_errors)


@job
def load_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """The constrained catalogue table after a load of the catalogue files."""
    return run_catalogue_load(spark, catalogue_rows(spark, base)).accepted


def delimited_line(columns: list[str]) -> Column:
    """The columns as one delimited line, NULL as empty."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def catalogue_file_lines(rows: DataFrame) -> DataFrame:
    """The catalogue rows as delimited lines, one file per source file."""
    return rows.select(F.col("src_file").alias("feed_file"), "line_no", delimited_line(TYPED_COLUMNS).alias("line"))


#: The raw external catalogue table: an id and nine text fields.
RAW_FILE_SCHEMA = StructType([StructField(c, StringType()) for c in TYPED_COLUMNS])


@job
def drop_catalogue_table(spark: SparkSession, base: str) -> DataFrame:
    """Land the catalogue as files, declare the external table, drop it, recount the files."""
    folder = work_dir(spark, "catalogue-landing")
    write_landed_files(spark, catalogue_file_lines(catalogue_rows(spark, base)), folder)
    name = unique_name("catalogue_external")
    options = {"header": "true", "sep": ",", "quote": "", "escape": "", "recursiveFileLookup": "true"}
    create_table(spark, name, RAW_FILE_SCHEMA, location=folder, fmt="csv", options=options)
    drop_table(spark, name)
    drop_table(spark, name)  # dropping an absent table is not an error
    exists = spark.catalog.tableExists(name)
    again = scan_delimited(spark, folder, RAW_FILE_SCHEMA, header=True, nested=True)
    return count_rows(again).select(F.lit(exists).alias("table_exists"), F.col("n").alias("rows_in_files"))


# ----------------------------------------------------------------- reference SQL
# DuckDB queries over the same tables, used by the tests as an independent check.

_CAT_CHECKED = checked_cte(
    "(SELECT src_file, line_no, CAST(catalogue_id AS VARCHAR) AS catalogue_id, "
    + ", ".join(CATALOGUE_FIELDS)
    + " FROM catalogue_raw WHERE line_no <> 1)",
    "cat_checked",
    CATALOGUE_VIEW,
    ["src_file", "line_no"],
    ["type", "width"],
)

#: CTEs ``cat_checked``, ``cat_typed`` and ``cat_current`` (one entry per id).
TYPED_CATALOGUE_CTE = f"""WITH {_CAT_CHECKED},
cat_typed AS (SELECT * FROM cat_checked WHERE reason IS NULL),
cat_current AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT *, row_number() OVER (PARTITION BY catalogue_id ORDER BY src_file DESC, line_no DESC) AS _r
    FROM cat_typed WHERE catalogue_id IS NOT NULL) WHERE _r = 1
)"""

_RAW = ", ".join(RAW_COLUMNS)
_TYPED = ", ".join(TYPED_COLUMNS)

CATALOGUE_RAW_TABLE_SQL = f"SELECT {_RAW} FROM catalogue_raw WHERE line_no <> 1"
CATALOGUE_TYPED_VIEW_SQL = f"{TYPED_CATALOGUE_CTE} SELECT {_TYPED}, src_file, line_no FROM cat_typed"
CATALOGUE_VIEW_REJECTS_SQL = (
    f'{TYPED_CATALOGUE_CTE} SELECT src_file, line_no, reason, "column" FROM cat_checked WHERE reason IS NOT NULL'
)
COUNT_CATALOGUE_SQL = "SELECT count(*) AS n FROM catalogue_raw WHERE line_no <> 1"
CATALOGUE_LAYER_COUNTS_SQL = f"""{TYPED_CATALOGUE_CTE}
SELECT layer, n, n - (SELECT count(*) FROM catalogue_raw WHERE line_no <> 1) AS delta FROM (
  SELECT 'file_rows' AS layer, count(*) AS n FROM catalogue_raw
  UNION ALL SELECT 'raw_table', count(*) FROM catalogue_raw WHERE line_no <> 1
  UNION ALL SELECT 'typed', count(*) FROM cat_typed)"""
MERGE_CATALOGUE_UPDATES_SQL = f"{TYPED_CATALOGUE_CTE} SELECT {_TYPED}, src_file FROM cat_current"
_LOAD_CHECKED = checked_cte(
    "(SELECT src_file, line_no, CAST(catalogue_id AS VARCHAR) AS catalogue_id, " + ", ".join(CATALOGUE_FIELDS) + " FROM catalogue_raw WHERE line_no <> 1)",
    "load_checked",
    CATALOGUE,
    ["src_file", "line_no"],
    ["not_null", "type", "width"],
)
LOAD_CATALOGUE_SQL = f"""WITH {_LOAD_CHECKED}
SELECT {_TYPED} FROM (
  SELECT *, row_number() OVER (PARTITION BY catalogue_id ORDER BY src_file, line_no) AS _r FROM load_checked WHERE reason IS NULL)
WHERE _r = 1"""
CATALOGUE_CONFLICTS_SQL = f"""SELECT catalogue_id, count(*) AS n_rows,
  count(DISTINCT ({', '.join(CATALOGUE_FIELDS)})) AS n_versions
FROM catalogue_raw WHERE line_no <> 1 AND catalogue_id IS NOT NULL
GROUP BY catalogue_id HAVING count(DISTINCT ({', '.join(CATALOGUE_FIELDS)})) >= 2"""
CATALOGUE_PRICE_STATS_SQL = f"""{TYPED_CATALOGUE_CTE}
SELECT marque, occasion, count(*) AS n, min(prix) AS min_prix, max(prix) AS max_prix, avg(prix) AS avg_prix
FROM cat_current GROUP BY marque, occasion"""
DROP_CATALOGUE_TABLE_SQL = "SELECT false AS table_exists, count(*) AS rows_in_files FROM catalogue_raw WHERE line_no <> 1"
