"""Vehicle registrations: landed files to raw table, typed warehouse view and reports.

Registration files are comma-separated text without quoting; the ten fields bind by
position. The raw table keeps every data line of each file's earliest delivery as
text. The typed view converts and bounds the fields the way the warehouse declares
them and leaves out rows that fail, as an unlimited reject limit does; those rows are
reported with the reason and the first column at fault.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from forecourt.functions.text import bind_fields, empty_as_null, split_fields
from forecourt.operators.keys import assign_surrogate_key
from forecourt.operators.loads import FEED_ORDER, land_dataset
from forecourt.operators.summaries import count_rows, preview, reconcile_counts
from forecourt.operators.validate import VIEW_CHECKS, coerce_and_check
from forecourt.operators.views import coerce_types, enforce_width, federated_view, view_rejects
from forecourt.plans.schemas import REGISTRATION_FIELDS, REGISTRATION_VIEW, table_path
from forecourt.plans.sqltext import bound_cte, checked_cte, data_lines_cte, number_fails, number_value
from forecourt.session import job, unique_name, work_dir
from forecourt.sources.feeds import data_line_keys, data_lines, earliest_delivery, first_landings
from forecourt.sources.landed import declare_landed_lines, write_landed_files

#: The landed line table's fixed schema.
LINE_SCHEMA = StructType(
    [
        StructField("feed_file", StringType()),
        StructField("line_no", LongType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("line", StringType()),
    ]
)

KEEP = ["feed_file", "line_no", "first_landed_at"]


def registration_lines(spark: SparkSession, base: str) -> DataFrame:
    """The landed registration lines, read with their fixed schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(base, "registration_lines"))


def raw_registrations(lines: DataFrame) -> DataFrame:
    """The raw table: data lines of earliest deliveries as ten text fields by position.

    Missing trailing fields are NULL and fields beyond the tenth are ignored; a blank
    line gives an empty plate and NULL elsewhere.
    """
    d = data_lines(lines).select(*KEEP, split_fields("line").alias("_fields"))
    return d.select(*KEEP, *bind_fields("_fields", REGISTRATION_FIELDS))


def checked_registrations(raw: DataFrame, keep: list[str] = KEEP) -> DataFrame:
    """Raw rows with converted values plus ``reason`` and ``column`` (NULL when valid)."""
    return coerce_and_check(raw, REGISTRATION_VIEW, VIEW_CHECKS, keep=keep)


def typed_registrations(lines: DataFrame) -> DataFrame:
    """The typed view's rows, with ``first_landed_at`` kept for ordering."""
    checked = checked_registrations(raw_registrations(lines))
    return checked.where(F.col("reason").isNull()).drop("reason", "column")


OUT = ["feed_file", "line_no", *REGISTRATION_FIELDS]


def declare_raw_registrations(spark: SparkSession, lines: DataFrame, folder: str, name: str) -> None:
    """Land the feed's files in ``folder`` and declare the raw table ``name`` over them.

    ``name`` is a view: ten text fields by position of every line but each file's first.
    ``<name>_lines`` numbers the lines of the external table ``<name>_lines_text``.
    """
    write_landed_files(spark, earliest_delivery(lines), folder)
    declare_landed_lines(spark, f"{name}_lines", folder)
    fields = ", ".join(f"get(fields, {k}) AS {field}" for k, field in enumerate(REGISTRATION_FIELDS))
    spark.sql(f"""CREATE OR REPLACE VIEW {name} AS
SELECT feed_file, line_no, {fields}
FROM (SELECT feed_file, line_no, split(regexp_replace(line, '\\\\r\\\\z', ''), ',', -1) AS fields FROM {name}_lines WHERE line_no > 1)""")


@job
def registrations_raw_table(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """The raw table over the landed files, as ``table`` or under a new name."""
    name = table or unique_name("registrations_raw")
    declare_raw_registrations(spark, registration_lines(spark, base), work_dir(spark, "registration-landing"), name)
    return spark.table(name)


@job
def registrations_typed_view(spark: SparkSession, base: str) -> DataFrame:
    """Typed registrations, registered as the view ``registrations_typed``."""
    raw = raw_registrations(registration_lines(spark, base))
    return federated_view("registrations_typed", raw, REGISTRATION_VIEW, keep=["feed_file", "line_no"])


@job
def registration_view_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows the typed view leaves out, with reason (type or width) and column."""
    place = ["feed_file", "line_no"]
    return view_rejects(raw_registrations(registration_lines(spark, base)), REGISTRATION_VIEW, keep=place).select(*place, "reason", "column")


@job
def count_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the raw table: data lines of each file's earliest delivery."""
    return count_rows(data_line_keys(registration_lines(spark, base)))


@job
def registration_layer_counts(spark: SparkSession, base: str) -> DataFrame:
    """Landed data lines, raw rows and typed rows, with drift against the lines."""
    lines = registration_lines(spark, base)
    return reconcile_counts(
        spark,
        [
            ("lines", data_line_keys(lines)),
            ("raw", raw_registrations(lines)),
            ("typed", typed_registrations(lines)),
        ],
    )


@job
def preview_registrations(spark: SparkSession, base: str, n: int = 9) -> DataFrame:
    """Any nine typed registrations."""
    return preview(typed_registrations(registration_lines(spark, base)).select(*OUT), n)


@job
def registrations_typed_truncated(spark: SparkSession, base: str) -> DataFrame:
    """Typed registrations where over-long text is cut to 12 characters, not rejected.

    Rows with a number that does not convert are still left out.
    """
    raw = raw_registrations(registration_lines(spark, base))
    text = raw.select("feed_file", "line_no", *[empty_as_null(c).alias(c) for c in REGISTRATION_FIELDS])
    typed = coerce_types(enforce_width(text, REGISTRATION_VIEW, "truncate"), REGISTRATION_VIEW)
    return typed.where("type_error IS NULL").select(*OUT)


@job
def number_registrations(spark: SparkSession, base: str) -> DataFrame:
    """A dense registration id per typed row, in landing, file and line order."""
    typed = typed_registrations(registration_lines(spark, base)).select(*FEED_ORDER)
    stage = work_dir(spark, "registration-order")
    return assign_surrogate_key(typed, "registration_id", FEED_ORDER, stage=stage).select(
        "registration_id", "feed_file", "line_no"
    )


@job
def registration_rejects_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file: data lines, lines reaching the typed view, and the rest."""
    lines = registration_lines(spark, base)
    files = first_landings(lines).select("feed_file")
    checked = checked_registrations(raw_registrations(lines))
    per_file = checked.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("typed"),
    )
    return files.join(per_file, "feed_file", "left").select(
        "feed_file",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("typed", F.lit(0)).cast("bigint").alias("typed"),
        (F.coalesce("data_lines", F.lit(0)) - F.coalesce("typed", F.lit(0))).cast("bigint").alias("rejected"),
    )


@job
def registrations_per_model(spark: SparkSession, base: str) -> DataFrame:
    """Typed registrations per exact (brand, model); one model holds many rows, which
    the map-side partial count absorbs before the shuffle."""
    typed = typed_registrations(registration_lines(spark, base))
    return typed.groupBy("marque", "nom").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


@job
def registrations_new_vs_used_per_brand(spark: SparkSession, base: str) -> DataFrame:
    """New (FALSE), used (TRUE) and other registrations per exact brand."""
    typed = typed_registrations(registration_lines(spark, base))
    occ = F.col("occasion")
    return typed.groupBy("marque").agg(
        F.count(F.when(occ == "FALSE", 1)).cast("bigint").alias("n_new"),
        F.count(F.when(occ == "TRUE", 1)).cast("bigint").alias("n_used"),
        F.count(F.when(occ.isNull() | ~occ.isin("TRUE", "FALSE"), 1)).cast("bigint").alias("n_other"),
    )


@job
def duplicate_plates(spark: SparkSession, base: str) -> DataFrame:
    """Plates held by at least two typed registrations, with rows and distinct files.

    Counted per (plate, file) first, then per plate, instead of a distinct count.
    """
    typed = typed_registrations(registration_lines(spark, base)).where(F.col("immatriculation").isNotNull())
    per_file = typed.groupBy("immatriculation", "feed_file").agg(F.count(F.lit(1)).alias("k"))
    return (
        per_file.groupBy("immatriculation")
        .agg(F.sum("k").cast("bigint").alias("n"), F.count(F.lit(1)).cast("bigint").alias("n_files"))
        .where(F.col("n") >= 2)
    )


@job
def approx_distinct_plates(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct plates (1% target error) and the exact row count."""
    typed = typed_registrations(registration_lines(spark, base))
    return typed.agg(
        F.approx_count_distinct("immatriculation", rsd=0.01).cast("double").alias("distinct_plates"),
        F.count("immatriculation").cast("bigint").alias("exact_rows"),
    )


@job
def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per brand: priced rows and approximate median and 90th percentile price.

    ``percentile_approx`` keeps a bounded summary per group and task (relative rank
    error 1/10000), so a brand with a third of all rows costs no more memory.
    """
    typed = typed_registrations(registration_lines(spark, base)).where(F.col("prix").isNotNull())
    q = F.percentile_approx("prix", [0.5, 0.9], 10000)
    return typed.groupBy("marque").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        "marque", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


@job
def land_registration_files(spark: SparkSession, base: str) -> DataFrame:
    """Land each file's earliest delivery as one text file and read the folder back."""
    lines = earliest_delivery(registration_lines(spark, base))
    folder = work_dir(spark, "registration-landing")
    return land_dataset(spark, lines, folder).select("feed_file", "line_no", "line")


# ----------------------------------------------------------------- reference SQL
# DuckDB queries over the same tables, used by the tests as an independent check.

_REG_LINES = data_lines_cte("registration_lines", "reg_lines")
_REG_RAW = bound_cte("reg_lines", "reg_raw", REGISTRATION_FIELDS, ["feed_file", "line_no", "first_landed_at"])
_REG_CHECKED = checked_cte("reg_raw", "reg_checked", REGISTRATION_VIEW, ["feed_file", "line_no", "first_landed_at"], ["type", "width"])

#: CTEs ``reg_lines``, ``reg_raw``, ``reg_checked`` and ``reg_typed``.
TYPED_REGISTRATIONS_CTE = f"""WITH {_REG_LINES},
{_REG_RAW},
{_REG_CHECKED},
reg_typed AS (SELECT * FROM reg_checked WHERE reason IS NULL)"""

_OUT = ", ".join(OUT)

REGISTRATIONS_RAW_TABLE_SQL = f"{TYPED_REGISTRATIONS_CTE} SELECT {_OUT} FROM reg_raw"
REGISTRATIONS_TYPED_VIEW_SQL = f"{TYPED_REGISTRATIONS_CTE} SELECT {_OUT} FROM reg_typed"
REGISTRATION_VIEW_REJECTS_SQL = (
    f'{TYPED_REGISTRATIONS_CTE} SELECT feed_file, line_no, reason, "column" FROM reg_checked WHERE reason IS NOT NULL'
)
COUNT_REGISTRATIONS_SQL = f"{TYPED_REGISTRATIONS_CTE} SELECT count(*) AS n FROM reg_lines"
REGISTRATION_LAYER_COUNTS_SQL = f"""{TYPED_REGISTRATIONS_CTE}
SELECT layer, n, n - (SELECT count(*) FROM reg_lines) AS delta FROM (
  SELECT 'lines' AS layer, count(*) AS n FROM reg_lines
  UNION ALL SELECT 'raw', count(*) FROM reg_raw
  UNION ALL SELECT 'typed', count(*) FROM reg_typed)"""
REGISTRATIONS_TYPED_TRUNCATED_SQL = f"""{TYPED_REGISTRATIONS_CTE}
SELECT feed_file, line_no,
  left(nullif(immatriculation, ''), 12) AS immatriculation, left(nullif(marque, ''), 12) AS marque,
  left(nullif(nom, ''), 12) AS nom, {number_value("nullif(puissance, '')", 8)} AS puissance,
  left(nullif(longueur, ''), 12) AS longueur, {number_value("nullif(nb_places, '')", 3)} AS nb_places,
  {number_value("nullif(nb_portes, '')", 3)} AS nb_portes, left(nullif(couleur, ''), 12) AS couleur,
  left(nullif(occasion, ''), 12) AS occasion, {number_value("nullif(prix, '')", 8)} AS prix
FROM reg_raw
WHERE NOT ({number_fails("nullif(puissance, '')", 8)} OR {number_fails("nullif(nb_places, '')", 3)}
        OR {number_fails("nullif(nb_portes, '')", 3)} OR {number_fails("nullif(prix, '')", 8)})"""
NUMBER_REGISTRATIONS_SQL = f"""{TYPED_REGISTRATIONS_CTE}
SELECT row_number() OVER (ORDER BY first_landed_at, feed_file, line_no) AS registration_id, feed_file, line_no
FROM reg_typed"""
REGISTRATION_REJECTS_PER_FILE_SQL = f"""{TYPED_REGISTRATIONS_CTE}
SELECT f.feed_file, coalesce(d.n, 0) AS data_lines, coalesce(t.n, 0) AS typed,
       coalesce(d.n, 0) - coalesce(t.n, 0) AS rejected
FROM reg_lines_first f
LEFT JOIN (SELECT feed_file, count(*) AS n FROM reg_raw GROUP BY feed_file) d USING (feed_file)
LEFT JOIN (SELECT feed_file, count(*) AS n FROM reg_typed GROUP BY feed_file) t USING (feed_file)"""
REGISTRATIONS_PER_MODEL_SQL = f"{TYPED_REGISTRATIONS_CTE} SELECT marque, nom, count(*) AS n FROM reg_typed GROUP BY marque, nom"
REGISTRATIONS_NEW_VS_USED_PER_BRAND_SQL = f"""{TYPED_REGISTRATIONS_CTE}
SELECT marque, count(*) FILTER (WHERE occasion = 'FALSE') AS n_new, count(*) FILTER (WHERE occasion = 'TRUE') AS n_used,
       count(*) FILTER (WHERE occasion IS NULL OR occasion NOT IN ('TRUE', 'FALSE')) AS n_other
FROM reg_typed GROUP BY marque"""
DUPLICATE_PLATES_SQL = f"""{TYPED_REGISTRATIONS_CTE}
SELECT immatriculation, count(*) AS n, count(DISTINCT feed_file) AS n_files
FROM reg_typed WHERE immatriculation IS NOT NULL GROUP BY immatriculation HAVING count(*) >= 2"""
LAND_REGISTRATION_FILES_SQL = f"""WITH {_REG_LINES}
SELECT feed_file, line_no, line FROM reg_lines_all"""
