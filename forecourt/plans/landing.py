"""Landing-zone audits over the three line feeds: files, deliveries and volumes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from forecourt.operators import ranking
from forecourt.plans.schemas import FEEDS, table_path
from forecourt.session import job
from forecourt.sources.feeds import read_line_table


def all_feeds(spark: SparkSession, base: str) -> DataFrame:
    """The three line feeds in one frame, with a ``feed`` column naming each."""
    out = None
    for feed, table in FEEDS.items():
        one = read_line_table(spark, table_path(base, table)).withColumn("feed", F.lit(feed))
        out = one if out is None else out.unionByName(one)
    return out


@job
def feed_file_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file: deliveries, first and last landing, lines and bytes.

    Lines and bytes describe the earliest delivery; bytes count each line's UTF-8
    length plus its line feed. Three grouped aggregates, each combined map-side:
    per line (copies collapse; only the line's length travels, not its text), per
    delivery, then per file, where ``min_by`` picks the earliest delivery's figures.
    """
    lines = all_feeds(spark, base)
    per_line = lines.groupBy("feed", "feed_file", "landed_at", "line_no").agg(
        F.max(F.octet_length("line") + F.lit(1)).alias("_bytes")
    )
    per_delivery = per_line.groupBy("feed", "feed_file", "landed_at").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("_bytes").alias("_bytes")
    )
    per_file = per_delivery.groupBy("feed", "feed_file").agg(
        F.count(F.lit(1)).cast("int").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min_by(F.struct("_lines", "_bytes"), "landed_at").alias("_first"),
    )
    return per_file.select(
        "feed",
        "feed_file",
        "deliveries",
        "first_landed_at",
        "last_landed_at",
        F.col("_first._lines").cast("bigint").alias("lines"),
        F.col("_first._bytes").cast("bigint").alias("bytes"),
    )


@job
def landed_rows_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries and rows per feed and calendar month of landing (UTC)."""
    lines = all_feeds(spark, base).withColumn("month", F.trunc(F.to_date("landed_at"), "month"))
    per_delivery = lines.groupBy("feed", "month", "feed_file", "landed_at").agg(F.count(F.lit(1)).alias("_rows"))
    return per_delivery.groupBy("feed", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.sum("_rows").cast("bigint").alias("rows"),
    )


@job
def redelivered_files(spark: SparkSession, base: str) -> DataFrame:
    """Files delivered more than once, and whether every delivery equals the first.

    Later deliveries are compared line by line with the earliest through one join on
    (file, line number), restricted to files with several deliveries: a delivery is
    identical when it has as many lines as the first and each matches exactly.
    """
    lines = all_feeds(spark, base)
    files = lines.groupBy("feed", "feed_file").agg(
        F.countDistinct("landed_at").cast("int").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
    )
    multi = files.where(F.col("deliveries") >= 2)
    # only the lines of files delivered more than once are shuffled and compared
    rows = (
        lines.join(multi.select("feed_file", "first_landed_at"), "feed_file")
        .select("feed_file", "landed_at", "first_landed_at", "line_no", "line")
        .distinct()
    )
    first = rows.where(F.col("landed_at") == F.col("first_landed_at")).select(
        "feed_file", "line_no", F.col("line").alias("_first_line")
    )
    first_size = first.groupBy("feed_file").agg(F.count(F.lit(1)).alias("_first_n"))
    later = rows.where(F.col("landed_at") != F.col("first_landed_at"))
    compared = later.join(first, ["feed_file", "line_no"], "left").groupBy("feed_file", "landed_at").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("line") == F.col("_first_line"), 1)).alias("_same"),
    )
    per_delivery = compared.join(first_size, "feed_file", "left").select(
        "feed_file",
        ((F.col("_n") == F.coalesce("_first_n", F.lit(0))) & (F.col("_same") == F.col("_n"))).alias("_identical"),
    )
    all_same = per_delivery.groupBy("feed_file").agg(F.min(F.col("_identical").cast("int")).alias("_all"))
    return multi.join(all_same, "feed_file", "left").select(
        "feed", "feed_file", "deliveries", (F.coalesce("_all", F.lit(1)) == 1).alias("identical")
    )


LATE_SCHEMA = StructType(
    [
        StructField("feed", StringType()),
        StructField("feed_file", StringType()),
        StructField("first_landed_at", TimestampNTZType()),
        StructField("overtaken_by", LongType()),
    ]
)


@job
def late_files(spark: SparkSession, base: str) -> DataFrame:
    """Files that landed after later-named files of the same folder, and by how many.

    The input is one row per file (its first landing), grouped by folder; each
    folder's files are ranked with a Fenwick tree inside ``applyInPandas``, so no
    pairs of files are ever formed.
    """
    files = all_feeds(spark, base).groupBy("feed", "feed_file").agg(F.min("landed_at").alias("first_landed_at"))
    files = files.withColumn("folder", F.regexp_extract("feed_file", r"^(.*)/", 1))
    ranking.ship_by_value()

    def overtaken(pdf: pd.DataFrame) -> pd.DataFrame:
        ranked = ranking.count_later_and_earlier(pdf, "feed_file", "first_landed_at", "overtaken_by")
        return ranked.loc[ranked["overtaken_by"] > 0, ["feed", "feed_file", "first_landed_at", "overtaken_by"]]

    return files.groupBy("folder").applyInPandas(overtaken, schema=LATE_SCHEMA)


# ----------------------------------------------------------------- reference SQL
# DuckDB queries over the same tables, used by the tests as an independent check.

ALL_FEEDS_CTE = """WITH feeds AS (
  SELECT 'registrations' AS feed, feed_file, line_no, landed_at, line FROM registration_lines
  UNION ALL SELECT 'clients', feed_file, line_no, landed_at, line FROM client_lines
  UNION ALL SELECT 'prospects', feed_file, line_no, landed_at, line FROM prospect_lines
),
files AS (
  SELECT feed, feed_file, count(DISTINCT landed_at) AS deliveries, min(landed_at) AS first_landed_at,
         max(landed_at) AS last_landed_at
  FROM feeds GROUP BY feed, feed_file
)"""

FEED_FILE_MANIFEST_SQL = f"""{ALL_FEEDS_CTE}
SELECT f.feed, f.feed_file, CAST(f.deliveries AS INTEGER) AS deliveries, f.first_landed_at, f.last_landed_at,
       count(*) AS lines, sum(strlen(d.line) + 1) AS bytes
FROM files f JOIN (SELECT DISTINCT feed_file, landed_at, line_no, line FROM feeds) d
  ON d.feed_file = f.feed_file AND d.landed_at = f.first_landed_at
GROUP BY ALL"""
LANDED_ROWS_PER_MONTH_SQL = f"""{ALL_FEEDS_CTE}
SELECT feed, CAST(date_trunc('month', landed_at) AS DATE) AS month,
       count(DISTINCT (feed_file, landed_at)) AS deliveries, count(*) AS rows
FROM feeds GROUP BY ALL"""
LATE_FILES_SQL = f"""{ALL_FEEDS_CTE},
located AS (SELECT *, regexp_extract(feed_file, '^(.*)/', 1) AS folder FROM files)
SELECT a.feed, a.feed_file, a.first_landed_at, count(*) AS overtaken_by
FROM located a JOIN located b
  ON a.folder = b.folder AND b.feed_file > a.feed_file AND b.first_landed_at < a.first_landed_at
GROUP BY ALL"""
REDELIVERED_FILES_SQL = f"""{ALL_FEEDS_CTE},
d AS (SELECT DISTINCT feed_file, landed_at, line_no, line FROM feeds),
later AS (
  SELECT f.feed_file, d.landed_at,
         count(*) AS n, count(*) FILTER (WHERE e.line = d.line) AS same
  FROM files f JOIN d ON d.feed_file = f.feed_file AND d.landed_at <> f.first_landed_at
  LEFT JOIN d e ON e.feed_file = d.feed_file AND e.line_no = d.line_no AND e.landed_at = f.first_landed_at
  GROUP BY ALL),
first_n AS (
  SELECT f.feed_file, count(*) AS n FROM files f JOIN d ON d.feed_file = f.feed_file AND d.landed_at = f.first_landed_at
  GROUP BY ALL)
SELECT f.feed, f.feed_file, CAST(f.deliveries AS INTEGER) AS deliveries,
       bool_and(l.n = fn.n AND l.same = l.n) AS identical
FROM files f JOIN later l USING (feed_file) JOIN first_n fn USING (feed_file)
WHERE f.deliveries >= 2 GROUP BY ALL"""
