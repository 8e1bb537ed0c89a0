"""Marketing prospects: truncate-and-load into the constrained marketing table.

Every data line is checked in a fixed order (arity, not_null, type, width, range,
domain, then the primary key) and either loaded or kept as a reject with the first
failing check and column. The target table is replaced only after validation and
the reject-limit check pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from forecourt.operators.loads import FEED_ORDER, truncate_load, validate_lines
from forecourt.operators.summaries import outcome_table
from forecourt.operators.tables import create_table, new_version_path, spec_schema
from forecourt.operators.validate import RejectLimitExceeded
from forecourt.plans.schemas import MARKETING, MARKETING_OUTCOMES, MARKETING_WITHOUT_IDS, table_path
from forecourt.plans.sqltext import bound_cte, checked_cte, data_lines_cte
from forecourt.session import job, unique_name, work_dir
from forecourt.sources.feeds import data_lines, read_line_table
from forecourt.spec import LoadResult, TableSpec


def prospect_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_line_table(spark, table_path(base, "prospect_lines"))


def prospect_data_lines(spark: SparkSession, base: str) -> DataFrame:
    """Data lines of each prospect file's earliest delivery, header skipped, CR dropped."""
    return data_lines(prospect_lines(spark, base))


def create_marketing_table(spark: SparkSession, name: str, root: str, spec: TableSpec = MARKETING) -> None:
    """Declare the (empty) marketing table with its typed columns, unless it exists."""
    if not spark.catalog.tableExists(name):
        path = new_version_path(f"{root.rstrip('/')}/data")
        spark.createDataFrame([], spec_schema(spec)).write.mode("errorifexists").parquet(path)
        create_table(spark, name, spec_schema(spec), location=path)


def run_marketing_load(
    spark: SparkSession, base: str, max_errors: int | None = None, name: str | None = None, root: str | None = None
) -> LoadResult:
    """Create a marketing table (``name`` or a new one) and load the prospect feed into it.

    The table's versions and the rejects of each run are written under ``root``.
    """
    root = root or work_dir(spark, "marketing")
    name = name or unique_name("marketing")
    create_marketing_table(spark, name, root)
    return truncate_load(spark, prospect_data_lines(spark, base), name, MARKETING, root, max_errors=max_errors)


def load_prospects_without_ids(
    spark: SparkSession, lines: DataFrame, name: str | None = None, max_errors: int | None = None
) -> LoadResult:
    """Load prospect files of six fields into a marketing table (``name`` or a new one), numbering the prospects.

    ``lines`` is a landed line table. Ids run 1, 2, 3 ... over the accepted lines in feed order.
    """
    root = work_dir(spark, "marketing")
    name = name or unique_name("marketing")
    create_marketing_table(spark, name, root, MARKETING_WITHOUT_IDS)
    return truncate_load(spark, data_lines(lines), name, MARKETING_WITHOUT_IDS, root, max_errors=max_errors)


@job
def load_marketing(spark: SparkSession, base: str) -> DataFrame:
    """The marketing table after a truncate-and-load of the prospect feed."""
    return run_marketing_load(spark, base).accepted


@job
def marketing_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The reject file of the marketing load: line, raw text, reason and column."""
    return run_marketing_load(spark, base).rejects


@job
def marketing_load_counts(spark: SparkSession, base: str) -> DataFrame:
    """Lines per outcome of the marketing load; all eight outcomes present."""
    checked = validate_lines(prospect_data_lines(spark, base), MARKETING, FEED_ORDER)
    counts = checked.groupBy(F.coalesce("reason", F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return outcome_table(spark, MARKETING_OUTCOMES, counts)


@job
def marketing_load_with_limit(spark: SparkSession, base: str, max_errors: int = 100) -> DataFrame:
    """Load with a reject limit; over it the load fails and the table keeps its rows."""
    root = work_dir(spark, "marketing-limited")
    name = unique_name("marketing")
    create_marketing_table(spark, name, root)
    try:
        result = truncate_load(spark, prospect_data_lines(spark, base), name, MARKETING, root, max_errors=max_errors)
        rejected, loaded = result.rejected, True
    except RejectLimitExceeded as e:
        rejected, loaded = e.rejected, False
    schema = StructType(
        [
            StructField("max_errors", LongType(), False),
            StructField("rejected", LongType(), False),
            StructField("loaded", BooleanType(), False),
        ]
    )
    return spark.createDataFrame([(max_errors, rejected, loaded)], schema)


# ----------------------------------------------------------------- reference SQL
# DuckDB queries over the same tables, used by the tests as an independent check.

_MKT_LINES = data_lines_cte("prospect_lines", "mkt_lines")
_MKT_BOUND = bound_cte("mkt_lines", "mkt_bound", MARKETING.names, ["feed_file", "line_no", "first_landed_at", "line"])
_MKT_CHECKED = checked_cte(
    "mkt_bound",
    "mkt_pre",
    MARKETING,
    ["feed_file", "line_no", "first_landed_at", "line"],
    ["arity", "not_null", "type", "width", "range", "domain"],
    n_fields="n_fields",
)

#: CTE ``mkt_checked``: every data line with its outcome (``reason`` NULL when loaded).
CHECKED_PROSPECTS_CTE = f"""WITH {_MKT_LINES},
{_MKT_BOUND},
{_MKT_CHECKED},
mkt_checked AS (
  SELECT * EXCLUDE (reason, "column", _r),
         CASE WHEN reason IS NULL AND _r > 1 THEN 'duplicate_key' ELSE reason END AS reason,
         CASE WHEN reason IS NULL AND _r > 1 THEN 'marketingId' ELSE "column" END AS "column"
  FROM (SELECT *, CASE WHEN reason IS NULL THEN row_number() OVER (
          PARTITION BY reason IS NULL, marketing_id ORDER BY first_landed_at, feed_file, line_no) END AS _r
        FROM mkt_pre)
)"""

LOAD_MARKETING_SQL = f"{CHECKED_PROSPECTS_CTE} SELECT {', '.join(MARKETING.names)} FROM mkt_checked WHERE reason IS NULL"
MARKETING_REJECTS_SQL = (
    f'{CHECKED_PROSPECTS_CTE} SELECT feed_file, line_no, line AS raw, reason, "column" FROM mkt_checked WHERE reason IS NOT NULL'
)
MARKETING_LOAD_COUNTS_SQL = f"""{CHECKED_PROSPECTS_CTE}
SELECT k.outcome, coalesce(c.n, 0) AS n
FROM (VALUES {', '.join(f"('{o}')" for o in MARKETING_OUTCOMES)}) k(outcome)
LEFT JOIN (SELECT coalesce(reason, 'accepted') AS outcome, count(*) AS n FROM mkt_checked GROUP BY 1) c USING (outcome)"""
MARKETING_LOAD_WITH_LIMIT_SQL = f"""{CHECKED_PROSPECTS_CTE}
SELECT 100 AS max_errors, count(*) AS rejected, count(*) <= 100 AS loaded FROM mkt_checked WHERE reason IS NOT NULL"""
