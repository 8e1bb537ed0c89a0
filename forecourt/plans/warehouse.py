"""The warehouse: all four datasets as tables of one namespace, and the catalog that lists them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.loads import ingest_keyed
from forecourt.operators.tables import declare_external, describe_table, list_tables, replace_table_rows
from forecourt.operators.validate import split_outcomes
from forecourt.plans.catalogue import TYPED_CATALOGUE_CTE, catalogue_rows, checked_catalogue, current_catalogue, raw_catalogue
from forecourt.plans.clients import CLIENT_FIELDS, CLIENTS_END_TO_END_SQL, INGEST_CLIENTS_KEYED_SQL, KEY, checked_clients, client_lines
from forecourt.plans.marketing import LOAD_MARKETING_SQL, prospect_lines, run_marketing_load
from forecourt.plans.registrations import (
    REGISTRATIONS_TYPED_VIEW_SQL,
    checked_registrations,
    declare_raw_registrations,
    registration_lines,
)
from forecourt.plans.schemas import FEEDS, table_path
from forecourt.session import job, unique_name, work_dir
from forecourt.sources.feeds import data_line_keys, data_lines
from forecourt.sources.landed import file_manifest

#: The warehouse's tables: per dataset its raw layer, if it has one, and its typed table.
RAW_TABLES = {"registrations": "registrations_raw", "clients": "clients_keyed", "catalogue": "catalogue_raw"}
DATASETS = ["registrations", "clients", "catalogue", "prospects"]


class Warehouse:
    """The dealership's tables in one namespace, with their files under ``root``.

    ==================  ==========================================================
    registrations_raw   landed registration files, ten text fields (a view over text)
    registrations       typed registrations
    clients_keyed       client records as text, under generated keys
    clients             typed clients
    catalogue_raw       catalogue files without their headers (a view, read in place)
    catalogue           typed catalogue entries
    prospects           the constrained marketing table
    landed_files        name, size and lines of every landed registration file
    <name>_rejects      rows that a typed table leaves out, with reason and column
    ==================  ==========================================================

    A build can be repeated: files are landed once, and each table takes its new version only
    when that is written.
    """

    def __init__(self, spark: SparkSession, namespace: str, root: str):
        self.spark, self.namespace, self.root = spark, namespace, root.rstrip("/")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{self.root}/namespace'")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")

    def _write(self, name: str, rows: DataFrame, sort_by: list[str] | None = None) -> None:
        replace_table_rows(self.spark, f"{self.namespace}.{name}", rows, f"{self.root}/{name}", sort_by=sort_by)

    def _write_typed(self, name: str, checked: DataFrame, place: list[str]) -> None:
        """A typed table and its rejects from rows with a ``reason``; these are checked once."""
        path = f"{work_dir(self.spark, name)}/checked"
        checked.write.parquet(path)
        accepted, rejects = split_outcomes(self.spark.read.parquet(path))
        self._write(name, accepted.drop("reason", "column"))
        self._write(f"{name}_rejects", rejects.select(*place, "reason", "column"))

    def load_registrations(self, lines: DataFrame) -> None:
        """Land the files unchanged, declare the raw table over them and type its rows."""
        folder, raw = f"{self.root}/landing/registrations", f"{self.namespace}.registrations_raw"
        declare_raw_registrations(self.spark, lines, folder, raw)
        self._write("landed_files", file_manifest(self.spark, folder))
        place = ["feed_file", "line_no"]
        self._write_typed("registrations", checked_registrations(self.spark.table(raw), place), place)

    def load_clients(self, lines: DataFrame) -> None:
        """Store the client records under generated keys and type them."""
        ingest_keyed(self.spark, data_lines(lines), f"{self.namespace}.clients_keyed", KEY, CLIENT_FIELDS, f"{self.root}/clients_keyed")
        self._write_typed("clients", checked_clients(self.table("clients_keyed")), [KEY])

    def load_catalogue(self, path: str) -> None:
        """Declare the catalogue files where they are and type their rows."""
        files = f"{self.namespace}.catalogue_files"
        declare_external(self.spark, files, path)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.namespace}.catalogue_raw AS SELECT * FROM {files} WHERE line_no > 1")
        self._write_typed("catalogue", checked_catalogue(self.table("catalogue_raw")), ["src_file", "line_no"])

    def load_prospects(self, base: str) -> None:
        """Load the constrained marketing table and keep its rejects."""
        result = run_marketing_load(self.spark, base, name=f"{self.namespace}.prospects", root=f"{self.root}/prospects")
        self._write("prospects_rejects", result.rejects)


def layer_counts(warehouse: Warehouse, sources: dict[str, DataFrame]) -> DataFrame:
    """Rows per dataset at the source, in the raw layer and in the typed table."""
    counts = None
    for dataset in DATASETS:
        raw = warehouse.table(RAW_TABLES[dataset]) if dataset in RAW_TABLES else None
        for layer, rows in (("source", sources[dataset]), ("raw", raw), ("warehouse", warehouse.table(dataset))):
            if rows is not None:
                one = rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(dataset).alias("dataset"), F.lit(layer).alias("layer"), "n")
                counts = one if counts is None else counts.union(one)
    n = lambda layer: F.max(F.when(F.col("layer") == layer, F.col("n"))).alias(f"{layer}_rows")
    return counts.groupBy("dataset").agg(n("source"), n("raw"), n("warehouse"))


@job
def build_dealership_warehouse(spark: SparkSession, base: str, namespace: str | None = None, root: str | None = None) -> DataFrame:
    """Build the warehouse from the raw feeds, in ``namespace`` or a new one, and count its layers.

    See :class:`Warehouse` for the tables. Given the same namespace and root again, it
    brings the same tables up to date.
    """
    warehouse = Warehouse(spark, namespace or unique_name("dealership"), root or work_dir(spark, "warehouse"))
    registrations, clients = registration_lines(spark, base), client_lines(spark, base)
    warehouse.load_registrations(registrations)
    warehouse.load_clients(clients)
    warehouse.load_catalogue(table_path(base, "catalogue_raw"))
    warehouse.load_prospects(base)
    sources = {"registrations": registrations, "clients": clients, "prospects": prospect_lines(spark, base)}
    sources = {name: data_line_keys(lines) for name, lines in sources.items()}
    return layer_counts(warehouse, sources | {"catalogue": raw_catalogue(catalogue_rows(spark, base))})


@job
def describe_marketing_table(spark: SparkSession, base: str) -> DataFrame:
    """Load the marketing table from the prospect feed and describe its columns."""
    result = run_marketing_load(spark, base)
    return describe_table(spark, result.table).select("col_name", "data_type")


@job
def list_dealership_tables(spark: SparkSession, base: str) -> DataFrame:
    """Build the marketing, keyed client and current catalogue tables in a new
    namespace and list those whose names match ``*client*|*catalogue*``."""
    ns = unique_name("dealership")
    root = work_dir(spark, "warehouse")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}` LOCATION '{root}/namespace'")
    run_marketing_load(spark, base, name=f"{ns}.marketing")
    ingest_keyed(spark, data_lines(client_lines(spark, base)), f"{ns}.clients_keyed", KEY, CLIENT_FIELDS, f"{root}/clients")
    replace_table_rows(spark, f"{ns}.current_catalogue", current_catalogue(catalogue_rows(spark, base)), f"{root}/catalogue")
    listed = list_tables(spark, ns, "*client*|*catalogue*")
    # temporary views show in every namespace's listing; keep the namespace's tables
    return listed.where(~listed["isTemporary"]).select("tableName")


DESCRIBE_MARKETING_TABLE_SQL = """SELECT * FROM (VALUES
  ('marketing_id', 'int'), ('age', 'int'), ('sexe', 'string'), ('taux', 'int'),
  ('situation_familiale', 'string'), ('nb_enfants_a_charge', 'int'), ('deuxieme_voiture', 'string')
) t(col_name, data_type)"""
LIST_DEALERSHIP_TABLES_SQL = "SELECT * FROM (VALUES ('clients_keyed'), ('current_catalogue')) t(tableName)"


def _lines_sql(table: str) -> str:
    return f"""(SELECT count(*) FROM (
  SELECT DISTINCT feed_file, line_no FROM {table} JOIN (SELECT feed_file, min(landed_at) AS landed_at FROM {table} GROUP BY feed_file)
  USING (feed_file, landed_at) WHERE line_no > 1))"""


_COUNTS = {
    "registrations": (_lines_sql(FEEDS["registrations"]), _lines_sql(FEEDS["registrations"]), REGISTRATIONS_TYPED_VIEW_SQL),
    "clients": (_lines_sql(FEEDS["clients"]), INGEST_CLIENTS_KEYED_SQL, CLIENTS_END_TO_END_SQL),
    "catalogue": ("(SELECT count(*) FROM catalogue_raw WHERE line_no <> 1)", "SELECT * FROM catalogue_raw WHERE line_no <> 1", f"{TYPED_CATALOGUE_CTE} SELECT * FROM cat_typed"),
    "prospects": (_lines_sql(FEEDS["prospects"]), "(SELECT NULL::BIGINT)", LOAD_MARKETING_SQL),
}


def _count_sql(rows: str) -> str:
    return rows if rows.startswith("(") else f"(SELECT count(*) FROM ({rows}))"


BUILD_DEALERSHIP_WAREHOUSE_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS dataset, {', '.join(_count_sql(rows) for rows in layers)}" for name, layers in _COUNTS.items()
)
