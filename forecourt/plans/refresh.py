"""Daily refresh: bring the typed tables of all datasets up to date with what landed since the last run.

Only files that no earlier run loaded are read past their names. Each run commits its rows of all
tables at once, so a run that fails leaves nothing behind and can simply be repeated. Keys
and duplicate rules continue from the rows already loaded; after the last file has landed, the
tables equal those of a full build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.text import split_fields
from forecourt.operators.loads import number_lines, validate_lines
from forecourt.operators.tables import ddl_columns, spec_schema
from forecourt.operators.validate import split_outcomes
from forecourt.plans.catalogue import checked_catalogue, raw_catalogue
from forecourt.plans.clients import CLIENT_FIELDS, KEY, checked_clients
from forecourt.plans.registrations import checked_registrations, raw_registrations
from forecourt.plans.schemas import CATALOGUE_VIEW, CLIENT_VIEW, MARKETING, REGISTRATION_VIEW
from forecourt.session import tune, work_dir
from forecourt.sources.feeds import data_lines
from forecourt.streaming.batches import BatchStore

DATASETS = ["registrations", "clients", "catalogue", "prospects"]
_PLACE = "feed_file string, line_no bigint, "
_REJECT = _PLACE + "reason string, `column` string"

#: Columns of the tables that a refresh keeps.
TABLES = {
    "files": "dataset string, feed_file string",
    "registrations": _PLACE + ddl_columns(spec_schema(REGISTRATION_VIEW)),
    "clients": f"{KEY} bigint, " + ddl_columns(spec_schema(CLIENT_VIEW)),
    "catalogue": ddl_columns(spec_schema(CATALOGUE_VIEW)) + ", src_file string, line_no bigint",
    "prospects": ddl_columns(spec_schema(MARKETING)),
    "clients_keyed": f"{KEY} bigint, " + ", ".join(f"{c} string" for c in CLIENT_FIELDS),
    "registrations_rejects": _REJECT,
    "clients_rejects": f"{KEY} bigint, " + _REJECT,
    "catalogue_rejects": _REJECT,
    "prospects_rejects": _REJECT,
}


class DailyRefresh:
    """The typed tables under ``root`` and the runs that extend them."""

    def __init__(self, spark: SparkSession, root: str):
        tune(spark)
        self.spark = spark
        self.store = BatchStore(spark, root, {name: lambda rows: rows for name in TABLES})

    def table(self, name: str) -> DataFrame:
        """One of TABLES, with the rows of all runs."""
        return self.store.read(name, StructType.fromDDL(TABLES[name]))

    def declare(self, namespace: str) -> None:
        """Declare the tables in a namespace, as views over the runs so far. Repeat it after each run."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
        for name in TABLES:
            folders = " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in self.store.paths(name))
            self.spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {folders}")

    def _stored(self, rows: DataFrame) -> DataFrame:
        path = work_dir(self.spark, "refresh")
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def _fresh(self, dataset: str, rows: DataFrame, file: str = "feed_file") -> DataFrame:
        """The rows of files that no run has loaded."""
        loaded = self.table("files").where(F.col("dataset") == dataset).select(F.col("feed_file").alias(file))
        return rows.join(loaded, file, "left_anti")

    def run(self, registrations: DataFrame, clients: DataFrame, prospects: DataFrame, catalogue: DataFrame) -> DataFrame:
        """Load what is new in three landed line tables and the catalogue's rows; report it per dataset.

        ``rows_before`` and ``rows_after`` count the typed table, ``new_rows`` the data lines of new
        files, ``added`` those that became rows and ``rejected`` the rest.
        """
        before = {name: self.table(name).count() for name in DATASETS}
        feeds = {"registrations": registrations, "clients": clients, "prospects": prospects}
        feeds = {name: self._fresh(name, lines) for name, lines in feeds.items()}
        entries = self._fresh("catalogue", catalogue, "src_file")
        place = ["feed_file", "line_no"]

        typed, typed_rejects = split_outcomes(self._stored(checked_registrations(raw_registrations(feeds["registrations"]), place)))
        kept, kept_rejects = split_outcomes(self._stored(checked_catalogue(raw_catalogue(entries))))

        data = self._stored(data_lines(feeds["clients"]))
        last = self.table("clients_keyed").agg(F.max(KEY)).first()[0] or 0
        keyed = self._stored(number_lines(data, KEY, CLIENT_FIELDS, start=last + 1))
        owners, owners_rejects = split_outcomes(self._stored(checked_clients(keyed)))
        short = data.where(F.size(split_fields("line")) < len(CLIENT_FIELDS)).select(*place, F.lit("arity").alias("reason"))

        checked = self._stored(validate_lines(data_lines(feeds["prospects"]), MARKETING))
        taken = self.table("prospects").select(MARKETING.key, F.lit(True).alias("_taken"))
        again = F.col("reason").isNull() & F.col("_taken").isNotNull()
        checked = checked.join(taken, MARKETING.key, "left").withColumns({
            "column": F.when(again, MARKETING.column(MARKETING.key).report_name).otherwise(F.col("column")),
            "reason": F.when(again, "duplicate_key").otherwise(F.col("reason")),
        })
        accepted, rejected = split_outcomes(checked)

        named = [rows.select(F.lit(name).alias("dataset"), "feed_file").distinct() for name, rows in feeds.items()]
        named.append(entries.select(F.lit("catalogue").alias("dataset"), F.col("src_file").alias("feed_file")).distinct())
        outputs = {
            "files": named[0].union(named[1]).union(named[2]).union(named[3]),
            "registrations": typed,
            "clients": owners,
            "catalogue": kept,
            "prospects": accepted,
            "clients_keyed": keyed,
            "registrations_rejects": typed_rejects,
            "clients_rejects": owners_rejects.unionByName(short, allowMissingColumns=True),
            "catalogue_rejects": kept_rejects.withColumnRenamed("src_file", "feed_file"),
            "prospects_rejects": rejected,
        }
        outputs = {name: rows.select(*StructType.fromDDL(TABLES[name]).names) for name, rows in outputs.items()}
        new = {
            "registrations": typed.count() + typed_rejects.count(),
            "clients": data.count(),
            "catalogue": kept.count() + kept_rejects.count(),
            "prospects": checked.count(),
        }
        done = self.store.commits()
        self.store.commit(done[-1]["batch_id"] + 1 if done else 0, outputs)
        after = {name: self.table(name).count() for name in DATASETS}
        rows = [(n, before[n], new[n], after[n] - before[n], new[n] - after[n] + before[n], after[n]) for n in DATASETS]
        return self.spark.createDataFrame(rows, "dataset string, rows_before long, new_rows long, added long, rejected long, rows_after long")
