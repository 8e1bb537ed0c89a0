"""Table lifecycle on Spark's own catalog, and safe replacement of a table's rows.

Tables are Parquet, declared in the session catalog with a location. A replacement
never writes into the location being read: the new rows are written in full to a
fresh version folder beside it, and only then is the table pointed at that folder.
A failed write therefore leaves the table as it was. Old versions are not deleted
here; a retention job can remove them once no reader needs them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from forecourt.spec import TableSpec


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def spec_schema(spec: TableSpec) -> StructType:
    """Spark schema of a spec's converted columns: longs for generated ones, ints for NUMBER(p), else strings."""
    kinds = {c.name: LongType() if c.generated else IntegerType() if c.is_number else StringType() for c in spec.columns}
    return StructType([StructField(name, kind, True) for name, kind in kinds.items()])


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """CREATE TABLE IF NOT EXISTS, managed or (with ``location``) external."""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({ddl_columns(schema)}) USING {fmt}{opts}{loc}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table or view if it exists. An external table's files are kept."""
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType in ("VIEW", "TEMPORARY") else "TABLE"
        spark.sql(f"DROP {kind} IF EXISTS {_quote(name)}")


def describe_table(spark: SparkSession, name: str, extended: bool = False) -> DataFrame:
    """Columns and types of a table (``DESCRIBE TABLE [EXTENDED]``)."""
    return spark.sql(f"DESCRIBE TABLE {'EXTENDED ' if extended else ''}{_quote(name)}")


def list_tables(spark: SparkSession, namespace: str = "default", pattern: str = "*") -> DataFrame:
    """Tables of a namespace whose names match ``pattern`` (``SHOW TABLES ... LIKE``)."""
    return spark.sql(f"SHOW TABLES IN {_quote(namespace)} LIKE '{pattern}'")


def _declare(spark: SparkSession, name: str, definition: str) -> None:
    """Declare ``name`` by ``definition``, the part of CREATE TABLE after the name.

    An existing table answers until the new one stands: that is declared under another name
    first, then the two change places. Only external tables and views are replaced, so no
    file is lost; a managed table is refused, since dropping it would delete its data.
    """
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {_quote(name)} {definition}")
        return
    kind = spark.catalog.getTable(name).tableType
    if kind not in ("EXTERNAL", "VIEW", "TEMPORARY"):
        raise ValueError(f"{name} is a {kind.lower()} table; versions are kept only for external tables")
    if kind != "EXTERNAL":
        drop_table(spark, name)
        spark.sql(f"CREATE TABLE {_quote(name)} {definition}")
        return
    run = uuid.uuid4().hex[:8]
    coming, leaving = f"{name}_coming_{run}", f"{name}_leaving_{run}"
    spark.sql(f"CREATE TABLE {_quote(coming)} {definition}")
    try:
        spark.sql(f"ALTER TABLE {_quote(name)} RENAME TO {_quote(leaving)}")
        try:
            spark.sql(f"ALTER TABLE {_quote(coming)} RENAME TO {_quote(name)}")
        except Exception:
            spark.sql(f"ALTER TABLE {_quote(leaving)} RENAME TO {_quote(name)}")
            raise
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(coming)}")
        raise
    spark.sql(f"DROP TABLE {_quote(leaving)}")


def _point_to(spark: SparkSession, name: str, location: str) -> None:
    """Let an external table read another version; its definition stays."""
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {_quote(name)}")


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:16]}"


def replace_table_rows(
    spark: SparkSession,
    name: str,
    rows: DataFrame,
    root: str,
    sort_by: list[str] | None = None,
    bucket_by: tuple[str, int] | None = None,
) -> str:
    """Replace a table's rows with ``rows`` (truncate and load), staged and safe.

    ``rows`` may read the table itself. They are written to a new version folder
    under ``root``; only after the write succeeds is the table pointed there. With
    ``sort_by`` each file is sorted, which keeps Parquet min/max statistics tight so
    key lookups skip row groups. With ``bucket_by=(key, n)`` the version is hashed
    into ``n`` buckets on ``key`` and the table is declared bucketed, so later joins
    on the key (merges) shuffle only the other side.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; versions are kept only for external tables")
    path = new_version_path(root)
    if bucket_by is not None:
        _write_bucketed(spark, name, rows, path, *bucket_by)
        return path
    out = rows
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(name) and _same_columns(spark.table(name).schema, rows.schema):
        _point_to(spark, name, path)
    else:
        _declare(spark, name, f"({ddl_columns(rows.schema)}) USING parquet LOCATION '{path}'")
    return path


def _bucketing(spark: SparkSession, name: str) -> tuple[str, int] | None:
    """The key and number of the buckets ``name`` is declared with, or None."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where(F.col("col_name").isin("Num Buckets", "Bucket Columns"))
    found = {r["col_name"]: r["data_type"] for r in rows.collect()}
    return (found["Bucket Columns"].strip("[]`"), int(found["Num Buckets"])) if "Num Buckets" in found else None


def bucket_count(spark: SparkSession, name: str) -> int | None:
    """The number of buckets ``name`` is declared with, or None."""
    found = _bucketing(spark, name)
    return found[1] if found else None


def _write_bucketed(spark: SparkSession, name: str, rows: DataFrame, path: str, key: str, buckets: int) -> None:
    if bucket_count(spark, name) != buckets:
        # Rows read from a table bucketed the same way arrive one bucket per task;
        # otherwise hash them into the buckets first, so each bucket is one file
        # rather than one file per task and bucket.
        rows = rows.repartition(buckets, key)
    staging = f"{name.split('.')[-1]}_staging_{uuid.uuid4().hex[:8]}"
    if "." in name:
        staging = f"{name.rsplit('.', 1)[0]}.{staging}"
    (
        rows.write.format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .mode("errorifexists")
        .saveAsTable(staging)
    )
    spark.sql(f"DROP TABLE {_quote(staging)}")  # external: its files are the new version
    declare_bucketed(spark, name, rows.schema, path, key, buckets)


def declare_bucketed(spark: SparkSession, name: str, schema: StructType, location: str, key: str, buckets: int) -> None:
    """Let the external Parquet table ``name``, bucketed on ``key``, read ``location``."""
    if _bucketing(spark, name) == (key, buckets) and _same_columns(spark.table(name).schema, schema):
        _point_to(spark, name, location)
        return
    bucketing = f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS"
    _declare(spark, name, f"({ddl_columns(schema)}) USING parquet {bucketing} LOCATION '{location}'")


def _same_columns(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def declare_external(spark: SparkSession, name: str, location: str, schema: StructType | None = None, fmt: str = "parquet") -> None:
    """Declare ``name`` as an external table over existing files (no copy)."""
    cols = f"({ddl_columns(schema)}) " if schema is not None else ""
    _declare(spark, name, f"{cols}USING {fmt} LOCATION '{location}'")
