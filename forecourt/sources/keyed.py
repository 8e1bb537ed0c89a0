"""Keyed tables: a unique integer key and text fields, read through any Spark source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_keyed_table(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Expose a keyed table from a storage format without copying it.

    Parquet by default; ``fmt="jdbc"`` with ``url``/``dbtable`` options reads a remote
    store. A key filter on the result is pushed into the scan.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()
