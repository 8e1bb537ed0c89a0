"""Intermediate tables of the text operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.session import work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once and read it back, so that later steps do not compute it again."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
