"""forecourt: load, validate and query a car dealership's landed data feeds with Spark.

The package turns raw delivered files (delimited text lines, a parsed catalogue, a
key-value client store and its change batches) into typed Spark SQL tables. Every
record that does not convert or fit is kept as a reject with its reason, surrogate
keys are dense and reproducible, and tables are replaced or upserted only after the
new version has been written in full.

Layout:

- ``functions``: column expressions (line handling, NUMBER(p) conversion, widths).
- ``sources``: readers for landed lines, delimited folders and keyed tables.
- ``operators``: validation, surrogate keys, merges, counts and table lifecycle.
- ``plans``: the dealership's datasets and the jobs and reports built on them.
- ``streaming``: incremental versions of the ingestion jobs.
"""

__version__ = "0.1.0"
