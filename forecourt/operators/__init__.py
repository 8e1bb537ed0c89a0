"""Operators: validation, keys, merges, loads, table lifecycle, counts and views."""

from forecourt.operators.keys import assign_surrogate_key
from forecourt.operators.loads import (
    ingest_keyed,
    land_dataset,
    truncate_load,
    upsert_table,
    validate_lines,
    write_rejects,
)
from forecourt.operators.merge import latest_per_key, merge_summary, upsert_by_key
from forecourt.operators.summaries import count_rows, format_rows, lookup_by_key, preview, reconcile_counts
from forecourt.operators.tables import create_table, describe_table, drop_table, list_tables, replace_table_rows
from forecourt.operators.validate import (
    CHECK_ORDER,
    RejectLimitExceeded,
    apply_reject_limit,
    check_primary_key,
    coerce_and_check,
)

__all__ = [
    "CHECK_ORDER",
    "RejectLimitExceeded",
    "apply_reject_limit",
    "assign_surrogate_key",
    "check_primary_key",
    "coerce_and_check",
    "count_rows",
    "create_table",
    "describe_table",
    "drop_table",
    "format_rows",
    "ingest_keyed",
    "land_dataset",
    "latest_per_key",
    "list_tables",
    "lookup_by_key",
    "merge_summary",
    "preview",
    "reconcile_counts",
    "replace_table_rows",
    "truncate_load",
    "upsert_by_key",
    "upsert_table",
    "validate_lines",
    "write_rejects",
]
