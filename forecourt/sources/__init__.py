"""Readers: landed line tables, delimited and text folders, keyed tables."""
from forecourt.sources.feeds import (
    LINE_COLUMNS,
    data_lines,
    earliest_delivery,
    first_landings,
    read_line_table,
    skip_header,
)
from forecourt.sources.keyed import scan_keyed_table

__all__ = [
    "LINE_COLUMNS",
    "data_lines",
    "earliest_delivery",
    "first_landings",
    "read_line_table",
    "scan_keyed_table",
    "skip_header",
]
