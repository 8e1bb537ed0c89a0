"""Column expressions used by every job: all built-in Spark functions, no UDFs."""

from forecourt.functions.numbers import NumberCheck, number_check
from forecourt.functions.text import (
    PLATE_PATTERN,
    bind_fields,
    display_line,
    drop_trailing_cr,
    empty_as_null,
    field_count,
    fits_width,
    has_plate_form,
    split_fields,
)

__all__ = [
    "NumberCheck",
    "number_check",
    "PLATE_PATTERN",
    "bind_fields",
    "display_line",
    "drop_trailing_cr",
    "empty_as_null",
    "field_count",
    "fits_width",
    "has_plate_form",
    "split_fields",
]
