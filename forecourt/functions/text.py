"""Line and text expressions: CR handling, positional splitting, widths, display."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The standard plate form: 3 or 4 digits, a space, two capital letters, a space and
#: two digits, with nothing before or after (``\z`` is the absolute end of the text).
PLATE_PATTERN = r"^[0-9]{3,4} [A-Z]{2} [0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(line: Column | str, sep: str = ",", drop_empty: bool = False) -> Column:
    """Split a line on every ``sep``; no quoting, no trimming.

    Empty fields are kept, as a delimited loader does (``a,,b`` has three fields). With
    ``drop_empty`` they are dropped, as a tokenizer does, which shifts later fields.
    """
    parts = F.split(_col(line), re.escape(sep), -1)
    if drop_empty:
        return F.filter(parts, lambda x: x != F.lit(""))
    return parts


def field_count(line: Column | str, sep: str = ",") -> Column:
    """Number of fields keeping empty ones: separators plus one (a blank line has 1)."""
    return F.size(split_fields(line, sep))


def bind_fields(fields: Column | str, names: list[str]) -> list[Column]:
    """Field i becomes column ``names[i]``; missing fields are NULL, extra ones ignored."""
    arr = _col(fields)
    return [F.get(arr, i).alias(n) for i, n in enumerate(names)]


def empty_as_null(c: Column | str) -> Column:
    """Empty text is NULL, as in the warehouse's text types."""
    return F.nullif(_col(c), F.lit(""))


def fits_width(c: Column | str, width: int) -> Column:
    """True when the text has at most ``width`` characters (NULL fits)."""
    x = _col(c)
    return x.isNull() | (F.length(x) <= F.lit(width))


def has_plate_form(c: Column | str) -> Column:
    """True when the whole value has the standard plate form."""
    return _col(c).rlike(PLATE_PATTERN)


def display_line(label: str, parts: list[tuple[str, Column | str]]) -> Column:
    """Render ``Label row : { a: 1 - b: 2}``; NULL values print as ``null``."""
    pieces: list[Column] = [F.lit(f"{label} row : {{ ")]
    for i, (name, value) in enumerate(parts):
        prefix = f"{name}: " if i == 0 else f" - {name}: "
        pieces.append(F.lit(prefix))
        pieces.append(F.coalesce(_col(value).cast("string"), F.lit("null")))
    pieces.append(F.lit("}"))
    return F.concat(*pieces)
