"""Reference SQL (DuckDB dialect) for checking the jobs against an independent engine.

These builders write plain SQL text from the same specs the jobs use, so that a
test can run the reference query in DuckDB over the same Parquet tables and compare
results row for row. They are test aids, not part of any job's execution.
"""

from __future__ import annotations

from forecourt.spec import TableSpec

#: DuckDB pattern for a decimal number (full match).
SQL_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def number_value(col: str, precision: int) -> str:
    """DuckDB: the NUMBER(p) value of text ``col`` as INTEGER, NULL when it fails."""
    t = f"trim({col}, ' ')"
    rounded = f"round(try_cast({t} AS DECIMAL(38,6)), 0)"
    ok = f"(regexp_full_match({t}, '{SQL_DECIMAL}') AND abs({rounded}) < {10**precision})"
    return f"(CASE WHEN {col} IS NOT NULL AND coalesce({ok}, false) THEN CAST({rounded} AS INTEGER) END)"


def number_fails(col: str, precision: int) -> str:
    t = f"trim({col}, ' ')"
    rounded = f"round(try_cast({t} AS DECIMAL(38,6)), 0)"
    ok = f"(regexp_full_match({t}, '{SQL_DECIMAL}') AND abs({rounded}) < {10**precision})"
    return f"({col} IS NOT NULL AND NOT coalesce({ok}, false))"


def data_lines_cte(table: str, name: str, skip: int = 1) -> str:
    """CTEs ``{name}`` = data lines of each file's earliest delivery, CR dropped."""
    return f"""{name}_first AS (
  SELECT feed_file, min(landed_at) AS first_landed_at FROM {table} GROUP BY feed_file
),
{name}_all AS (
  SELECT DISTINCT l.feed_file, l.line_no, f.first_landed_at, l.line
  FROM {table} l JOIN {name}_first f ON l.feed_file = f.feed_file AND l.landed_at = f.first_landed_at
),
{name} AS (
  SELECT feed_file, line_no, first_landed_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM {name}_all WHERE line_no > {skip}
)"""


def bound_cte(source: str, name: str, fields: list[str], keep: list[str]) -> str:
    """CTE ``{name}``: ``source`` lines split on every comma, fields bound by position."""
    cols = ", ".join(f"_f[{i + 1}] AS {c}" for i, c in enumerate(fields))
    k = ", ".join(keep)
    return f"""{name} AS (
  SELECT {k}, len(_f) AS n_fields, {cols} FROM (SELECT {k}, string_split(line, ',') AS _f FROM {source})
)"""


def checked_cte(source: str, name: str, spec: TableSpec, keep: list[str], checks: list[str], n_fields: str | None = None) -> str:
    """CTE ``{name}``: typed values plus ``reason`` and ``column`` (first failure in order)."""
    k = ", ".join(keep + ([n_fields] if n_fields else []))
    cleaned = ", ".join(f"nullif({c.name}, '') AS {c.name}" for c in spec.columns)
    values = []
    for c in spec.columns:
        values.append(number_value(c.name, c.precision) + f" AS {c.name}" if c.is_number else c.name)
    cases = []
    for check in checks:
        if check == "arity":
            cases.append(f"CASE WHEN {n_fields} < {len(spec.columns)} THEN 'arity|' END")
            continue
        for c in spec.columns:
            cond = None
            if check == "not_null" and not c.nullable:
                cond = f"{c.name} IS NULL"
            elif check == "type" and c.is_number:
                cond = number_fails(c.name, c.precision)
            elif check == "width" and not c.is_number and c.width is not None:
                cond = f"length({c.name}) > {c.width}"
            elif check == "range" and (c.lo is not None or c.hi is not None):
                v = number_value(c.name, c.precision) if c.is_number else c.name
                cond = f"({v} < {c.lo} OR {v} > {c.hi})"
            elif check == "domain" and c.domain is not None:
                vals = ", ".join(f"'{d}'" for d in c.domain)
                cond = f"{c.name} NOT IN ({vals})"
            if cond:
                cases.append(f"CASE WHEN {cond} THEN '{check}|{c.report_name}' END")
    outcome = f"coalesce({', '.join(cases)})" if cases else "NULL"
    keep_list = ", ".join(keep)
    return f"""{name}_o AS (
  SELECT {', '.join(keep)}, {', '.join(values)}, {outcome} AS _outcome
  FROM (SELECT {k}, {cleaned} FROM {source})
),
{name} AS (
  SELECT {keep_list}, {', '.join(c.name for c in spec.columns)},
         split_part(_outcome, '|', 1) AS reason, nullif(split_part(_outcome, '|', 2), '') AS "column"
  FROM {name}_o
)"""
