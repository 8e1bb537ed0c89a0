"""Declarative table specs: the single source of a table's columns, types and rules.

A spec drives splitting, binding, type conversion, width and constraint checks and
the names used in reject reports, so that a feed's rules sit in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ColumnSpec:
    """One column.

    ``precision`` makes it a NUMBER(p) column converted to an int; ``width`` bounds a
    text column's length in characters. ``lo``/``hi`` is an inclusive range on the
    converted value and ``domain`` the allowed texts (case-sensitive). ``label`` is
    the column's name in the source's own spelling, used in reject reports. A ``generated``
    column is not delivered; the load numbers its accepted rows 1, 2, 3 ... in it.
    """

    name: str
    precision: int | None = None
    width: int | None = None
    nullable: bool = True
    lo: int | None = None
    hi: int | None = None
    domain: tuple[str, ...] | None = None
    label: str | None = None
    generated: bool = False

    @property
    def is_number(self) -> bool:
        return self.precision is not None

    @property
    def report_name(self) -> str:
        return self.label or self.name


@dataclass(frozen=True)
class TableSpec:
    """An ordered set of columns, bound to file fields by position, plus a key."""

    name: str
    columns: tuple[ColumnSpec, ...]
    key: str | None = None

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def delivered(self) -> TableSpec:
        """The columns that a file brings. A generated key is none of them."""
        columns = tuple(c for c in self.columns if not c.generated)
        return TableSpec(self.name, columns, self.key if self.key in [c.name for c in columns] else None)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


@dataclass
class LoadResult:
    """What a load produced: accepted rows, rejects with reasons, and outcome counts."""

    accepted: DataFrame
    rejects: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    table: str | None = None

    @property
    def rejected(self) -> int:
        return sum(n for k, n in self.counts.items() if k != "accepted")
