"""Joining per-basin attribute tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from catchment.sql import q, run


def _check_names(tables: list[DataFrame], key: str) -> list[list[str]]:
    seen: dict[str, int] = {}
    names = []
    for i, t in enumerate(tables):
        cs = t.columns
        names.append(cs)
        for c in cs:
            if c != key and c in seen:
                raise ValueError(f"column {c!r} appears in attribute tables {seen[c]} and {i}")
            seen.setdefault(c, i)
    return names


def merge_attributes(tables: list[DataFrame], key: str = "basin_id") -> DataFrame:
    """Full outer join of one-row-per-key tables on one key, as a single shuffle.

    Each table holds at most one row per key, so the full outer join equals a
    union of the tables (other tables' columns NULL) grouped by key, taking
    each column's one value.  That is one exchange with map-side combining,
    instead of a chain of sort-merge joins.  Rows with a NULL key are
    rejected, and a column present in two tables is an error instead of a
    silent suffix.
    """
    names = _check_names(tables, key)
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                     [t.filter(f"{q(key)} IS NOT NULL") for t in tables])
    others = [c for cs in names for c in cs if c != key]
    picks = ", ".join(f"max({q(c)}) AS {q(c)}" for c in others)
    return run(f"SELECT {q(key)}, {picks} FROM {{t}} GROUP BY {q(key)}", t=stacked)
