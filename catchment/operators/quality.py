"""Missing-data profiles and the filters built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from catchment.sql import cols, lit, q, run


def _stack(names: list[str], value_of, label: str = "column_name", value: str = "value") -> str:
    """``stack`` arguments that turn one row of per-column results into rows."""
    parts = ", ".join(f"{lit(n)}, {value_of(n)}" for n in names)
    return f"stack({len(names)}, {parts}) AS ({q(label)}, {q(value)})"


def missing_counts(df: DataFrame, names: list[str]) -> DataFrame:
    """Missing count per column in one aggregate pass: ``column_name, missing_count, n_rows``."""
    aggs = ", ".join(f"count_if({q(c)} IS NULL) AS {q('m_' + c)}" for c in names)
    return run(f"SELECT n_rows, {_stack(names, lambda c: q('m_' + c), value='missing_count')} "
               f"FROM (SELECT count(1) AS n_rows, {aggs} FROM {{t}})", t=df)


def yearly_completeness(df: DataFrame, value: str, key: str = "basin_id", date: str = "date") -> DataFrame:
    """Share of present values per key and calendar year, over the rows that exist."""
    return run(f"SELECT {q(key)}, year({q(date)}) AS year, count(1) AS n_rows, count({q(value)}) AS n_present, "
               f"count({q(value)}) / count(1) AS share FROM {{t}} GROUP BY {q(key)}, year({q(date)})", t=df)


def qualified_entities(completeness: DataFrame, min_share: float = 1.0, min_years: int = 50,
                       key: str = "basin_id") -> DataFrame:
    """Keys with at least ``min_years`` years whose completeness reaches ``min_share``."""
    return run(f"SELECT {q(key)}, CAST(count_if(share >= {lit(float(min_share))}) AS INT) AS complete_years "
               f"FROM {{t}} GROUP BY {q(key)} HAVING complete_years >= {int(min_years)}", t=completeness)


def _shares(names: list[str]) -> str:
    return ", ".join(f"avg(CAST({q(c)} IS NULL AS INT)) AS {q(c)}" for c in names)


def missing_by_entity_year(df: DataFrame, names: list[str], key: str = "basin_id", year: str = "year",
                           max_missing: float = 0.0001) -> DataFrame:
    """Missing share per key, year and variable, with the year's drop decision.

    ``drop_year`` is true when any variable's share in that key-year exceeds
    ``max_missing``.
    """
    worst = f"greatest({cols(names)})"
    return run(f"""
      SELECT {q(key)}, {q(year)}, variable, missing_share, drop_year FROM (
        SELECT {q(key)}, {q(year)}, {worst} > {lit(float(max_missing))} AS drop_year,
               {_stack(names, q, 'variable', 'missing_share')}
        FROM (SELECT {q(key)}, {q(year)}, {_shares(names)} FROM {{t}} GROUP BY {q(key)}, {q(year)}))
    """, t=df)


def drop_incomplete_years(df: DataFrame, names: list[str], key: str = "basin_id", year: str = "year",
                          max_missing: float = 0.0001) -> DataFrame:
    """Remove every key-year in which any of ``names`` is missing above ``max_missing``.

    The shares are window aggregates over ``(key, year)``, so the test costs
    one exchange and no join back.  Absent rows do not count as missing.
    """
    shares = ", ".join(f"avg(CAST({q(c)} IS NULL AS INT)) OVER w" for c in names)
    return run(f"SELECT * EXCEPT (_worst) FROM (SELECT *, greatest({shares}) AS _worst FROM {{t}} "
               f"WINDOW w AS (PARTITION BY {q(key)}, {q(year)})) WHERE _worst <= {lit(float(max_missing))}", t=df)


def missing_by_year(df: DataFrame, names: list[str], year: str = "year") -> DataFrame:
    """Percent missing per year and variable over all keys."""
    pct = ", ".join(f"100.0D * avg(CAST({q(c)} IS NULL AS INT)) AS {q(c)}" for c in names)
    return run(f"SELECT {q(year)}, {_stack(names, q, 'variable', 'pct_missing')} "
               f"FROM (SELECT {q(year)}, {pct} FROM {{t}} GROUP BY {q(year)})", t=df)


def missing_matrix(df: DataFrame, names: list[str], years: range, key: str = "basin_id", year: str = "year") -> DataFrame:
    """Percent missing of each variable, with a row per variable and key and a column per year (``y1950``, ...).

    A year without rows of the key stays NULL: nothing is known about it.  The years are given, so the columns don't
    depend on the data and no pass is needed to find them."""
    columns = ", ".join(f"max(CASE WHEN {q(year)} = {y} THEN 100 * missing_share END) AS y{y}" for y in years)
    return run(f"SELECT variable, {q(key)}, {columns} FROM {{t}} GROUP BY variable, {q(key)}", t=missing_by_entity_year(df, names, key, year))
