"""Running Spark SQL text over DataFrames.

Operators are written as Spark SQL text and run with
``spark.sql(text, name=df)``, which registers each DataFrame under a
temporary name for the duration of the analysis.  One statement builds a
whole step of the plan, so plan construction costs a handful of calls into
the JVM instead of one per column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def run(query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query`` with ``{name}`` placeholders bound to the given DataFrames."""
    spark = next(iter(frames.values())).sparkSession
    return spark.sql(query, **frames)


def q(name: str) -> str:
    """A quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def cols(names: list[str], prefix: str = "") -> str:
    """A comma-separated list of quoted columns, optionally qualified."""
    p = f"{prefix}." if prefix else ""
    return ", ".join(p + q(n) for n in names)


def lit(value) -> str:
    """A SQL literal for a Python number, string, date or None."""
    import datetime as dt

    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int,)):
        return str(value)
    if isinstance(value, float):
        return repr(value) + "D"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
