"""Keep one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from catchment.sql import cols, q, run


def latest_per_key(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str],
                   together: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order_col``.

    Rows are shuffled as they are and compared afterwards.  Most keys come once, so combining them before the
    shuffle would hold a whole input split in memory and send each value with its own copy of ``order_col``.
    The values are picked as one struct, which Spark groups by sorting: a task can spill, and its rows stay
    sorted by key.
    ``together`` names those of the keys that decide a row's task (default: all); later groupings that include
    them need no further shuffle.  ``tasks`` sets into how many tasks the rows go (default: the session's setting).
    Rows tied on ``order_col`` must carry equal values (copies), so any of them
    may stand.
    """
    dealt = cols(together or keys)
    hint, clause = (f"/*+ REPARTITION({int(tasks)}, {dealt}) */ ", "") if tasks else ("", f" DISTRIBUTE BY {dealt}")
    return run(f"SELECT {cols(keys)}, {cols(value_cols, '_latest')}, {q(order_col)} FROM ("
               f"SELECT {cols(keys)}, max_by(struct({cols(value_cols)}), {q(order_col)}) AS _latest, max({q(order_col)}) AS {q(order_col)} "
               f"FROM (SELECT {hint}{cols([*keys, *value_cols, order_col])} FROM {{t}}{clause}) "
               f"GROUP BY {cols(keys)})", t=df)


def first_per_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """The first row of each key in a stated order (``dropDuplicates`` keeps an arbitrary one)."""
    return run(f"SELECT * EXCEPT (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {q(key)} "
               f"ORDER BY {cols(order_by)}) AS _rn FROM {{t}}) WHERE _rn = 1", t=df)
