"""Daily to weekly resampling on Monday-to-Sunday weeks labelled by the Sunday."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from catchment.sql import cols, lit, q, run

# The Sunday on or after a day: the label of its Monday-to-Sunday week.
WEEK_END = "next_day(date_sub({d}, 1), 'Sun')"


def week_end_sql(date_expr: str) -> str:
    return WEEK_END.format(d=date_expr)


def first_sunday_on_or_after(day: dt.date) -> dt.date:
    return day + dt.timedelta(days=(6 - day.weekday()) % 7)


def last_sunday_on_or_before(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)


def resample_weekly(
    daily: DataFrame,
    bounds: DataFrame,
    sums: list[str],
    means: list[str],
    key: str = "basin_id",
    date: str = "date",
    min_count: int = 7,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Weekly sums and means per key, including weeks that have no daily rows.

    ``sums`` are NULL unless ``min_count`` days of the week carry a value;
    ``means`` skip missing days and are NULL when none is present.  ``bounds``
    holds each key's first and last day (columns ``key``, ``first_day``,
    ``last_day``); every week between the two appears, empty weeks as NULLs.
    Only weeks whose Sunday label lies in ``[start, end]`` are kept.  Days
    that cannot reach a kept week are filtered before the shuffle, so the
    date filter reaches the scan.

    Empty weeks are spelled out last.  A table of all weeks made from ``bounds``
    looks as small as these to Spark, which would then broadcast it.
    """
    k, d = q(key), q(date)
    lo_label = first_sunday_on_or_after(start) if start else None
    hi_label = last_sunday_on_or_before(end) if end else None
    day_filter = ["TRUE"]
    first, last = week_end_sql("first_day"), week_end_sql("last_day")
    if lo_label is not None:
        day_filter.append(f"{d} >= {lit(lo_label - dt.timedelta(days=6))}")
        first = f"greatest({first}, {lit(lo_label)})"
    if hi_label is not None:
        day_filter.append(f"{d} <= {lit(hi_label)}")
        last = f"least({last}, {lit(hi_label)})"
    aggs = [f"CASE WHEN count({q(c)}) >= {min_count} THEN sum({q(c)}) END AS {q(c)}" for c in sums]
    aggs += [f"avg({q(c)}) AS {q(c)}" for c in means]
    values = sums + means
    query = f"""
    WITH weekly AS (
      SELECT {k}, {week_end_sql(d)} AS {d}, {', '.join(aggs)}
      FROM {{daily}} WHERE {' AND '.join(day_filter)}
      GROUP BY {k}, {week_end_sql(d)}
    ), held AS (
      SELECT b.{k}, b.lo, b.hi, w.{d} AS _week, {cols(values, 'w')},
             lag(w.{d}) OVER weeks AS _before, lead(w.{d}) OVER weeks AS _after
      FROM (SELECT {k}, {first} AS lo, {last} AS hi FROM {{bounds}}) b
      LEFT JOIN weekly w ON b.{k} = w.{k} AND w.{d} BETWEEN b.lo AND b.hi
      WHERE b.lo <= b.hi
      WINDOW weeks AS (PARTITION BY b.{k} ORDER BY w.{d})
    )
    -- Each week with days brings the empty ones after it, the first also those before it.
    SELECT {k}, {d}, {', '.join(f'IF({d} = _week, {q(c)}, NULL) AS {q(c)}' for c in values)}
    FROM (SELECT *, explode(sequence(IF(_before IS NULL, lo, _week), coalesce(date_sub(_after, 7), hi), INTERVAL 7 DAYS)) AS {d} FROM held)
    """
    return run(query, daily=daily, bounds=bounds)
