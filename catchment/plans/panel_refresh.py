"""A stored weekly panel that late weather deliveries bring up to date without a rebuild.

The store is a folder that only grows:

- ``deliveries/version=N``: the weather deliveries as they came,
- ``weeks/version=N``: panel rows; version 0 is the first build, later ones hold whole basin-years,
- ``replaced/version=N``: the basin-years whose rows in that version take the place of earlier ones.

A late day can only change its own week, and through the completeness rule the rest of that basin and
year.  So a refresh recomputes the basin-years that its deliveries touch and adds those that changed.  The
``replaced`` table is written last: until then readers see the panel as it was, also after a broken run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchment.columns import PANEL_COLUMNS
from catchment.operators.resample import week_end_sql
from catchment.plans.flow import clean_flow, load_flow, qualified_from_flow
from catchment.plans.panel import complete_panel, panel_static
from catchment.plans.weather import PANEL_END, PANEL_START, clean_daily, daily_bounds, keyed_deliveries, weekly_from_daily
from catchment.session import materialize, prepare
from catchment.sources.sinks import write_parquet
from catchment.sql import cols, lit, q, run

TOLERANCE = 1e-9


def _versions(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, version INT").parquet(f"{store}/{part}")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{q(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)


def qualified_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid flow weeks of the basins that may enter the panel."""
    flow = clean_flow(load_flow(prepare(spark), source_dir))
    return materialize(run("SELECT * FROM {f} WHERE basin_id IN (SELECT basin_id FROM {q})", f=flow, q=qualified_from_flow(flow)))


def of_basins(rows: DataFrame, basins: DataFrame) -> DataFrame:
    """The rows whose basin is in ``basins``.

    ``basins`` has one row per basin, so it is sent to every task, and the rows are not shuffled to find their basin."""
    return run("SELECT /*+ BROADCAST(b) */ r.* FROM {r} r LEFT SEMI JOIN {b} b ON r.basin_id = b.basin_id", r=rows, b=basins)


def in_years(rows: DataFrame, touched: DataFrame, year: str) -> DataFrame:
    """The rows whose basin and ``year`` (an expression) are in ``touched``, which has one row per basin with its ``years``.

    As in :func:`of_basins`, the rows are not shuffled."""
    return run(f"SELECT /*+ BROADCAST(t) */ r.* FROM {{r}} r LEFT SEMI JOIN {{t}} t ON r.basin_id = t.basin_id AND array_contains(t.years, {year})",
               r=rows, t=touched)


def store_panel(spark: SparkSession, source_dir: str, deliveries: DataFrame, store: str) -> DataFrame:
    """Build the panel from these weather deliveries and the other tables of ``source_dir`` in a new store."""
    write_parquet(keyed_deliveries(deliveries), f"{store}/deliveries/version=0")
    held = spark.read.schema(deliveries.schema).parquet(f"{store}/deliveries/version=0")
    flow = qualified_flow(spark, source_dir)
    wanted = of_basins(held, flow.select("basin_id").distinct())
    panel = complete_panel(flow, weekly_from_daily(clean_daily(wanted), daily_bounds(wanted)), panel_static(spark, source_dir))
    write_parquet(panel, f"{store}/weeks/version=0", sort_within=["basin_id", "date"])
    write_parquet(spark.createDataFrame([], "basin_id string, year int"), f"{store}/replaced/version=0")
    return read_stored_panel(spark, store, panel)


def read_stored_panel(spark: SparkSession, store: str, like: DataFrame | None = None) -> DataFrame:
    """The panel as the latest refresh left it."""
    schema = _ddl(like if like is not None else spark.read.parquet(f"{store}/weeks/version=0"))
    return run(f"""
      SELECT {cols(PANEL_COLUMNS, 'w')} FROM {{w}} w
      LEFT JOIN (SELECT basin_id, year, max(version) AS version FROM {{r}} GROUP BY basin_id, year) r
        ON w.basin_id = r.basin_id AND w.year = r.year
      WHERE w.version = coalesce(r.version, 0)""",
               w=_versions(spark, store, "weeks", schema), r=_versions(spark, store, "replaced", "basin_id string, year int"))


def touched_years(late: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``basin_id`` and ``year`` of all weeks that ``late`` days can change.

    These are the days' own weeks and, where a basin's record grew at either end (``before`` and ``after`` hold its
    first and last day), the weeks in between, which now count as missing unless they have days."""
    def year(day: str) -> str:
        return f"year({week_end_sql(day)})"

    return run(f"""
      SELECT DISTINCT basin_id, CAST(year AS INT) AS year FROM (
        SELECT basin_id, {year('date')} AS year FROM {{late}}
        UNION ALL
        SELECT a.basin_id, explode(CASE
            WHEN b.basin_id IS NULL THEN sequence({year('a.first_day')}, {year('a.last_day')})
            ELSE concat(IF(a.first_day < b.first_day, sequence({year('a.first_day')}, {year('b.first_day')}), array()),
                        IF(a.last_day > b.last_day, sequence({year('b.last_day')}, {year('a.last_day')}), array())) END) AS year
        FROM {{after}} a LEFT JOIN {{before}} b ON a.basin_id = b.basin_id)
      WHERE year BETWEEN {PANEL_START.year} AND {PANEL_END.year}""", late=late, before=before, after=after)


def panel_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Basin-weeks that differ: ``change`` is added, removed or revised, with the names of revised columns."""
    compared = sorted(c for c in PANEL_COLUMNS if c not in ("basin_id", "date"))
    differing = ", ".join(f"IF(abs(o.{q(c)} - n.{q(c)}) > {lit(TOLERANCE)}, {lit(c)}, NULL)" for c in compared)
    return run(f"""
      SELECT * FROM (
        SELECT coalesce(n.basin_id, o.basin_id) AS basin_id, coalesce(n.date, o.date) AS date,
               CASE WHEN o.date IS NULL THEN 'added' WHEN n.date IS NULL THEN 'removed' ELSE 'revised' END AS change,
               array_compact(array({differing})) AS changed_columns
        FROM {{o}} o FULL JOIN {{n}} n ON o.basin_id = n.basin_id AND o.date = n.date)
      WHERE change <> 'revised' OR size(changed_columns) > 0""", o=old, n=new)


def refresh_stored_panel(spark: SparkSession, source_dir: str, store: str, late: DataFrame) -> DataFrame:
    """Bring the stored panel up to date with late deliveries and return what changed, one row per basin-week.

    Files of earlier versions are never rewritten.  Deliveries may come in any order and more than once.  Flow and
    attributes are read from ``source_dir``; they must be those of the first build.
    """
    late = keyed_deliveries(late)
    held = _versions(spark, store, "deliveries", _ddl(late))
    version = held.selectExpr("max(version)").first()[0] + 1
    write_parquet(late, f"{store}/deliveries/version={version}")
    late = spark.read.schema(late.schema).parquet(f"{store}/deliveries/version={version}")
    flow = qualified_flow(spark, source_dir)
    basins = materialize(of_basins(late.select("basin_id").distinct(), flow.select("basin_id").distinct()))
    everything = of_basins(_versions(spark, store, "deliveries", _ddl(late)), basins)
    bounds = materialize(daily_bounds(everything))
    years = touched_years(of_basins(late, basins), daily_bounds(everything.filter(f"version < {version}")), bounds)
    touched = materialize(run("SELECT basin_id, collect_set(year) AS years FROM {y} GROUP BY basin_id", y=years))

    days = in_years(everything, touched, f"year({week_end_sql('r.date')})")
    weeks = in_years(flow, touched, "year(r.date)")
    new = materialize(complete_panel(weeks, weekly_from_daily(clean_daily(days), bounds), panel_static(spark, source_dir)))
    old = in_years(read_stored_panel(spark, store), touched, "r.year")
    changes = materialize(panel_changes(old, new))
    replaced = run("SELECT DISTINCT basin_id, CAST(year(date) AS INT) AS year FROM {c}", c=changes)
    write_parquet(run("SELECT n.* FROM {n} n LEFT SEMI JOIN {r} r ON n.basin_id = r.basin_id AND n.year = r.year", n=new, r=replaced),
                  f"{store}/weeks/version={version}", sort_within=["basin_id", "date"])
    write_parquet(replaced, f"{store}/replaced/version={version}")
    return changes
