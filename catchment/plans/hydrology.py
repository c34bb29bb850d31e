"""What a basin's own series tell about it: flow signatures, climate, droughts and long-term trends.

A basin's weeks and years are bounded by the calendar, so its quantiles, runs and pairs of years are
worked out within its group; groups of different basins spread over the cluster.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchment.columns import THEMES
from catchment.operators.attributes import merge_attributes
from catchment.plans.flow import CLEAN_FLOW_CTE, clean_flow, load_flow
from catchment.plans.panel_stats import load_clusters
from catchment.plans.static import joined_themes
from catchment.plans.weather import CLEAN_DAILY_CTE, clean_daily, load_daily, weekly_weather
from catchment.sources.tables import SCHEMAS, read_table
from catchment.sql import lit, q, run

TREND_WEATHER = ["p_mean", "pet_mean", "t_mean"]


def flow_signatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, low and high flow, runoff ratio and aridity of each basin over the weeks with flow,
    precipitation and evaporation, beside the delivered attributes."""
    given = merge_attributes([read_table(spark, source_dir, "signature_attrs").select("basin_id", "q_mean", "aridity")])
    return run("""
      WITH own AS (
        SELECT f.basin_id, count(1) AS n_weeks, avg(f.streamflow) AS q_mean, percentile(f.streamflow, array(0.05D, 0.95D)) AS ends,
               try_divide(7 * sum(f.streamflow), sum(w.p_mean)) AS runoff_ratio, try_divide(sum(w.pet_mean), sum(w.p_mean)) AS aridity
        FROM {f} f JOIN {w} w ON f.basin_id = w.basin_id AND f.date = w.date
        WHERE f.streamflow IS NOT NULL AND w.p_mean IS NOT NULL AND w.pet_mean IS NOT NULL GROUP BY f.basin_id)
      SELECT o.basin_id, o.n_weeks, o.q_mean, o.ends[0] AS q_5, o.ends[1] AS q_95, o.runoff_ratio, o.aridity,
             g.q_mean AS given_q_mean, g.aridity AS given_aridity, try_divide(o.q_mean, g.q_mean) - 1 AS q_mean_change
      FROM own o LEFT JOIN {g} g ON o.basin_id = g.basin_id""",
               f=clean_flow(load_flow(spark, source_dir)), w=weekly_weather(spark, source_dir), g=given)


def drought_events(spark: SparkSession, source_dir: str, level: float = 0.2) -> DataFrame:
    """Runs of weeks whose flow is below the ``level`` quantile of the basin's flow in that calendar
    month, with the water missing up to it in mm.  A missing week ends a run."""
    return run(f"""
      WITH normal AS (SELECT basin_id, month(date) AS month, percentile(streamflow, {lit(level)}) AS threshold
                      FROM {{f}} GROUP BY basin_id, month(date)),
      dry AS (SELECT f.basin_id, f.date, n.threshold - f.streamflow AS deficit,
                     datediff(f.date, DATE'1900-01-07') DIV 7 - row_number() OVER (PARTITION BY f.basin_id ORDER BY f.date) AS run
              FROM {{f}} f JOIN normal n ON f.basin_id = n.basin_id AND month(f.date) = n.month
              WHERE f.streamflow < n.threshold - 1e-9D)
      SELECT basin_id, min(date) AS start_date, max(date) AS end_date, CAST(count(1) AS INT) AS n_weeks, 7 * sum(deficit) AS deficit_mm
      FROM dry GROUP BY basin_id, run""", f=clean_flow(load_flow(spark, source_dir)))


def climate_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Means, aridity, share of snow, and how often and how long it rains hard or stays dry, from daily weather.

    A day is high with at least five times the basin's mean precipitation, and dry below 1 mm."""
    daily = clean_daily(load_daily(spark, source_dir))
    return run("""
      WITH days AS (SELECT *, avg(p_mean) OVER (PARTITION BY basin_id) AS usual FROM {d}),
      marked AS (SELECT *, p_mean > 0 AND p_mean >= 5 * usual AS high, p_mean < 1 AS dry FROM days),
      beside AS (SELECT *, coalesce(date_sub(date, 1) = lag(date) OVER days_of, FALSE) AS next_day,
                        lag(high) OVER days_of AS was_high, lag(dry) OVER days_of AS was_dry
                 FROM marked WINDOW days_of AS (PARTITION BY basin_id ORDER BY date)),
      sums AS (
        SELECT basin_id, count(p_mean) AS n_days, avg(p_mean) AS p_mean, avg(pet_mean) AS pet_mean,
               try_divide(sum(IF(t_mean < 0, p_mean, 0)), sum(IF(t_mean IS NULL, NULL, p_mean))) AS frac_snow,
               count_if(high) AS high, count_if(high AND NOT (next_day AND coalesce(was_high, FALSE))) AS high_runs,
               count_if(dry) AS dry, count_if(dry AND NOT (next_day AND coalesce(was_dry, FALSE))) AS dry_runs
        FROM beside GROUP BY basin_id)
      SELECT basin_id, n_days, p_mean, pet_mean, try_divide(pet_mean, p_mean) AS aridity, frac_snow,
             high * 365.25D / n_days AS hp_freq, try_divide(CAST(high AS DOUBLE), high_runs) AS hp_dur,
             dry * 365.25D / n_days AS lp_freq, try_divide(CAST(dry AS DOUBLE), dry_runs) AS lp_dur
      FROM sums WHERE n_days > 0""", d=daily)


@F.pandas_udf(T.DoubleType())
def two_sided_p(score: pd.Series) -> pd.Series:
    """How likely a standard normal value is at least as far from 0 as ``score``."""
    return score.map(lambda z: math.erfc(abs(z) / math.sqrt(2)))


def trends(weekly: DataFrame) -> DataFrame:
    """Median slope a year and Mann-Kendall test per ``basin_id`` and ``variable`` of weekly ``value``.

    A year counts when each of its Sundays has a value.  Annual means are rounded to 9 decimals,
    so that equal years are ties whatever the order of summation."""
    tested = run("""
      WITH years AS (
        SELECT basin_id, variable, year(date) AS year, round(avg(value), 9) AS value FROM {w} WHERE value IS NOT NULL
        GROUP BY basin_id, variable, year(date)
        HAVING count(1) = datediff(make_date(year(date), 12, 31), next_day(date_sub(make_date(year(date), 1, 1), 1), 'Sun')) DIV 7 + 1),
      sizes AS (SELECT *, count(1) OVER (PARTITION BY basin_id, variable, value) AS ties FROM years),
      series AS (SELECT basin_id, variable, sort_array(collect_list(struct(year, value))) AS s, CAST(count(1) AS INT) AS n,
                        sum((ties - 1) * (2 * ties + 5)) AS tied  -- each of t equal values brings its share of t(t-1)(2t+5)
                 FROM sizes GROUP BY basin_id, variable HAVING count(1) > 1),
      pairs AS (SELECT *, sort_array(flatten(transform(s, (a, i) -> transform(slice(s, i + 2, n), b -> (b.value - a.value) / (b.year - a.year))))) AS slopes
                FROM series)
      SELECT basin_id, variable, n AS n_years, s[0].year AS first_year, s[n - 1].year AS last_year,
             (slopes[(size(slopes) - 1) DIV 2] + slopes[size(slopes) DIV 2]) / 2 AS slope,
             aggregate(slopes, 0, (total, x) -> total + CAST(sign(x) AS INT)) AS rising,
             (CAST(n AS LONG) * (n - 1) * (2 * n + 5) - tied) / 18 AS variance
      FROM pairs""", w=weekly)
    scored = tested.withColumn("score", F.expr("IF(rising = 0, 0D, (abs(rising) - 1) / sqrt(variance))"))
    return scored.select("basin_id", "variable", "n_years", "first_year", "last_year", "slope", two_sided_p("score").alias("p_value"))


def basin_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-term trends of flow, precipitation, evaporation and temperature of every basin, 1950-2020."""
    stack = ", ".join(f"'{v}', {v}" for v in TREND_WEATHER)
    return trends(run(f"""
      SELECT basin_id, date, 'streamflow' AS variable, streamflow AS value FROM {{f}} WHERE year(date) BETWEEN 1950 AND 2020
      UNION ALL SELECT basin_id, date, stack({len(TREND_WEATHER)}, {stack}) AS (variable, value) FROM {{w}}""",
                      f=clean_flow(load_flow(spark, source_dir)), w=weekly_weather(spark, source_dir)))


def numeric_attributes() -> list[str]:
    """Numeric columns of the attribute themes."""
    return [f.name for t in THEMES for f in SCHEMAS[t].fields if f.dataType.typeName() in ("integer", "double")]


def cluster_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cluster, the mean of each attribute and its distance from the mean of all clustered basins in
    standard deviations, the most distinctive attribute first."""
    names = numeric_attributes()
    stack = ", ".join(f"{lit(c)}, CAST({q(c)} AS DOUBLE)" for c in names)
    return run(f"""
      WITH long AS (SELECT c.kmeans_cluster, stack({len(names)}, {stack}) AS (variable, value)
                    FROM (SELECT DISTINCT basin_id, kmeans_cluster FROM {{c}}) c LEFT JOIN {{a}} a ON c.basin_id = a.basin_id),
      sums AS (SELECT kmeans_cluster, variable, count(value) AS n, avg(value) AS mean FROM long WHERE value IS NOT NULL
               GROUP BY kmeans_cluster, variable),
      whole AS (SELECT variable, avg(value) AS mean, IF(min(value) = max(value), NULL, stddev_pop(value)) AS spread
                FROM long WHERE value IS NOT NULL GROUP BY variable),
      apart AS (SELECT s.*, coalesce((s.mean - w.mean) / w.spread, 0D) AS difference FROM sums s JOIN whole w ON s.variable = w.variable)
      SELECT *, CAST(row_number() OVER (PARTITION BY kmeans_cluster ORDER BY round(abs(difference), 9) DESC, variable) AS INT) AS rank
      FROM apart""", c=load_clusters(spark, source_dir), a=joined_themes(spark, source_dir))


# Reference SQL (DuckDB dialect) over the raw tables.
FLOW_SIGNATURES_SQL = f"""WITH {CLEAN_FLOW_CTE}, {CLEAN_DAILY_CTE},
  given AS (SELECT basin_id, max(CASE WHEN isnan(q_mean) THEN NULL ELSE q_mean END) AS q, max(CASE WHEN isnan(aridity) THEN NULL ELSE aridity END) AS a
            FROM signature_attrs GROUP BY basin_id),
  weeks AS (SELECT f.basin_id, f.streamflow AS s, w.p_mean AS p, w.pet_mean AS e FROM clean_flow f JOIN weekly_weather w USING (basin_id, date)
            WHERE f.streamflow + w.p_mean + w.pet_mean IS NOT NULL)
  SELECT w.basin_id, count(*) AS n_weeks, avg(s) AS q_mean, quantile_cont(s, 0.05) AS q_5, quantile_cont(s, 0.95) AS q_95,
         7 * sum(s) / nullif(sum(p), 0) AS runoff_ratio, sum(e) / nullif(sum(p), 0) AS aridity, any_value(g.q) AS given_q_mean,
         any_value(g.a) AS given_aridity, avg(s) / nullif(any_value(g.q), 0) - 1 AS q_mean_change
  FROM weeks w LEFT JOIN given g USING (basin_id) GROUP BY w.basin_id"""

DROUGHT_EVENTS_SQL = f"""WITH {CLEAN_FLOW_CTE},
  missing AS (SELECT *, quantile_cont(streamflow, 0.2) OVER (PARTITION BY basin_id, month(date)) - streamflow AS deficit FROM clean_flow),
  starts AS (SELECT *, CASE WHEN lag(date) OVER (PARTITION BY basin_id ORDER BY date) = date - 7 THEN 0 ELSE 1 END AS first
             FROM missing WHERE deficit > 1e-9),
  events AS (SELECT *, sum(first) OVER (PARTITION BY basin_id ORDER BY date) AS event FROM starts)
  SELECT basin_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_weeks, 7 * sum(deficit) AS deficit_mm
  FROM events GROUP BY basin_id, event"""

CLIMATE_ATTRIBUTES_SQL = f"""WITH {CLEAN_DAILY_CTE},
  days AS (SELECT d.basin_id, d.date, d.p_mean AS p, d.t_mean AS t, d.p_mean > 0 AND d.p_mean >= 5 * m.p AS high, d.p_mean < 1 AS dry
           FROM clean_daily d JOIN (SELECT basin_id, avg(p_mean) AS p FROM clean_daily GROUP BY basin_id) m USING (basin_id)
           WHERE d.p_mean IS NOT NULL),
  runs AS (SELECT basin_id, kind, count(*) AS days
           FROM (SELECT basin_id, 'high' AS kind, date - CAST(row_number() OVER (PARTITION BY basin_id ORDER BY date) AS INTEGER) AS run FROM days WHERE high
                 UNION ALL
                 SELECT basin_id, 'dry', date - CAST(row_number() OVER (PARTITION BY basin_id ORDER BY date) AS INTEGER) FROM days WHERE dry)
           GROUP BY basin_id, kind, run),
  lengths AS (SELECT basin_id, avg(days) FILTER (WHERE kind = 'high') AS high, avg(days) FILTER (WHERE kind = 'dry') AS dry FROM runs GROUP BY basin_id),
  sums AS (SELECT basin_id, count(*) AS n, avg(p) AS p, count(*) FILTER (WHERE high) AS high, count(*) FILTER (WHERE dry) AS dry,
                  coalesce(sum(p) FILTER (WHERE t < 0), 0) / nullif(sum(p) FILTER (WHERE t IS NOT NULL), 0) AS snow FROM days GROUP BY basin_id),
  pet AS (SELECT basin_id, avg(pet_mean) AS pet FROM clean_daily GROUP BY basin_id)
  SELECT s.basin_id, s.n AS n_days, s.p AS p_mean, e.pet AS pet_mean, e.pet / nullif(s.p, 0) AS aridity, s.snow AS frac_snow,
         CAST(s.high AS DOUBLE) * 365.25 / s.n AS hp_freq, l.high AS hp_dur, CAST(s.dry AS DOUBLE) * 365.25 / s.n AS lp_freq, l.dry AS lp_dur
  FROM sums s JOIN pet e USING (basin_id) LEFT JOIN lengths l USING (basin_id)"""
