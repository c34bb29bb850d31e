"""Which basin attributes go together: correlations of every pair of numeric attributes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from catchment.columns import TARGET
from catchment.plans.hydrology import numeric_attributes
from catchment.plans.static import joined_themes
from catchment.sql import lit, q, run


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_a``, ``column_b``, ``n``, ``pearson`` and ``spearman`` for each pair of ``columns``, the names in order.

    Only rows with both values count for a pair, and ranks are taken among these rows; equal values share the mean of
    their ranks.  Pairs without such rows have ``n`` = 0.  Correlations with a variable that is constant over a pair's
    rows are NULL.  A row turns into its pairs where it is read, so the only shuffle is the one by pair."""
    names = name_pairs(df.sparkSession, columns)
    cells = ", ".join(f"struct({lit(c)} AS name, CAST({q(c)} AS DOUBLE) AS value)" for c in sorted(columns))
    return run(f"""
      WITH present AS (SELECT filter(array({cells}), c -> c.value IS NOT NULL AND NOT isnan(c.value)) AS cells FROM {{d}}),
      pairs AS (
        SELECT inline(flatten(transform(cells, (x, i) ->
                 transform(slice(cells, i + 2, size(cells)), y -> struct(x.name AS a, y.name AS b, x.value AS x, y.value AS y)))))
        FROM present),
      ranked AS (
        SELECT *, rank() OVER (PARTITION BY a, b ORDER BY x) + count(1) OVER (PARTITION BY a, b, x) / 2 AS rank_x,
               rank() OVER (PARTITION BY a, b ORDER BY y) + count(1) OVER (PARTITION BY a, b, y) / 2 AS rank_y
        FROM pairs),
      found AS (
        SELECT a, b, count(1) AS n, min(x) < max(x) AND min(y) < max(y) AS varied,
               try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS pearson,
               try_divide(covar_pop(rank_x, rank_y), stddev_pop(rank_x) * stddev_pop(rank_y)) AS spearman
        FROM ranked GROUP BY a, b)
      SELECT p.column_a, p.column_b, coalesce(f.n, 0) AS n, IF(f.varied, f.pearson, NULL) AS pearson, IF(f.varied, f.spearman, NULL) AS spearman
      FROM {{p}} p LEFT JOIN found f ON p.column_a = f.a AND p.column_b = f.b""", d=df, p=names)


def name_pairs(spark: SparkSession, columns: list[str]) -> DataFrame:
    """All pairs of different names, each in code-point order."""
    return spark.createDataFrame(list(combinations(sorted(columns), 2)), "column_a string, column_b string")


def attribute_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlations between all numeric attributes and log mean flow, over the basins with a positive mean flow."""
    columns = [c for c in numeric_attributes() if c != TARGET]
    basins = joined_themes(spark, source_dir).filter(f"{q(TARGET)} > 0").selectExpr(*map(q, columns), f"ln({q(TARGET)}) AS log_q_mean")
    return pairwise_correlations(basins, [*columns, "log_q_mean"])
