"""Skill metrics as aggregate Column expressions.

Each function returns an aggregate Column, so the same metric works over a
whole table, per split, per basin or per fold.  Undefined results (a zero
denominator) are NULL and never raise, also under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def rmse(o: Column | str, p: Column | str) -> Column:
    e = _c(o) - _c(p)
    return F.sqrt(F.avg(e * e))


def mae(o: Column | str, p: Column | str) -> Column:
    return F.avg(F.abs(_c(o) - _c(p)))


def nse(o: Column | str, p: Column | str) -> Column:
    """Nash-Sutcliffe efficiency: ``1 - sum((o-p)^2) / sum((o - mean o)^2)``."""
    e = _c(o) - _c(p)
    return F.lit(1.0) - F.try_divide(F.sum(e * e), F.var_pop(_c(o)) * F.count(e))


def r2(o: Column | str, p: Column | str) -> Column:
    """Coefficient of determination ``1 - mean(e^2) / var_pop(o)``; the same quantity as NSE."""
    e = _c(o) - _c(p)
    return F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop(_c(o)))


def kge(o: Column | str, p: Column | str) -> Column:
    """Kling-Gupta efficiency (Gupta et al. 2009).

    ``1 - sqrt((r-1)^2 + (a-1)^2 + (b-1)^2)`` with r the Pearson correlation,
    a the ratio of population standard deviations (p over o) and b the ratio
    of means.  The correlation is built from ``covar_pop`` because ``corr``
    raises on a constant column under ANSI mode.
    """
    oc, pc = _c(o), _c(p)
    so, sp = F.stddev_pop(oc), F.stddev_pop(pc)
    r = F.try_divide(F.covar_pop(oc, pc), so * sp)
    a = F.try_divide(sp, so)
    b = F.try_divide(F.avg(pc), F.avg(oc))
    return F.lit(1.0) - F.sqrt((r - 1) * (r - 1) + (a - 1) * (a - 1) + (b - 1) * (b - 1))


def regression_metrics(o: Column | str, p: Column | str) -> list[Column]:
    """RMSE, MAE and R^2 as named aggregates."""
    return [rmse(o, p).alias("rmse"), mae(o, p).alias("mae"), r2(o, p).alias("r2")]
