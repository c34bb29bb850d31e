"""Quantile normalisation: empirical CDF of fitted landmarks, then the normal quantile.

Fitting finds, per column, ``m = min(n_quantiles, n)`` exact interpolated
quantiles at levels ``j / (m - 1)`` (distributed, see
:mod:`catchment.operators.quantiles`).  The landmarks are the fitted state:
at most ``n_quantiles`` numbers per column reach the driver and go to the tasks.  A value is placed on [0, 1] by linear
interpolation between landmarks, averaging the interpolation from below and
from above so that a run of equal landmarks maps to its middle; values
within 1e-7 of the ends map to 0 or 1; the result goes through the normal
quantile, clipped to the quantiles of 1e-7 and 1 - 1e-7.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from catchment.functions.normal import normal_quantile
from catchment.operators.quantiles import exact_landmarks
from catchment.sql import q, run

BOUNDS = 1e-7
CLIP = NormalDist().inv_cdf(BOUNDS - sys.float_info.epsilon)


def fit_landmarks(df: DataFrame, columns: list[str], n_quantiles: int = 1000) -> dict[str, list[float]]:
    """Landmarks per column, ignoring NULLs; a column with no values gets none.

    With ``n <= n_quantiles`` values the landmarks are the sorted values themselves.
    """
    long = run("SELECT " + "stack(" + str(len(columns)) + ", "
               + ", ".join(f"'{c}', CAST({q(c)} AS DOUBLE)" for c in columns)
               + ") AS (column_name, value) FROM {t}", t=df)
    landmarks: dict[str, list[float]] = {c: [] for c in columns}
    rows = exact_landmarks(long, ["column_name"], "value", n_quantiles).collect()
    for r in sorted(rows, key=lambda r: r["p"]):
        landmarks[r["column_name"]].append(r["quantile"])
    return landmarks


def normal_scores(values: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Normal scores of non-missing values; both interpolations find their landmarks by binary search."""
    levels = np.linspace(0, 1, len(marks))
    p = 0.5 * (np.interp(values, marks, levels) - np.interp(-values, -marks[::-1], -levels[::-1]))
    p = np.where(values - BOUNDS < marks[0], 0.0, np.where(values + BOUNDS > marks[-1], 1.0, p))
    return np.clip(normal_quantile(p), CLIP, -CLIP)


def apply_landmarks(df: DataFrame, landmarks: dict[str, list[float]], keep: list[str]) -> DataFrame:
    """``keep`` columns plus each landmark column mapped to normal scores.

    Missing values stay NULL, and so does a column without landmarks."""
    marks = {c: np.array(m, float) for c, m in landmarks.items()}
    picked = [q(c) for c in keep] + [f"CAST({q(c)} AS DOUBLE) AS {q('_v_' + c)}" for c in marks]
    rows = run(f"SELECT {', '.join(picked)} FROM {{t}}", t=df)
    schema = T.StructType([*rows.schema.fields[:len(keep)], *[T.StructField(c, T.DoubleType()) for c in marks]])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for i, m in enumerate(marks.values(), len(keep)):
                values = batch.column(i).fill_null(np.nan).to_numpy(zero_copy_only=False)
                scores = normal_scores(values, m) if len(m) else values
                made.append(pa.array(scores, pa.float64(), mask=np.isnan(values) | (len(m) == 0)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *made], names=schema.names)

    return rows.mapInArrow(score, schema)
