"""What the streamflow forecaster relies on: how much worse it gets when one input is shuffled."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from catchment.columns import SEQ_DYNAMIC, SEQ_SCALED_DYNAMIC, SEQ_STATIC
from catchment.operators.sampling import hash_positions
from catchment.plans.forecast import prepared, train_streamflow_forecaster
from catchment.plans.new_weeks import load_forecaster
from catchment.plans.sequences import WINDOW
from catchment.session import materialize, run_folder
from catchment.sql import lit, run


def input_slots() -> dict[str, set[int]]:
    """Places of each input in a sample's values: whole sequences, the season's two encodings together, static values."""
    width = len(SEQ_DYNAMIC)
    sequence = {c: {week * width + i for week in range(WINDOW)} for i, c in enumerate(SEQ_DYNAMIC)}
    return ({c: sequence[c] for c in SEQ_SCALED_DYNAMIC} | {"season": sequence["doy_sin"] | sequence["doy_cos"]}
            | {c: {WINDOW * width + i} for i, c in enumerate(SEQ_STATIC)})


def exchanged(samples: DataFrame, seed: int) -> DataFrame:
    """``samples`` (``sample``, a unique key, and ``x``) with ``other``: the ``x`` of the sample that a seeded permutation puts in its place."""
    keys = samples.select("sample")
    placed = materialize(run("""
      SELECT s.*, a.position, b.position AS place FROM {s} s
      JOIN {a} a ON s.sample = a.sample JOIN {b} b ON s.sample = b.sample""",
                             s=samples, a=hash_positions(keys, "sample", seed), b=hash_positions(keys, "sample", seed + 1)))
    return run("SELECT s.* EXCEPT (position, place), o.x AS other FROM {p} s JOIN {p} o ON s.place = o.position", p=placed)


def shuffled_errors(model: GBTRegressionModel, samples: DataFrame, slots: dict[str, set[int]], seed: int = 42) -> DataFrame:
    """``input``, ``rmse``, ``shuffled_rmse``, ``increase`` and ``rank`` (the largest increase first) for each input in ``slots``.

    ``samples`` have a unique ``sample``, values ``x``, the ``observed`` flow, and ``mean_flow`` and ``std_flow`` to undo
    the scaling.  One permutation of all samples serves every input.  An input that the model ignores has an increase of
    exactly 0, because the differences of squared errors are added up, not the errors."""
    def scored(df: DataFrame, values: str, name: str) -> DataFrame:
        vectors = df.withColumn("features", array_to_vector(values))
        out = model.copy().setPredictionCol("scaled").transform(vectors).drop("features")
        return run(f"SELECT * EXCEPT (scaled), power(observed - (scaled * coalesce(std_flow, 0) + mean_flow), 2) AS {name} FROM {{o}}", o=out)

    size = 1 + max(max(s) for s in slots.values())
    variants = ", ".join(f"struct({lit(name)} AS input, array({', '.join(lit(i in held) for i in range(size))}) AS moved)"
                         for name, held in slots.items())
    base = materialize(scored(exchanged(samples, seed), "x", "error"))
    mixed = run("SELECT * EXCEPT (x, other, moved), transform(x, (v, i) -> IF(moved[i], other[i], v)) AS mixed FROM {v}",
                v=run(f"SELECT *, inline(array({variants})) FROM {{b}}", b=base))
    return run("""
      WITH whole AS (SELECT avg(error) AS mse FROM {b}),
           more AS (SELECT input, avg(shuffled - error) AS more FROM {m} GROUP BY input),
           errors AS (SELECT input, sqrt(w.mse) AS rmse, sqrt(greatest(0D, w.mse + more)) AS shuffled_rmse FROM more, whole w)
      SELECT *, shuffled_rmse - rmse AS increase,
             CAST(row_number() OVER (ORDER BY shuffled_rmse - rmse DESC, input) AS INT) AS rank FROM errors""",
               b=base, m=scored(mixed, "mixed", "shuffled"))


def explain_forecaster(spark: SparkSession, source_dir: str, model_dir: str | None = None, seed: int = 42,
                       stored_panel: str | None = None) -> DataFrame:
    """The forecaster's inputs, ranked by how much its error over the test period grows when they are shuffled.

    ``model_dir`` names a folder that :func:`train_streamflow_forecaster` wrote; without one, a model is trained first.
    Without test samples there are no rows."""
    panel, samples, moments = prepared(spark, source_dir, stored_panel)
    test = samples.filter("split = 'test'")
    if test.isEmpty():
        return spark.createDataFrame([], "input string, rmse double, shuffled_rmse double, increase double, rank int")
    if model_dir is None:
        model_dir = run_folder(spark, "explain_forecaster_model")
        train_streamflow_forecaster(spark, source_dir, model_dir, stored_panel=stored_panel)
    model, _, _ = load_forecaster(spark, model_dir)
    rows = run("""
      SELECT concat(s.date, ' ', s.basin_id) AS sample, concat(flatten(s.dynamic), s.static) AS x, p.streamflow AS observed, m.mean_flow, m.std_flow
      FROM {s} s JOIN {p} p ON s.basin_id = p.basin_id AND s.date = p.date JOIN {m} m ON s.basin_id = m.basin_id""", s=test, p=panel, m=moments)
    return shuffled_errors(model, rows, input_slots(), seed)
