"""Declared schemas for the catchment tables and a reader that applies them.

Every table is read with its schema declared up front (no inference), and
NaN in floating columns is turned into NULL on ingest, so that counts,
averages and orderings treat NaN as missing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from catchment.columns import WEATHER_VARS
from catchment.sql import q, run

D = T.DoubleType()
I = T.IntegerType()
S = T.StringType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_GEOLOGY_FRACTIONS = ["ev", "ig", "mt", "nd", "pa", "pb", "pi", "py", "sc", "sm", "ss", "su", "va", "vb", "vi", "wb"]
_SOIL_VARS = ["root_dep", "soil_tawc", "soil_fra_sand", "soil_fra_silt", "soil_fra_clay", "soil_fra_grav", "soil_bd", "soil_oc"]
_SOIL_STATS = ["mean", "max", "min", "p05", "p25", "med", "p75", "p90"]
_MONTHS = [f"{m:02d}" for m in range(1, 13)]

SCHEMAS: dict[str, T.StructType] = {
    "gauges": _struct([("basin_id", S), ("gauge_name", S), ("country", S), ("river", S),
                       ("lon", D), ("lat", D), ("area_estre", D)]),
    "basin_clusters": _struct([("basin_id", S), ("kmeans_cluster", I)]),
    "geology_attrs": _struct([("basin_id", S)] + [(f"lit_fra_{x}", D) for x in _GEOLOGY_FRACTIONS]
                             + [("lit_dom", S), ("tot_area", D), ("bedrk_dep", D)]),
    "hydrology_attrs": _struct([("basin_id", S), ("dam_num", I), ("res_num", I), ("dam_yr_first", I),
                                ("dam_yr_last", I), ("lakes_num", I), ("res_tot_sto", D),
                                ("lakes_tot_area", D), ("lakes_tot_vol", D)]),
    "signature_attrs": _struct(
        [("basin_id", S)]
        + [(c, D) for c in ["q_mean", "q_runoff_ratio", "q_elas_sankarasubramanian", "slope_sawicz",
                            "baseflow_index", "hfd_mean", "hfd_std", "q_5", "q_95",
                            "hq_freq", "hq_dur", "lq_freq", "lq_dur", "hp_freq", "hp_dur", "lp_freq", "lp_dur",
                            "zero_q_freq", "p_mean", "pet_mean", "aridity", "p_seasonality", "frac_snow"]]
        + [("hp_time", S), ("lp_time", S), ("num_years_hydro", I), ("num_years_climatic", I),
           ("start_date_hydro", T.DateType()), ("end_date_hydro", T.DateType()),
           ("start_date_climatic", T.DateType()), ("end_date_climatic", T.DateType())]),
    "soil_attrs": _struct([("basin_id", S)] + [(f"{v}_{s}", D) for v in _SOIL_VARS for s in _SOIL_STATS]),
    "topography_attrs": _struct([("basin_id", S)] + [(c, D) for c in [
        "ele_mt_max", "ele_mt_mean", "ele_mt_min", "slp_dg_mean", "flat_area_fra", "steep_area_fra",
        "elon_ratio", "strm_dens"]]),
    "vegetation_attrs": _struct([("basin_id", S)] + [(f"lai_{m}", D) for m in _MONTHS]
                                + [(f"ndvi_{m}", D) for m in _MONTHS] + [("lai_mean", D), ("ndvi_mean", D)]),
    "meteo_daily": _struct([("basin_id", S), ("date", T.DateType())] + [(v, D) for v in WEATHER_VARS]
                           + [("source_file", S), ("delivered_at", T.TimestampType())]),
    "flow_weekly": _struct([("basin_id", S), ("date", T.DateType()), ("streamflow", D)]),
    "tuning_trials": _struct([("study", S), ("number", I), ("value", D),
                              ("datetime_start", T.TimestampType()), ("datetime_complete", T.TimestampType()),
                              ("duration", S), ("params_colsample_bytree", D), ("params_learning_rate", D),
                              ("params_max_depth", I), ("params_n_estimators", I), ("params_reg_alpha", D),
                              ("params_reg_lambda", D), ("params_subsample", D), ("state", S)]),
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column (one projection)."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(f"nanvl({q(f.name)}, CAST(NULL AS {f.dataType.simpleString()})) AS {q(f.name)}")
        else:
            exprs.append(q(f.name))
    return run(f"SELECT {', '.join(exprs)} FROM {{t}}", t=df)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, base_dir: str, name: str) -> bool:
    """True when the table can be opened; an absent table is reported, not fatal."""
    try:
        spark.read.schema(SCHEMAS.get(name, T.StructType([]))).parquet(table_path(base_dir, name))
    except AnalysisException:
        return False
    return True


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema and NaN turned into NULL."""
    declared = schema if schema is not None else SCHEMAS[name]
    return nan_to_null(spark.read.schema(declared).parquet(table_path(base_dir, name)))
