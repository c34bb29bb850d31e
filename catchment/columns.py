"""Column names shared by the jobs.

These lists fix the variables, static attributes and feature order that the
catchment workflow uses; they are plain data so that callers can pass
their own.
"""

# Daily weather measurements, in delivery order.
WEATHER_VARS = ["p_mean", "pet_mean", "t_mean", "t_min", "t_max", "sp_mean", "rh_mean", "ws_mean", "swr_mean"]

# Weather variables summed over a week (all others are averaged).
WEEKLY_SUM_VARS = ["p_mean", "pet_mean"]

# Variables whose missing share decides whether a basin-year is kept.
QUALITY_VARS = ["streamflow"] + WEATHER_VARS

# Static attributes attached to the weekly panel, by theme, then the gauge area.
PANEL_STATIC_BY_THEME = {
    "topography_attrs": ["ele_mt_mean", "slp_dg_mean", "strm_dens", "flat_area_fra", "steep_area_fra"],
    "soil_attrs": ["soil_tawc_mean", "soil_bd_mean", "soil_fra_sand_mean", "soil_fra_clay_mean", "root_dep_mean"],
    "geology_attrs": ["bedrk_dep"],
    "hydrology_attrs": ["dam_num", "res_num", "lakes_tot_area"],
    "vegetation_attrs": ["ndvi_mean", "lai_mean"],
}
PANEL_STATIC = [c for cols in PANEL_STATIC_BY_THEME.values() for c in cols] + ["area_estre"]

# Weather columns kept in the panel (wind is dropped after the quality filter).
PANEL_WEATHER = ["p_mean", "pet_mean", "t_mean", "t_min", "t_max", "sp_mean", "rh_mean", "swr_mean"]

PANEL_COLUMNS = ["basin_id", "date", "year", "streamflow"] + PANEL_WEATHER + PANEL_STATIC

# Forecast samples: static inputs given ln(1 + x) before scaling.
LOG1P_STATIC = ["area_estre", "lakes_tot_area", "dam_num", "res_num", "lai_mean",
                "ele_mt_mean", "steep_area_fra", "slp_dg_mean", "bedrk_dep"]
# Forecast samples: per-step dynamic inputs and per-sample static inputs.
SEQ_DYNAMIC = ["p_mean", "t_min", "t_max", "doy_sin", "doy_cos"]
SEQ_STATIC = ["ele_mt_mean", "slp_dg_mean", "strm_dens", "root_dep_mean", "bedrk_dep",
              "ndvi_mean", "lai_mean", "area_estre"]
SEQ_SCALED_DYNAMIC = ["p_mean", "t_min", "t_max"]

# Mean-flow regression inputs, in feature-slot order.
QN_FEATURES = ["aridity", "lp_freq", "slp_dg_mean", "bedrk_dep", "ndvi_08", "lai_mean",
               "soil_oc_mean", "ele_mt_min", "soil_fra_grav_mean", "ndvi_mean", "soil_bd_mean"]
SQRT_FEATURES = ["frac_snow"]
PLAIN_FEATURES = ["root_dep_mean", "lit_fra_su", "zero_q_freq", "lit_fra_mt", "strm_dens"]
CATEGORY_FEATURE = "lit_dom"
TARGET = "q_mean"

# The six attribute themes joined into the static table.
THEMES = ["geology_attrs", "hydrology_attrs", "signature_attrs", "soil_attrs", "topography_attrs", "vegetation_attrs"]
