"""Display labels for attribute codes, used when cleaned tables are exported for people.

Inside the library columns keep their short codes; only exports carry these
labels.  Soil and monthly vegetation labels follow a naming rule; the rest are
listed as they are displayed.
"""

from __future__ import annotations

# Display labels of the key, geology, hydrology, signature and topography codes.
FIXED_LABELS = {
    "basin_id": "Basin ID",
    "lit_fra_ev": "% Evaporites",
    "lit_fra_ig": "% Ice and Glaciers",
    "lit_fra_mt": "% Metamorphics",
    "lit_fra_nd": "% No Data",
    "lit_fra_pa": "% Acid Plutonic Rocks",
    "lit_fra_pb": "% Basic Plutonic Rocks",
    "lit_fra_pi": "% Intermediate Plutonic Rocks",
    "lit_fra_py": "% Pyroclastics",
    "lit_fra_sc": "% Carbonate Sedimentary Rocks",
    "lit_fra_sm": "% Mixed Sedimentary Rocks",
    "lit_fra_ss": "% Siliciclastic Sedimentary Rocks",
    "lit_fra_su": "% Unconsolidated Sediments",
    "lit_fra_va": "% Acid Volcanic Rocks",
    "lit_fra_vb": "% Basic Volcanic Rocks",
    "lit_fra_vi": "% Intermediate Volcanic Rocks",
    "lit_fra_wb": "% Water Bodies",
    "lit_dom": "Lithological Dominant Class",
    "tot_area": "% of Watershed in GLiM",
    "bedrk_dep": "Depth to Bedrock",
    "dam_num": "# of Upstream Dams",
    "res_num": "# of Upstream Reservoirs",
    "dam_yr_first": "1st Year of Dam Construction",
    "dam_yr_last": "Last Year of Dam Construction",
    "res_tot_sto": "Total Upstream Storage Volume",
    "lakes_num": "# of Upstream Lakes",
    "lakes_tot_area": "Total Area of Upstream Lakes",
    "lakes_tot_vol": "Total Upstream Lake Volume",
    "q_mean": "Mean Daily Streamflow (mm/day)",
    "q_runoff_ratio": "Ratio of Mean Daily Streamflow/Precipitation",
    "q_elas_sankarasubramanian": "Streamflow Precipitation Elasticity",
    "slope_sawicz": "Flow Duration Curve Slope",
    "baseflow_index": "Ratio of Mean Daily Baseflow/Streamflow",
    "hfd_mean": "Mean Half-Flow Day",
    "hfd_std": "Std Dev of Mean Half-Flow Day",
    "q_5": "5% Flow Quantile (mm/day)",
    "q_95": "95% Flow Quantile (mm/day)",
    "hq_freq": "Days/Year with High Flow Events",
    "hq_dur": "Avg Duration of High Flow Events",
    "lq_freq": "Days/Year with Low Flow Events",
    "lq_dur": "Avg Duration of Low Flow Events",
    "zero_q_freq": "Days/Year with No Flow",
    "p_mean": "Mean Daily Precipitation (mm/day)",
    "pet_mean": "Mean Daily PET (mm/day)",
    "aridity": "Ratio of PET/Precipitation",
    "p_seasonality": "Seasonality/Timing of Precipitation",
    "frac_snow": "Fraction of Snow on Days <0 C",
    "hp_freq": "Days/Year of High Precipitation",
    "hp_dur": "Avg Duration of High Precipitation",
    "hp_time": "Season of High Precipitation Events",
    "lp_freq": "Days/Year of Low Precipitation",
    "lp_dur": "Avg Duration of Low Precipitation",
    "lp_time": "Season of Low Precipitation Events",
    "num_years_hydro": "# of Years with Hydrological Observations",
    "start_date_hydro": "First Date with Hydrological Observations",
    "end_date_hydro": "End Date of Hydrological Observations",
    "num_years_climatic": "# of Years with Meteorological Observations",
    "start_date_climatic": "First Date with Meteorological Observations",
    "end_date_climatic": "End Date of Meteorological Observations",
    "ele_mt_max": "Max Elevation (m)",
    "ele_mt_mean": "Mean Elevation (m)",
    "ele_mt_min": "Min Elevation (m)",
    "slp_dg_mean": "Mean Terrain Slope (Degrees)",
    "flat_area_fra": "% of Watershed Slope <3 Degrees",
    "steep_area_fra": "% of Watershed Slope >15 Degrees",
    "elon_ratio": "Elongation Ratio",
    "strm_dens": "Stream Density (1000km/km2)",
}

# Soil variables: (label after Mean/Max/Min, label after a quantile prefix).
SOIL_NAMES = {
    "root_dep": ("Root Depth (cm)", "Root Depth (cm)"),
    "soil_tawc": ("Available Water Content (mm)", "Water Content (mm)"),
    "soil_fra_sand": ("% Sand in Soil", "% Sand in Soil"),
    "soil_fra_silt": ("% Silt in Soil", "% Silt in Soil"),
    "soil_fra_clay": ("% Clay in Soil", "% Clay in Soil"),
    "soil_fra_grav": ("% Gravel in Soil", "% Gravel in Soil"),
    "soil_bd": ("Soil Bulk Density (g/cm3)", "Soil Bulk Density (g/cm3)"),
    "soil_oc": ("% Soil Organic Material", "% Soil Organic Material"),
}
# Soil statistics: code suffix and its label prefix.
SOIL_STATS = {"mean": "Mean", "max": "Max", "min": "Min", "p05": "5% Quantile", "p25": "25% Quantile",
              "med": "50% Quantile", "p75": "75% Quantile", "p90": "90% Quantile"}
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# Vegetation indices: code prefix and label suffix.
VEGETATION_INDICES = {"lai": "Leaf-Area Index", "ndvi": "NDVI"}


def display_labels() -> dict[str, str]:
    """Every attribute code mapped to its display label."""
    labels = dict(FIXED_LABELS)
    for var, (plain, quantile) in SOIL_NAMES.items():
        for stat, prefix in SOIL_STATS.items():
            name = plain if stat in ("mean", "max", "min") else quantile
            labels[f"{var}_{stat}"] = f"{prefix} {name}"
    for code, label in VEGETATION_INDICES.items():
        for i, month in enumerate(MONTHS, start=1):
            labels[f"{code}_{i:02d}"] = f"Mean {month} {label}"
        labels[f"{code}_mean"] = f"Mean {label}"
    return labels
