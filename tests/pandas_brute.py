"""Brute-force pandas versions of the panel steps, written from the definitions.

They loop or group in plain pandas on small inputs and serve only as a
second, independent computation for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

WEATHER = ["p_mean", "pet_mean", "t_mean", "t_min", "t_max", "sp_mean", "rh_mean", "ws_mean", "swr_mean"]
SUMS = ["p_mean", "pet_mean"]


def read(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{base}/{name}.parquet")


def clean_daily(base: str) -> pd.DataFrame:
    df = read(base, "meteo_daily")
    df = df[df.basin_id.notna() & df.date.notna()].copy()
    df = df.sort_values(["basin_id", "date", "delivered_at"])
    out = df.groupby(["basin_id", "date"], as_index=False).tail(1)
    return out[["basin_id", "date"] + WEATHER + ["delivered_at"]].reset_index(drop=True)


def weekly(base: str) -> pd.DataFrame:
    d = clean_daily(base)
    d["date"] = pd.to_datetime(d["date"])
    rows = []
    for b, g in d.groupby("basin_id"):
        g = g.set_index("date").sort_index()
        first = g.index.min() + pd.Timedelta(days=(6 - g.index.min().weekday()) % 7)
        last = g.index.max() + pd.Timedelta(days=(6 - g.index.max().weekday()) % 7)
        week = g.index + pd.to_timedelta((6 - g.index.weekday) % 7, unit="D")
        grp = g.groupby(week)
        agg = pd.DataFrame(index=pd.date_range(first, last, freq="7D"))
        for c in WEATHER:
            if c in SUMS:
                s = grp[c].sum(min_count=1)
                n = grp[c].count()
                agg[c] = s.where(n >= 7)
            else:
                agg[c] = grp[c].mean()
        agg["basin_id"] = b
        rows.append(agg)
    w = pd.concat(rows).rename_axis("date").reset_index()
    w = w[(w.date >= "1950-01-01") & (w.date <= "2020-12-31")]
    w["date"] = w["date"].dt.date
    return w[["basin_id", "date"] + WEATHER].reset_index(drop=True)


def clean_flow(base: str) -> pd.DataFrame:
    f = read(base, "flow_weekly")
    f = f[f.basin_id.notna() & f.date.notna()]
    f = f[pd.to_datetime(f.date).dt.weekday == 6]
    return f.groupby(["basin_id", "date"], as_index=False)["streamflow"].max()


def qualified(base: str, min_years: int = 50) -> pd.DataFrame:
    f = clean_flow(base)
    f = f[(f.date >= dt.date(1950, 1, 1)) & (f.date <= dt.date(2020, 12, 31))].copy()
    f["year"] = pd.to_datetime(f.date).dt.year
    share = f.groupby(["basin_id", "year"])["streamflow"].apply(lambda s: s.notna().mean())
    full = (share >= 1.0).groupby("basin_id").sum()
    return full[full >= min_years].rename("complete_years").reset_index()


def aligned(base: str) -> pd.DataFrame:
    q = qualified(base)
    f = clean_flow(base)
    f = f[f.basin_id.isin(q.basin_id)]
    w = weekly(base)
    a = f.merge(w, on=["basin_id", "date"], how="inner")
    a["year"] = pd.to_datetime(a.date).dt.year
    return a


def panel(base: str, before_dropna: bool = False) -> pd.DataFrame:
    a = aligned(base)
    cols = ["streamflow"] + WEATHER
    bad = a.groupby(["basin_id", "year"])[cols].apply(lambda g: (g.isna().mean() > 0.0001).any())
    bad = bad[bad].index
    a = a.set_index(["basin_id", "year"]).drop(index=bad, errors="ignore").reset_index()
    a = a.drop(columns=["ws_mean"])
    themes = {
        "topography_attrs": ["ele_mt_mean", "slp_dg_mean", "strm_dens", "flat_area_fra", "steep_area_fra"],
        "soil_attrs": ["soil_tawc_mean", "soil_bd_mean", "soil_fra_sand_mean", "soil_fra_clay_mean", "root_dep_mean"],
        "geology_attrs": ["bedrk_dep"],
        "hydrology_attrs": ["dam_num", "res_num", "lakes_tot_area"],
        "vegetation_attrs": ["ndvi_mean", "lai_mean"],
        "gauges": ["area_estre"],
    }
    for t, cs in themes.items():
        a = a.merge(read(base, t)[["basin_id"] + cs], on="basin_id", how="left")
    if not before_dropna:
        a = a.dropna(how="any")
    return a.reset_index(drop=True)


def sorted_frame(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return df.sort_values(keys).reset_index(drop=True)


def assert_frames_close(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rtol: float = 1e-9,
                        atol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = sorted_frame(got, keys), sorted_frame(want, keys)
    for c in got.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av, bv = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            assert np.array_equal(np.isnan(av), np.isnan(bv)), c
            m = ~np.isnan(av)
            assert np.allclose(av[m], bv[m], rtol=rtol, atol=atol), c
        else:
            assert [None if pd.isna(x) else x for x in a] == [None if pd.isna(x) else x for x in b], c
