import numpy as np
import pandas as pd

from catchment.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy_with_ties_nulls_and_null_groups(spark):
    rng = np.random.default_rng(7)
    n = 3000
    g = rng.choice([1.0, 2.0, np.nan], size=n)
    v = np.round(rng.normal(size=n), 1)  # many ties
    v[rng.random(n) < 0.05] = np.nan
    v[:400] = 0.5  # a hot value
    pdf = pd.DataFrame({"g": g, "v": v})
    pdf["g"] = pdf["g"].astype("Int64")
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g int, v double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = exact_quantiles(df, ["g"], "v", probs, buckets=16).toPandas()
    for key, grp in pdf.groupby(pdf["g"].astype(object).where(pdf["g"].notna(), None), dropna=False):
        vals = grp["v"].dropna().to_numpy()
        sel = got[got["g"].isna()] if key is None or pd.isna(key) else got[got["g"] == key]
        assert len(sel) == len(probs)
        for p in probs:
            want = np.percentile(vals, p * 100)
            have = sel[sel["p"] == p]["quantile"].iloc[0]
            assert abs(have - want) < 1e-12, (key, p, have, want)
        assert int(sel["n"].iloc[0]) == len(vals)


def test_exact_quantiles_single_value_and_no_groups(spark):
    df = spark.createDataFrame([(3.0,), (None,)], "v double")
    got = exact_quantiles(df, [], "v", [0.25, 0.5]).collect()
    assert sorted((r["p"], r["quantile"]) for r in got) == [(0.25, 3.0), (0.5, 3.0)]
