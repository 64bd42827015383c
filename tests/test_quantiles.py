"""Exact percentiles equal numpy's linear interpolation, on the sketch path too."""

from __future__ import annotations

import numpy as np
import pytest

from cellpulse.operators.quantiles import exact_percentiles


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_matches_numpy(spark, accuracy):
    rng = np.random.default_rng(7)
    vals = {"a": rng.normal(size=500), "b": rng.integers(0, 5, size=120).astype(float),
            "c": np.array([1.0, 2.0, 3.0, 10.0]), "d": np.array([4.0])}
    rows = [(g, float(v)) for g, arr in vals.items() for v in arr] + [("a", None), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75, "top": 1.0}
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", probs, accuracy=accuracy).collect()}
    assert set(got) == set(vals)
    for g, arr in vals.items():
        assert got[g]["n"] == len(arr)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(np.percentile(arr, p * 100), rel=1e-12, abs=1e-12)


def test_median_of_four(spark):
    df = spark.createDataFrame([("x", v) for v in (0.1, 0.2, 0.3, 1.0)], "g string, v double")
    r = exact_percentiles(df, ["g"], "v", {"m": 0.5}).first()
    assert r["m"] == pytest.approx(0.25)
