"""Packs are full, numbered without gaps, and far more alike than random ones. All cells are made up."""

from __future__ import annotations

import numpy as np
import pandas as pd

from cellpulse.operators.packs import match_packs, rank_by


def _cells():
    rng = np.random.default_rng(8)
    parts = []
    for oem, n, tie in (("OEM1", 403, 0.0), ("OEM2", 82, 0.5), ("OEM3", 3, 0.0), ("OEM4", 4, 0.0), ("OEM5", 2000, 0.9)):
        capacity = rng.normal(4600, 100, n)
        capacity[rng.random(n) < tie] = 4600.0  # many cells with equal readings
        resistance = 0.3 + (4600 - capacity) / 2000 + rng.normal(0, 0.05, n)
        parts.append(pd.DataFrame({"oem": oem, "cell_id": range(n), "capacity_mah": capacity, "dcir_ohm": resistance}))
    return pd.concat(parts, ignore_index=True)


def test_packs(spark):
    cells = _cells()
    got = match_packs(spark.createDataFrame(cells)).toPandas()
    again = match_packs(spark.createDataFrame(cells.sample(frac=1, random_state=1)).repartition(7)).toPandas()
    order = ["oem", "cell_id"]
    pd.testing.assert_frame_equal(got.sort_values(order, ignore_index=True), again.sort_values(order, ignore_index=True))
    assert len(got) == len(cells)
    for oem, mine in got.groupby("oem"):
        packed = mine.dropna(subset="pack_no")
        assert len(mine) - len(packed) == len(mine) % 4
        assert (packed.groupby("pack_no").size() == 4).all() and set(packed["pack_no"]) == set(range(1, len(packed) // 4 + 1))
        if len(packed) >= 80:
            for value in ("capacity_mah", "dcir_ohm"):
                number = packed[value].rank(method="first")
                spread = number.groupby(packed["pack_no"]).agg(lambda x: x.max() - x.min()).mean()
                assert spread <= 0.3 * len(packed), (oem, value)


def test_ranks_do_not_depend_on_the_slices(spark):
    cells = _cells()
    want = cells.sort_values(["oem", "capacity_mah", "cell_id"])
    want = want.assign(rank=want.groupby("oem").cumcount()).sort_index()["rank"].tolist()
    for slices in (2, 100):
        got = rank_by(spark.createDataFrame(cells), "capacity_mah", "rank", slices).orderBy("oem", "cell_id").toPandas()
        assert got["rank"].tolist() == want
