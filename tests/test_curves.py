"""Charge curves: a worked example, and near cycles against comparing all pairs. All figures are made up."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellpulse.config import FEATURE_COLUMNS
from cellpulse.operators.curves import charge_curve_peaks, match_charge_curves
from cellpulse.operators.health import fade_knee

TRAINING = ["oem", "cell_id", "cycle_id", *FEATURE_COLUMNS, "discharge_capacity", "peak_power", "soh", "sop"]


def test_peak_of_known_curves(spark):
    rows = [(1, 3490.0, 0.0), (1, 3510.0, 100.0), (1, 3550.0, 500.0),       # 150 mAh from 3500 mV, 200 from 3520
            (2, 3490.0, 0.0), (2, 3515.0, 9.0),                             # no whole step
            (3, 3401.0, 0.0), (3, 3441.0, 40.0), (3, 3405.0, 50.0), (3, 3481.0, 60.0), (3, None, 99.0),
            (4, 10.0, 0.0), (4, 1e13, 1.0)]                                 # a stray voltage
    tel = spark.createDataFrame([("OEM1", 1, c, 1000.0, v, q) for c, v, q in rows],
                                "oem string, cell_id long, cycle_id long, current_ma double, voltage_mv double, capacity_mah double")
    got = {r["cycle_id"]: (r["peak_mv"], round(r["peak_mah"], 4)) for r in charge_curve_peaks(tel).collect()}
    # In cycle 3 the voltage falls back, so 3460 mV is reached from the row at 3405 mV: 18.2 mAh after 3440.
    assert got == {1: (3520.0, 200.0), 3: (3420.0, 20.0), 4: (20.0, 0.0)}


def _cycles(rng, n, oem):
    shape = rng.normal(size=(n, 3)) @ rng.normal(size=(3, 7)) + 0.3 * rng.normal(size=(n, 7))
    table = pd.DataFrame(shape * [1, 10, 100, 1, 1, 5, 1], columns=FEATURE_COLUMNS)
    table["chg_time"] = 7.0  # says nothing, so it must be left out
    return table.assign(oem=oem, cell_id=np.arange(n) // 50, cycle_id=np.arange(n) % 50)


@pytest.mark.parametrize("per_landmark,part_rows,least", [(100, 60, 0.9), (10**6, 10**6, 1.0)])
def test_finds_nearly_all_of_the_nearest(spark, per_landmark, part_rows, least):
    rng = np.random.default_rng(4)
    tested = pd.concat([_cycles(rng, 6000, "OEM1"), _cycles(rng, 3, "OEM2")])
    tested = tested.assign(discharge_capacity=1.0, peak_power=1.0, soh=tested["cell_id"] / 7, sop=0.5)[TRAINING]
    new = pd.concat([tested[tested["oem"] == "OEM1"].sample(150, random_state=1)[["oem", "cell_id", "cycle_id", *FEATURE_COLUMNS]],
                     _cycles(rng, 2, "OEM2"), _cycles(rng, 1, "OEM3")])
    new.loc[new["oem"] == "OEM1", FEATURE_COLUMNS] += rng.normal(size=(150, 7)) * 0.2
    got = match_charge_curves(spark.createDataFrame(tested), spark.createDataFrame(new), per_landmark=per_landmark,
                              part_rows=part_rows).toPandas()
    assert not got.duplicated(["oem", "cell_id", "cycle_id", "tested_cell_id", "tested_cycle_id"]).any()
    hits = wanted = 0
    for row in new.itertuples():
        own = tested[tested["oem"] == row.oem]
        mine = got[(got["oem"] == row.oem) & (got["cell_id"] == row.cell_id) & (got["cycle_id"] == row.cycle_id)].sort_values("match_no")
        used = [c for c in FEATURE_COLUMNS if own[c].nunique() > 1]
        far = np.sqrt((((own[used] - [getattr(row, c) for c in used]) / own[used].std()) ** 2).sum(axis=1)).to_numpy()
        of = {(c, y): d for c, y, d in zip(own["cell_id"], own["cycle_id"], far)}
        pairs = list(zip(mine["tested_cell_id"], mine["tested_cycle_id"]))
        assert np.allclose(mine["distance"], [of[p] for p in pairs]) and list(mine["match_no"]) == list(range(1, len(pairs) + 1))
        assert mine["distance"].is_monotonic_increasing
        nearest = np.sort(far)[:5]
        hits += sum(of[p] <= nearest[-1] + 1e-12 for p in pairs)
        wanted += len(nearest)
    assert hits >= least * wanted


def test_tested_cycles_are_worked_out_once(spark):
    rng, seen = np.random.default_rng(5), spark.sparkContext.accumulator(0)
    cycles = _cycles(rng, 300, "OEM1").assign(discharge_capacity=1.0, peak_power=1.0, soh=0.9, sop=0.5)[TRAINING]

    def count(value):
        seen.add(1)
        return value

    counted = spark.createDataFrame(cycles).withColumn("soh", F.udf(count, "double").asNondeterministic()("soh"))
    assert match_charge_curves(counted, spark.createDataFrame(cycles)).count() == 5 * 300
    assert seen.value == 300


def test_knee_of_a_known_fade(spark):
    soh = {1: [1.0, 0.99, 0.98, 0.97, 0.93, 0.88, 0.83, 0.1], 2: [0.9, 0.8, 0.7, 0.6], 3: [0.9, 0.8, 0.7, 0.69, 0.68, 0.67, 0.6]}
    rows = [("OEM1", cell, k + 1, y) for cell, ys in soh.items() for k, y in enumerate(ys)] + [("OEM1", 4, 1, None)]
    got = {r["cell_id"]: tuple(r)[2:] for r in fade_knee(
        spark.createDataFrame(rows, "oem string, cell_id long, cycle_id long, soh double")).collect()}
    assert got[1] == (4, pytest.approx(-0.01), pytest.approx(-0.05))
    assert got[2] == got[3] == got[4] == (None, None, None)
