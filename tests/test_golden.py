"""Hand-checked results on a small invented two-OEM export, read from CSV files."""

from __future__ import annotations

import logging
import os

import pytest
from pyspark.sql import functions as F

from cellpulse.operators.health import training_table
from cellpulse.operators.resistance import cell_metrics
from cellpulse.sources.cycler import load_fleet_csv, read_cycler_csv

# Invented cycler exports: out-of-order rows, a bad and an unpadded time, a
# NaN current, an edge whose predecessor draws exactly 20 mA and one whose
# resistance is exactly 1.5 ohm.
OEM1 = """0,1,2,3,4,5,6,7,8,9,10,11
1,1,1,1,1,01-02-2024 00:00:00,0,3600,2000,0,0,7.2
1,2,1,1,1,01-02-2024 00:00:00,0,3900,1000,0,0,3.9
1,1,1,1,2,01-02-2024 01:00:00,60,3900,2000,2000,7800,7.8
1,1,1,1,3,01-02-2024 02:00:00,120,4200,2000,4000,16200,8.4
1,1,1,3,5,01-02-2024 04:00:00,60,3700,-2000,2000,7400,7.4
1,1,1,2,4,01-02-2024 03:00:00,60,4100,0,0,0,0
1,1,1,3,6,01-02-2024 05:00:00,120,3000,-2560,4560,15080,7.68
1,1,1,4,7,01-02-2024 06:00:00,60,3600,0,0,0,0
1,1,2,3,8,01-02-2024 07:00:00,60,3200,-1000,1000,3200,3.2
1,2,1,2,2,01-02-2024 01:00:00,60,4100,20,20,82,0.082
1,2,1,3,3,01-02-2024 02:00:00,60,3250,-4000,4000,13000,13
1,3,1,3,3,bad,60,3500,-1000,1000,3500,3.5
1,3,1,2,1,01-02-2024 00:00:00,0,4000,NaN,0,0,0
1,3,1,2,2,1-2-2024 1:00:00,60,4000,0,0,0,0
"""
OEM2 = """0,1,2,3,4,5,6,7,8,9,10,11
2,1,1,2,1,01-02-2024 00:00:00,0,4200,0,0,0,0
2,1,1,3,2,01-02-2024 01:00:00,60,3700,-5000,5000,18500,18.5
2,2,1,2,1,01-02-2024 00:00:00,0,4200,0,0,0,0
2,2,1,3,2,01-02-2024 01:00:00,60,2700,-1000,1000,2700,2.7
"""


@pytest.fixture
def sources(workdir):
    paths = {}
    for oem, text in (("OEM1", OEM1), ("OEM2", OEM2)):
        os.makedirs(f"{workdir}/{oem}")
        with open(f"{workdir}/{oem}/{oem[-1]}.csv", "w") as fh:
            fh.write(text)
        paths[oem] = f"{workdir}/{oem}"
    paths["OEM3"] = f"{workdir}/OEM3"
    return paths


def test_cell_metrics(spark, sources, caplog):
    with caplog.at_level(logging.WARNING):
        tel = load_fleet_csv(spark, sources)
    assert "OEM3" in caplog.text
    got = {(r.oem, r.cell_id): (r.capacity_mah, r.dcir_ohm) for r in cell_metrics(tel).collect()}
    assert set(got) == {("OEM1", 1), ("OEM1", 3), ("OEM2", 1)}
    assert got[("OEM1", 1)] == pytest.approx((4560, 0.3))
    assert got[("OEM1", 3)] == pytest.approx((1000, 0.5))
    assert got[("OEM2", 1)] == pytest.approx((5000, 0.1))


def test_training_table(spark, sources):
    tel = read_cycler_csv(spark, sources["OEM1"], "OEM1")
    rows = {(r.cell_id, r.cycle_id): r for r in training_table(tel).collect()}
    assert set(rows) == {(1, 1), (2, 1)}
    a, b = rows[(1, 1)], rows[(2, 1)]
    assert (a.chg_v_mean, a.chg_v_std, a.chg_v_min, a.chg_v_max) == pytest.approx((3900, 300, 3600, 4200))
    assert (a.chg_i_mean, a.chg_p_mean, a.chg_time) == pytest.approx((2000, 7.8, 120))
    assert (a.discharge_capacity, a.peak_power, a.soh, a.sop) == pytest.approx((4560, 7.68, 0.95, 0.295385), rel=1e-5)
    assert b.chg_v_std is None
    assert (b.soh, b.sop) == pytest.approx((0.833333, 0.5), rel=1e-5)


def test_line_numbers_and_rejects(spark, workdir):
    os.makedirs(f"{workdir}/x/sub")
    with open(f"{workdir}/x/sub/a.csv", "w") as fh:
        fh.write("junk\n1,1,1\n" + ",".join(["1"] * 13) + "\n1,2,1,1,1,01-02-2024 00:00:00,0,1,2,3,4,5\n")
    tel, rejected = read_cycler_csv(spark, f"{workdir}/x", "OEM1", with_rejected=True)
    got = sorted((r.source_file, r.line_no, r.cell_id, r.voltage_mv) for r in tel.collect())
    assert got == [("sub/a.csv", 2, 1, None), ("sub/a.csv", 4, 2, 1.0)]
    assert [(r.line_no, r.reason) for r in rejected.collect()] == [(3, "too_many_fields")]


def test_missing_paths(spark, workdir):
    with pytest.raises(FileNotFoundError):
        read_cycler_csv(spark, f"{workdir}/nope", "OEM1")
    with pytest.raises(FileNotFoundError):
        load_fleet_csv(spark, {"OEM1": f"{workdir}/nope"})
