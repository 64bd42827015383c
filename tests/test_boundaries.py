"""Boundary cases of parsing, states, edges, correlation, sampling, folds and metrics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellpulse.functions.parsing import parse_day_first_ts, parse_number_text, parse_whole_number
from cellpulse.functions.physics import is_discharge, state_of
from cellpulse.operators import model as M
from cellpulse.operators.reports import box_outliers, box_stats
from cellpulse.operators.resistance import filter_valid_dcir
from cellpulse.operators.stats import signal_correlation
from cellpulse.operators.telemetry import sample_exact


def test_number_text(spark):
    texts = ["abc", "", "NaN", "nan", "inf", "1e3", " 2352.1 ", "-1.5167e+03", "12d", "--", None, ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number_text("t")).collect()]
    assert got == [None, None, None, None, None, 1000.0, 2352.1, -1516.7, None, None, None, 0.5]


def test_whole_number_text(spark):
    df = spark.createDataFrame([(t,) for t in ["42", " -7 ", "1.0", "x", "99999999999999999999"]],
                               "t string")
    assert [r[0] for r in df.select(parse_whole_number("t")).collect()] == [42, -7, None, None, None]


def test_day_first_time(spark):
    texts = ["11-01-2024 17:00:09", "6-7-2025 6:12:36", "31-02-2024 00:00:00",
             "2024-02-01 03:04:05", "bad", "", "NaT", "##-##-#### ##:##:##", "1-1-2024 24:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first_ts("t")).collect()]
    assert got[:2] == [dt.datetime(2024, 1, 11, 17, 0, 9), dt.datetime(2025, 7, 6, 6, 12, 36)]
    assert got[2:] == [None] * 8


def test_states_and_flag(spark):
    df = spark.createDataFrame([(v,) for v in (50.0, -50.0, None, 50.1, -50.1)], "i double")
    got = df.select(state_of(F.col("i")), is_discharge(F.col("i"))).collect()
    assert [r[0] for r in got] == ["Rest", "Rest", "Rest", "Charge", "Discharge"]
    assert [r[1] for r in got] == [False, False, False, False, True]


def test_valid_dcir_bounds(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 1.499, 1.5, None)], "dcir_ohm double")
    assert [r[0] for r in filter_valid_dcir(df).collect()] == [1.499]


def test_correlation_complete_pairs_and_constant(spark):
    rows = [("A", 1.0, 2.0), ("A", 2.0, 4.0), ("A", 3.0, 6.0), ("A", None, 100.0),
            ("B", 5.0, 1.0), ("B", 5.0, 2.0), ("B", 5.0, 3.0)]
    df = spark.createDataFrame(rows, "oem string, energy_mwh double, capacity_mah double").select(
        "oem", "energy_mwh", "capacity_mah", F.lit(1000.0).alias("voltage_mv"),
        F.lit(None).cast("double").alias("current_ma"), F.lit(None).cast("double").alias("power_w"))
    got = {(r.oem, r.candidate): r for r in signal_correlation(df).collect()
           if r.signal == "energy_mwh"}
    assert got[("A", "capacity_mah")].n == 3
    assert got[("A", "capacity_mah")].r == pytest.approx(1.0)
    assert got[("B", "capacity_mah")].r is None


def test_sample_exact_small_table_and_repeatable(spark):
    df = spark.range(1000).select(
        F.lit("OEM1").alias("oem"), F.lit("f.csv").alias("source_file"), F.col("id").alias("line_no"),
        F.col("id").cast("double").alias("energy_mwh"), F.lit(1.0).alias("capacity_mah"),
        F.lit(3000.0).alias("voltage_mv"))
    assert sample_exact(df, "OEM1", 5000).count() == 1000
    a = sorted(r.line_no for r in sample_exact(df, "OEM1", 100).collect())
    b = sorted(r.line_no for r in sample_exact(df.repartition(7), "OEM1", 100).collect())
    assert a == b and len(set(a)) == 100


def _train(spark, n):
    rows = [("OEM1", c // 4, c % 4, *[float(c + k) for k in range(7)], 1.0, 2.0, 0.9, 0.3)
            for c in range(n)]
    cols = ("oem string, cell_id bigint, cycle_id bigint, chg_v_mean double, chg_v_std double, "
            "chg_v_min double, chg_v_max double, chg_i_mean double, chg_p_mean double, "
            "chg_time double, discharge_capacity double, peak_power double, soh double, sop double")
    return spark.createDataFrame(rows, cols)


@pytest.mark.parametrize("n,status", [(0, "empty"), (4, "too_few"), (5, "trainable")])
def test_check_trainable(spark, n, status):
    r = M.check_trainable(_train(spark, n), "OEM1", 5).first()
    assert (r.n_rows, r.status) == (n, status)


def test_fold_sizes(spark):
    folds = M.assign_folds(_train(spark, 13), "OEM1", 5)
    sizes = sorted((r.fold, r["count"]) for r in folds.groupBy("fold").count().collect())
    assert [s for _, s in sizes] == [3, 3, 3, 2, 2]
    ordered = [r.fold for r in folds.orderBy("cell_id", "cycle_id").collect()]
    assert ordered == sorted(ordered)


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([("soh", 1.0, 1.1), ("soh", 2.0, 1.8), ("soh", 4.0, 4.0)],
                               "target string, actual double, prediction double")
    r = M.regression_metrics(df).first()
    assert (r.mape, r.mae, r.rmse) == pytest.approx((0.0666667, 0.1, 0.1290994), rel=1e-5)


def test_box_stats_example(spark):
    cells = spark.createDataFrame([("OEM1", i, v, 0.5) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0])],
                                  "oem string, cell_id bigint, capacity_mah double, dcir_ohm double")
    r = box_stats(cells).filter("metric = 'capacity_mah'").first()
    assert (r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi, r.n_outliers) == (2, 3, 4, 1, 4, 1)
    out = box_outliers(cells).collect()
    assert [(o.cell_id, o.value) for o in out] == [(4, 100.0)]


def test_filter_on_a_number_parses_it_at_most_twice(spark):
    # Made-up currents; two of them overflow.
    df = spark.createDataFrame([(t,) for t in ("-60.5", "1e999", "-1e999", "NaN", "--", None, "-70")], "t string")
    assert str(parse_number_text("t")).lower().count("rlike") <= 2
    assert sorted(r[0] for r in df.filter(parse_number_text("t") < -50).collect()) == ["-60.5", "-70"]
