"""Bucketed per-cell order agrees with a single-window computation, at any bucket size."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellpulse.operators.resistance import resistance_since_charge
from cellpulse.operators.sequence import ORDER_COLUMNS, with_previous, with_run_sums
from cellpulse.operators.telemetry import integrate_energy

T0 = dt.datetime(2024, 1, 1)


def _rows():
    # Made-up samples: two OEMs share cell 1; ties in time, null times,
    # a fully repeated row and null currents are included.
    rows = []
    for oem in ("OEM1", "OEM2"):
        for k in range(40):
            ts = None if k % 13 == 5 else T0 + dt.timedelta(minutes=(k // 2) * 7)
            cur = None if k % 11 == 3 else float((-1) ** k * (k * 37 % 200))
            rows.append((oem, 1, k // 10, ts, f"f{k % 3}.csv", k + 2, k, cur, 3000.0 + k))
    rows.append(rows[7])
    rows.append(("OEM1", 2, 1, T0, "f0.csv", 2, 1, 10.0, 3100.0))
    return rows


@pytest.fixture(scope="module")
def tel(spark):
    return spark.createDataFrame(
        _rows(),
        "oem string, cell_id bigint, cycle_id bigint, ts timestamp_ntz, source_file string, "
        "line_no bigint, record_id bigint, current_ma double, voltage_mv double",
    ).select(*ORDER_COLUMNS)


def _plain(tel):
    w = Window.partitionBy("oem", "cell_id").orderBy(
        F.col("ts").asc_nulls_last(), "source_file", "line_no",
        F.col("record_id").asc_nulls_first(), F.col("cycle_id").asc_nulls_first(),
        F.col("current_ma").asc_nulls_first(), F.col("voltage_mv").asc_nulls_first())
    return tel.select("*", F.lag("current_ma").over(w).alias("prev_current_ma"),
                      F.lag("ts").over(w).alias("prev_ts"),
                      F.row_number().over(w).alias("sample_no"))


def _key(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("seconds", [1, 420, 3000, 10**6])
def test_previous_matches_single_window(spark, tel, seconds):
    got = with_previous(tel, ["current_ma", "ts"], seconds_per_bucket=seconds,
                        lines_per_bucket=4)
    cols = ["oem", "cell_id", "source_file", "line_no", "prev_current_ma", "prev_ts", "sample_no"]
    assert _key(got, cols) == _key(_plain(tel), cols)


def _brute_runs(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for (oem, cell), g in pdf.groupby(["oem", "cell_id"]):
        g = g.assign(_null=g["ts"].isna()).sort_values(
            ["_null", "ts", "source_file", "line_no", "record_id", "cycle_id", "current_ma",
             "voltage_mv"], na_position="first", kind="stable")
        run, total, prev = 0, 0.0, None
        for r in g.itertuples():
            key = (None if pd.isna(r.cycle_id) else r.cycle_id, r.current_ma > 0)
            if prev is None or key != prev:
                run, total = run + 1, 0.0
            total += r.voltage_mv
            prev = key
            out.append((oem, cell, r.source_file, r.line_no, run, round(total, 6)))
    return sorted(out)


@pytest.mark.parametrize("seconds", [1, 1000, 10**6])
def test_run_sums_match_brute_force(spark, tel, seconds):
    seq = with_previous(tel, ["cycle_id", "current_ma"], seconds_per_bucket=seconds,
                        lines_per_bucket=4)
    pos = F.coalesce(F.col("current_ma") > 0, F.lit(False))
    prev_pos = F.coalesce(F.col("prev_current_ma") > 0, F.lit(False))
    start = (~F.col("_has_prev") | ~F.col("cycle_id").eqNullSafe(F.col("prev_cycle_id"))
             | (pos != prev_pos))
    runs = with_run_sums(seq, start, F.col("voltage_mv"))
    got = sorted((r[0], r[1], r[2], r[3], r[4], round(r[5], 6)) for r in runs.select(
        "oem", "cell_id", "source_file", "line_no", "run_no", "run_sum").collect())
    pdf = tel.toPandas()
    pdf["current_ma"] = pdf["current_ma"].astype(float)
    pdf["current_ma"] = pdf["current_ma"].where(pdf["current_ma"].notna(), -1.0)
    assert got == _brute_runs(pdf)


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_samples_are_read_once(spark, tel, workdir):
    tel.withColumn("capacity_mah", F.col("voltage_mv") / 2).write.parquet(f"{workdir}/samples")
    # A column that only the samples themselves need, not their followers.
    seq = with_previous(spark.read.parquet(f"{workdir}/samples"), ["current_ma"])
    assert _final_plan(seq.select("cell_id", "prev_current_ma", "capacity_mah")).count("FileScan parquet") == 1


def test_charges_are_read_once(spark, tel, workdir):
    tel.withColumn("capacity_mah", F.col("voltage_mv") / 2).write.parquet(f"{workdir}/samples")
    tel.filter("current_ma < -50").withColumn("dcir_ohm", F.lit(0.1)).write.parquet(f"{workdir}/edges")
    last = resistance_since_charge(spark.read.parquet(f"{workdir}/samples"), spark.read.parquet(f"{workdir}/edges"))
    assert _final_plan(last).count("FileScan parquet") == 2


def test_tasks_of_integration_follow_the_samples(tel):
    few, many = integrate_energy(tel), integrate_energy(tel, rows_per_task=4)
    cols = ["oem", "cell_id", "source_file", "line_no", "run_no", "calc_energy_mwh"]
    assert _key(few, cols) == _key(many, cols)
    assert f", {-(-tel.count() // 4)})" in _final_plan(many)
