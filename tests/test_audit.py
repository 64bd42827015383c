"""Audits of export files on small invented files."""

from __future__ import annotations

import datetime as dt

import pytest

from cellpulse.operators.audit import cross_file_rows, late_lines_report
from cellpulse.operators.model import partitions_for
from cellpulse.operators.quantiles import exact_percentiles
from cellpulse.operators.stats import fleet_inventory_approx


@pytest.mark.parametrize("lines_per_part", [1, 2, 100_000])
def test_late_lines(spark, lines_per_part):
    minutes = [0, 5, 1, None, 4, 6]
    rows = [("OEM1", "a", k + 1, None if m is None else dt.datetime(2024, 1, 1, 10, m)) for k, m in enumerate(minutes)]
    rows += [("OEM1", "b", 7, dt.datetime(2024, 1, 1, 10, m)) for m in (3, 1)]  # one line loaded twice
    tel = spark.createDataFrame(rows, "oem string, source_file string, line_no bigint, ts timestamp_ntz")
    got = sorted(map(tuple, late_lines_report(tel, lines_per_part).collect()))
    assert got == [("OEM1", "a", 6, 2, 240), ("OEM1", "b", 2, 0, 0)]


def test_cross_file_rows(spark):
    files = ["A"] * 300 + ["B"] * 280 + ["C"] * 2
    rows = [("OEM1", 1, k, f, k) for k, f in enumerate(files)] + [("OEM1", None, 1, "C", 9)]
    samples = spark.createDataFrame(rows, "oem string, cell_id bigint, record_id bigint, source_file string, line_no bigint")
    assert {(r.line_no, r.source_file, r.home_file) for r in cross_file_rows(samples).collect()} == {
        (580, "C", "A"), (581, "C", "A")}


def test_approximate_inventory(spark):
    rows = spark.range(120_000).selectExpr(
        "if(id < 500, 'small', 'large') oem", "if(id % 7 = 0, null, id % 60000) cell_id", "id % 3 cycle_id",
        "'f' source_file", "timestamp_ntz'2024-01-01 00:00:00' ts")
    got = {r.oem: r for r in fleet_inventory_approx(rows).collect()}
    exact = {r.oem: r for r in rows.groupBy("oem").agg({"cell_id": "count"}).collect()}
    assert got["small"].n_cells == exact["small"][1]
    cells = rows.filter("oem = 'large'").select("cell_id").dropna().distinct().count()
    assert got["large"].n_cells == pytest.approx(cells, rel=0.05) and got["large"].n_files == 1


def test_percentiles_of_repeated_values_without_broadcasts(spark):
    """Nearly all values of a group are equal; its rows still meet the group's figures in several tasks."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        values = spark.range(50_000).selectExpr("'x' g", "if(id % 100 < 98, 1.5, cast(id as double)) v")
        got = exact_percentiles(values, ["g"], "v", {"median": 0.5, "top": 0.99}).first()
        want = values.selectExpr("percentile(v, 0.5)", "percentile(v, 0.99)").first()
        assert (got["median"], got["top"]) == pytest.approx(tuple(want))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_forest_partitions_follow_the_rows():
    assert partitions_for(10) == partitions_for(400_000) == 8 and partitions_for(10_000_000) == 200
