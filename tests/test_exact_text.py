"""Text survives quoting, white space, carriage returns and time zones unchanged."""

from __future__ import annotations

import datetime as dt
import zipfile

import pytest
from pyspark.sql import functions as F

from cellpulse.functions.parsing import parse_day_first_ts, parse_number_text
from cellpulse.operators.telemetry import time_delta_hours
from cellpulse.plans.jobs import clean_raw_logs
from cellpulse.sources.cycler import split_csv_line
from cellpulse.sources.raw_logs import repair_tab_shift
from cellpulse.sources.sinks import read_unified_csv, write_unified_csv


def test_white_space_of_any_kind_is_ignored(spark):
    row = spark.range(1).select(parse_number_text(F.lit("\t2352.1 ")), parse_day_first_ts(F.lit("06-07-2025 06:12:36\t"))).first()
    assert tuple(row) == (2352.1, dt.datetime(2025, 7, 6, 6, 12, 36))


@pytest.mark.parametrize("line, fields", [
    ('1,"2,5",,x', ["1", "2,5", "", "x"]), ('"a ""b""",', ['a "b"', ""]), ("1,2,", ["1", "2", ""]), ("", [""])])
def test_quoted_fields(spark, line, fields):
    assert spark.createDataFrame([(line,)], "v string").select(split_csv_line(F.col("v"))).first()[0] == fields


def test_one_carriage_return_is_removed(spark):
    line = "\t".join(map(str, range(1, 13))) + "\r\r"
    rows = spark.createDataFrame([("OEM1", "a.zip", "m", 2, line)], "oem string, archive string, member string, line_no long, line string")
    assert repair_tab_shift(rows).first()["power_w"] == "12\r"


def test_fields_with_commas_and_quotes_stay(spark, workdir):
    # Made-up log lines; one has a comma, one a quote in a field.
    fields = [["1", "7", "1", "2", str(k), "06-07-2025 06:12:36", "0.5", v, "100", "1", "1", "2"]
              for k, v in enumerate(["3000", "3,000", '30"00'])]
    with zipfile.ZipFile(f"{workdir}/a.zip", "w") as z:
        z.writestr("m.txt", "\n".join("\t".join(f) for f in fields))
    got = clean_raw_logs(spark, {"OEM1": workdir}, f"{workdir}/out").orderBy("record_id").collect()
    assert [(r["record_id"], r["voltage_mv"]) for r in got] == [(0, 3000.0), (1, None), (2, None)]


def test_times_do_not_depend_on_the_session_zone(spark, workdir):
    # Made-up samples an hour apart, across a change of clocks in New York.
    times = [dt.datetime(2024, 3, 10, h, 30) for h in (1, 2, 3)]
    tel = spark.createDataFrame(
        [("OEM1", "f.csv", k + 2, 1, 1, 1, 1, k, t, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0) for k, t in enumerate(times)],
        "oem string, source_file string, line_no long, dataset_id long, cell_id long, cycle_id long, step_id long, "
        "record_id long, ts timestamp_ntz, test_time_min double, voltage_mv double, current_ma double, "
        "capacity_mah double, energy_mwh double, power_w double")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(r["dt_h"] for r in time_delta_hours(tel).collect()) == [0.0, 1.0, 1.0]
        write_unified_csv(tel, f"{workdir}/csv")
        assert sorted(r["ts"] for r in read_unified_csv(spark, f"{workdir}/csv").collect()) == times
        write_unified_csv(tel.withColumn("oem", F.lit("OEM2")), f"{workdir}/csv")
        assert {r["oem"] for r in read_unified_csv(spark, f"{workdir}/csv").collect()} == {"OEM2"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
