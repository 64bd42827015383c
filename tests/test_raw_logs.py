"""Raw log cleaning: zip merge, junk headers, tab-shift repair and reconciliation."""

from __future__ import annotations

import os
import zipfile

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cellpulse.plans import jobs
from cellpulse.sources.raw_logs import (
    _explode_archives, drop_dummy_headers, merge_raw_logs, reconcile_row_counts, repair_tab_shift, require_balanced,
)

HEADER = "\t".join(str(i) for i in range(12))
GOOD = "1\t7\t1\t1\t9\t01-02-2024 00:00:00\t0\t3600\t2000\t0\t0\t7.2"
# Invented log lines: a clean line, one with an empty field, one with two
# stray tabs, an 11-field line, a 13-value line, a blank line and a second
# junk header further down.
LINES = [HEADER, GOOD, GOOD.replace("\t3600\t", "\t\t"), GOOD.replace("\t0\t3600", "\t\t\t0\t3600"),
         GOOD.rsplit("\t", 1)[0], GOOD + "\t99", "", " 0 \t1\t2\t3\t4\t5\t6\t7\t8\t9\t10\t11\r"]


@pytest.fixture
def lines(spark):
    rows = [("OEM1", "a.zip", "a/x.txt", i + 1, ln) for i, ln in enumerate(LINES)]
    return spark.createDataFrame(rows, "oem string, archive string, member string, line_no bigint, line string")


def test_headers_dropped_anywhere(lines):
    kept = [r.line_no for r in drop_dummy_headers(lines).collect()]
    assert kept == [2, 3, 4, 5, 6, 7]


def test_repair(lines):
    kept, rejected = repair_tab_shift(lines, with_rejected=True)
    k = {r.line_no: r for r in kept.collect()}
    assert sorted(k) == [2, 3, 4]
    assert k[3].voltage_mv is None and k[3].current_ma == "2000"
    assert k[4].voltage_mv == "3600" and k[4].power_w == "7.2"
    assert sorted((r.line_no, r.reason) for r in rejected.collect()) == [
        (5, "too_few_fields"), (6, "too_many_fields"), (7, "too_few_fields")]
    recon = reconcile_row_counts(lines, kept, rejected).first()
    assert (recon.n_lines, recon.n_headers, recon.n_kept, recon.n_rejected, recon.balanced) == (8, 2, 3, 3, True)
    require_balanced(reconcile_row_counts(lines, kept, rejected))
    with pytest.raises(ValueError):
        require_balanced(reconcile_row_counts(lines, kept.limit(1), rejected))


def test_merge_from_zips(spark, workdir):
    os.makedirs(f"{workdir}/OEM1_raw")
    with zipfile.ZipFile(f"{workdir}/OEM1_raw/a.zip", "w") as zf:
        zf.writestr("a/x.txt", "l1\r\nl2\n\nl4\n")
        zf.writestr("a/y.txt", "only")
    got = sorted(tuple(r) for r in merge_raw_logs(spark, {"OEM1": f"{workdir}/OEM1_raw"}).collect())
    assert got == [("OEM1", "a.zip", "a/x.txt", 1, "l1"), ("OEM1", "a.zip", "a/x.txt", 2, "l2"),
                   ("OEM1", "a.zip", "a/x.txt", 3, ""), ("OEM1", "a.zip", "a/x.txt", 4, "l4"),
                   ("OEM1", "a.zip", "a/y.txt", 1, "only")]


def test_mounted_archives_are_not_loaded_whole(spark, workdir):
    os.makedirs(f"{workdir}/OEM1 raw")
    path = f"{workdir}/OEM1 raw/a 1%20.zip"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("a/x.txt", "l1\nl2\n")
    lines = merge_raw_logs(spark, {"OEM1": f"{workdir}/OEM1 raw"})
    assert [r.line for r in lines.orderBy("line_no").collect()] == ["l1", "l2"]
    assert "content:binary" not in lines._jdf.queryExecution().executedPlan().toString()
    with open(path, "rb") as f:  # as it comes from a store that is not mounted
        loaded = pd.DataFrame({"oem": ["OEM1"], "path": ["s3a://logs/a.zip"], "content": [f.read()]})
    assert [line for part in _explode_archives([loaded]) for line in part["line"]] == ["l1", "l2"]


def test_cleaned_lines_are_written_without_sorting_them(spark, workdir, monkeypatch):
    for oem in ("OEM1", "OEM2"):
        os.makedirs(f"{workdir}/{oem}_raw")
        with zipfile.ZipFile(f"{workdir}/{oem}_raw/a.zip", "w") as zf:
            zf.writestr("a/x.txt", "\n".join(LINES))
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.csv, []
    monkeypatch.setattr(DataFrameWriter, "csv", lambda *a, **b: (seen.append(int(spark.conf.get(setting))), write(*a, **b)))
    before = spark.conf.get(setting)
    got = jobs.clean_raw_logs(spark, {oem: f"{workdir}/{oem}_raw" for oem in ("OEM1", "OEM2")}, f"{workdir}/out")
    assert sorted((r.oem, r.line_no) for r in got.collect()) == [(oem, n) for oem in ("OEM1", "OEM2") for n in (2, 3, 4)]
    assert len(seen) == 1 and seen[0] > 1
    assert spark.conf.get(setting) == before
