"""Streams over landing folders end equal to the batch queries, across a restart."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from cellpulse.operators import sessions
from cellpulse.operators.health import training_table
from cellpulse.operators.resistance import cell_capacity, cell_metrics
from cellpulse.sources.cycler import parse_telemetry
from cellpulse.sources.tables import cycler_samples
from cellpulse.streaming import jobs as SJ


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                  for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def samples(spark, tables):
    return cycler_samples(spark, os.path.join(tables, "sf0.001"))


def _land(samples, landing):
    files = sorted(r[0] for r in samples.select("source_file").distinct().collect())
    half = len(files) // 2
    return [(files[:half], f"{landing}/wave_0"), (files[half:], f"{landing}/wave_1")]


def _run(spark, samples, workdir, run):
    result = None
    for names, path in _land(samples, f"{workdir}/landing"):
        samples.filter(F.col("source_file").isin(names)).write.parquet(path)
        result = run(spark, f"{workdir}/landing/wave_*", samples.schema, f"{workdir}/out",
                     max_files_per_trigger=1)
    return result


def test_stream_ingest(spark, samples, workdir):
    got = _run(spark, samples, workdir, SJ.stream_ingest_telemetry)
    want = parse_telemetry(samples)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_stream_capacity_and_training(spark, samples, workdir):
    cap = _run(spark, samples, workdir + "/c", SJ.stream_cell_capacity)
    want = cell_capacity(parse_telemetry(samples))
    assert _rows(cap, want.columns) == _rows(want, want.columns)
    tr = _run(spark, samples, workdir + "/t", SJ.stream_training_rows)
    want = training_table(parse_telemetry(samples))
    assert _rows(tr, want.columns) == _rows(want, want.columns)


def test_sessions_join_whatever_the_order_of_arrival(spark, samples, workdir):
    # A gap of 7 minutes cuts the logs into many sessions; files arrive one by one and share cells.
    run = lambda *args, **options: SJ.stream_test_sessions(*args, gap_minutes=7, **options)
    shuffled = samples.withColumn("source_file", F.concat(F.lit("part "), F.xxhash64("line_no", "source_file") % 3))
    got = _run(spark, shuffled, workdir, run)
    want = sessions.test_sessions(parse_telemetry(samples), gap_minutes=7)
    assert _rows(got, want.columns) == _rows(want, want.columns)
    assert got.count() > 100


def test_unreadable_ledger_stops_the_job(spark, workdir):
    os.makedirs(f"{workdir}/table/ledger")
    with open(f"{workdir}/table/ledger/part-0.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        SJ.merge_updates(spark.range(3), 0, f"{workdir}/table", ["id"])
    assert not os.path.exists(f"{workdir}/table/v=0")


def test_keyed_table_has_one_file_per_part(spark, workdir):
    for batch in range(2):
        SJ.merge_updates(spark.range(batch * 500, 1000, numPartitions=4), batch, f"{workdir}/table", ["id"])
    parts = glob.glob(f"{workdir}/table/v=1/_bucket=*")
    assert len(parts) == SJ.BUCKETS
    assert all(len(glob.glob(f"{part}/*.parquet")) == 1 for part in parts)
    assert sorted(r[0] for r in SJ.read_versioned(spark, f"{workdir}/table").collect()) == list(range(1000))


def test_stream_cell_metrics_with_late_rows(spark, samples, workdir):
    got = _run(spark, samples, workdir, SJ.stream_cell_metrics)
    want = cell_metrics(parse_telemetry(samples))
    assert _rows(got, want.columns) == _rows(want, want.columns)
