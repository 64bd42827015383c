"""Whole jobs: the tables and files they leave behind, reruns and refusals."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from cellpulse.config import CYCLE_KEY, FEATURE_COLUMNS
from cellpulse.operators import model
from cellpulse.operators.health import charge_features, training_table
from cellpulse.plans import jobs as J
from cellpulse.sources.cycler import parse_telemetry
from cellpulse.sources.raw_logs import repair_tab_shift
from cellpulse.sources.tables import cycler_samples, oem_sources, raw_log_lines

SMALL = {"num_trees": 3, "max_depth": 5}


@pytest.fixture(scope="module")
def folder(tables):
    return os.path.join(tables, "sf0.01")


@pytest.fixture(scope="module")
def tel(spark, folder):
    return parse_telemetry(cycler_samples(spark, folder))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_estimate_health_leaves_all_outputs_and_reruns(spark, tel, workdir):
    first = _rows(J.estimate_health(tel, workdir, **SMALL))
    assert first == _rows(J.estimate_health(tel, workdir, **SMALL)) and first[0][0] == 5
    n = spark.read.parquet(f"{workdir}/oof_predictions").count()
    parity = spark.read.parquet(f"{workdir}/parity_table")
    assert parity.count() == n > 0
    assert parity.filter("actual < line_min or actual > line_max").isEmpty()
    for label in ("soh", "sop"):
        model = RandomForestRegressionModel.load(f"{workdir}/model_{label}")
        assert (model.getNumTrees, model.numFeatures) == (3, 7)
    files = [f for f in os.listdir(f"{workdir}/cv_metrics") if f.endswith(".csv")]
    with open(f"{workdir}/cv_metrics/{files[0]}") as fh:
        assert len(files) == 1 and fh.readline().startswith("cv,soh_mape_pct") and len(fh.readlines()) == 1


def test_models_need_enough_cycles(tel, spark, folder, workdir):
    for rows in (tel.limit(0), tel.filter("cell_id = 1 and cycle_id = 1")):
        with pytest.raises(ValueError):
            J.estimate_health(rows, workdir, **SMALL)
        with pytest.raises(ValueError):
            J.grade_intake(rows, raw_log_lines(spark, folder), workdir, **SMALL)


def test_intake_is_graded_from_its_charging_alone(spark, tel, folder, workdir):
    lines = raw_log_lines(spark, folder)
    grades = J.grade_intake(tel, lines, f"{workdir}/all", **SMALL)
    intake = J.raw_telemetry(repair_tab_shift(lines)).filter("oem = 'OEM1'")
    features = charge_features(intake)
    assert _rows(grades.select(*CYCLE_KEY)) == _rows(features.select(*CYCLE_KEY))
    incomplete = features.filter(F.concat(*[F.col(c).cast("string") for c in features.columns]).isNull())
    assert _rows(grades.filter("soh_pred is null and sop_pred is null").select(*CYCLE_KEY)) == _rows(incomplete.select(*CYCLE_KEY))
    train = spark.read.parquet(f"{workdir}/all/training_table")
    for label in ("soh", "sop"):
        low, high = train.agg(F.min(label), F.max(label)).first()
        assert grades.filter(~F.col(f"{label}_pred").between(low - 1e-12, high + 1e-12)).isEmpty()
    discharge = intake.filter("current_ma < -50").select("oem", F.col("source_file").alias("member"), "line_no")
    charged = lines.join(discharge, ["oem", "member", "line_no"], "left_anti").select(lines.columns)
    again = {r[:3]: r[3:] for r in _rows(J.grade_intake(tel, charged, f"{workdir}/charged", **SMALL))}
    assert again == {r[:3]: r[3:] for r in _rows(grades)}


def test_ranges_hold_the_stated_share(spark, tel, folder, workdir):
    lines = raw_log_lines(spark, folder)
    wide, narrow = (J.health_intervals(tel, lines, f"{workdir}/{c}", coverage=c, **SMALL) for c in (0.9, 0.5))
    labels = training_table(J.raw_telemetry(repair_tab_shift(lines))).select(*CYCLE_KEY, "soh", "sop")
    known = spark.read.parquet(f"{workdir}/0.9/oof_predictions")
    for label in ("soh", "sop"):
        low, pred, high = (F.col(f"{label}_{x}") for x in ("lo", "pred", "hi"))
        margin = wide.select(F.max(high - pred)).first()[0]
        assert margin >= narrow.select(F.max(high - pred)).first()[0] > 0
        assert wide.filter(pred.isNotNull() & ~pred.between(low, high)).isEmpty()
        inside = known.filter(F.col("target") == label).select(
            F.avg((F.abs(F.col("actual") - F.col("prediction")) <= margin + 1e-12).cast("int"))).first()[0]
        assert 0.9 <= inside <= 0.96
    hit = wide.join(labels, CYCLE_KEY).select(F.avg(F.col("soh").between(F.col("soh_lo"), F.col("soh_hi")).cast("int"))).first()[0]
    assert hit > 0.6
    with pytest.raises(ValueError):
        J.health_intervals(tel, lines, workdir, coverage=1.5)


def test_only_useful_features_matter(spark, workdir):
    # Made-up cycles whose health follows from one statistic; one says nothing and one never changes.
    rng = random.Random(6)
    rows = []
    for n in range(600):
        v = {c: rng.random() for c in FEATURE_COLUMNS} | {"chg_time": 3.0}
        rows.append(("OEM1", n // 20, n % 20, n // 120, *v.values(), v["chg_v_mean"], 1 - v["chg_v_mean"]))
    columns = [*CYCLE_KEY, "fold", *FEATURE_COLUMNS, "soh", "sop"]
    table = spark.createDataFrame(rows, columns).repartition(4, *CYCLE_KEY).sortWithinPartitions(*CYCLE_KEY)
    frame = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(table)
    scrambled = model.scramble_features(frame, 600, block_rows=100)
    for name in FEATURE_COLUMNS:
        values = scrambled.groupBy("fold").agg(F.sort_array(F.collect_list(name)), F.sort_array(F.collect_list(f"other_{name}")))
        assert all(r[1] == r[2] for r in values.collect())
    found = {(r["target"], r["feature"]): r for r in model.feature_importance(frame, scrambled, **SMALL).collect()}
    assert len(found) == 14 and len({r["mae"] for r in found.values()}) == 2
    for target in ("soh", "sop"):
        assert found[target, "chg_v_mean"]["importance"] > 0.1
        assert found[target, "chg_time"]["importance"] == 0
        assert abs(found[target, "chg_i_mean"]["importance"]) < 0.02


def test_comparison_tables_agree(spark, folder, workdir):
    cells = J.compare_oems(cycler_samples(spark, folder), oem_sources(spark, folder), workdir)
    read = lambda name: spark.read.parquet(f"{workdir}/{name}")
    assert _rows(read("performance_map").select("oem", "cell_id", "capacity_mah", "dcir_ohm")) == _rows(cells)
    stats = read("box_stats")
    assert stats.agg(F.sum("n")).first()[0] == 2 * cells.count()
    assert stats.agg(F.sum("n_outliers")).first()[0] == read("box_outliers").count()


def test_energy_column_job_writes_its_scatter(spark, tel, workdir):
    found = J.identify_energy_column(tel, workdir, n=50).first()
    scatter = spark.read.parquet(f"{workdir}/energy_scatter")
    assert scatter.count() == 50 and scatter.first()["r"] == pytest.approx(found["r"]) and found["r"] > 0.9
    with pytest.raises(ValueError):
        J.identify_energy_column(tel, workdir, oem="OEM9")


def test_ingest_replaces_and_counts_failures(spark, tel, folder, workdir):
    samples, sources = cycler_samples(spark, folder), oem_sources(spark, folder)
    for _ in range(2):
        assert J.ingest_telemetry(samples, sources, workdir).count() == tel.count()
    columns = {r["column_name"] for r in spark.read.parquet(f"{workdir}/quality").collect()}
    assert columns == set(J.PARSE_FAILURE_COLUMNS)
