"""Forest laws: one out-of-fold prediction per row, unseen folds, bounded predictions."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from cellpulse.config import CYCLE_KEY, FEATURE_COLUMNS
from cellpulse.operators import model as M
from cellpulse.operators.health import training_table
from cellpulse.sources.cycler import parse_telemetry
from cellpulse.sources.tables import cycler_samples


@pytest.fixture(scope="module")
def frame(spark, tables):
    tel = parse_telemetry(cycler_samples(spark, os.path.join(tables, "sf0.01")))
    return M.training_frame(training_table(tel), "OEM1").cache()


def test_out_of_fold(frame):
    oof = M.out_of_fold_predict(frame, 5, num_trees=20).cache()
    n = frame.count()
    for t in M.TARGETS:
        rows = oof.filter(F.col("target") == t)
        assert rows.count() == n
        assert rows.select("cell_id", "cycle_id").distinct().count() == n
    # Each prediction lies within the range of labels outside its fold.
    for t in M.TARGETS:
        for f in range(5):
            lo, hi = frame.filter(F.col("fold") != f).agg(F.min(t), F.max(t)).first()
            p = oof.filter((F.col("target") == t) & (F.col("fold") == f)).agg(
                F.min("prediction"), F.max("prediction")).first()
            assert lo - 1e-12 <= p[0] and p[1] <= hi + 1e-12
    forest = {r.target: r for r in M.regression_metrics(oof).collect()}
    base = {r.target: r for r in M.regression_metrics(M.mean_baseline_oof(frame)).collect()}
    for t in M.TARGETS:
        assert forest[t].mae <= 1.5 * base[t].mae


def test_refit_is_repeatable_and_in_range(frame):
    a = M.predict(M.fit_forest(frame, "soh", num_trees=10), frame, "soh")
    b = M.predict(M.fit_forest(frame, "soh", num_trees=10), frame, "soh")
    key = ["cell_id", "cycle_id"]
    pa = {tuple(r[:2]): r[2] for r in a.select(*key, "prediction").collect()}
    pb = {tuple(r[:2]): r[2] for r in b.select(*key, "prediction").collect()}
    assert pa == pb
    lo, hi = frame.agg(F.min("soh"), F.max("soh")).first()
    assert all(lo <= v <= hi for v in pa.values())
    mae = a.agg(F.avg(F.abs(F.col("actual") - F.col("prediction")))).first()[0]
    mean = frame.agg(F.avg("soh")).first()[0]
    base = frame.agg(F.avg(F.abs(F.col("soh") - F.lit(mean)))).first()[0]
    assert mae < base


def test_cv_summary_shape(spark):
    pred = spark.createDataFrame(
        [("OEM1", 1, c, t, 0, 1.0, 0.9) for c in range(3) for t in ("soh", "sop")],
        "oem string, cell_id bigint, cycle_id bigint, target string, fold int, actual double, prediction double")
    r = M.cv_summary(pred, 5).first()
    assert r.cv == 5 and r.soh_mape_pct == pytest.approx(10.0) and r.sop_mae == pytest.approx(0.1)


def test_deep_forest_grown_in_parts_is_what_it_stores(spark, workdir):
    # Made-up cycles: health follows from two statistics, so nearly every cycle needs a leaf of its own.
    rng = random.Random(3)
    rows = []
    for n in range(400):
        v = [rng.random() for _ in FEATURE_COLUMNS]
        rows.append(("OEM1", n // 20, n % 20, *v, v[0] + v[1] ** 2, 0.5))
    frame = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(
        spark.createDataFrame(rows, [*CYCLE_KEY, *FEATURE_COLUMNS, "soh", "sop"]))
    forest = M.fit_forest(frame, "soh", num_trees=20, part_rows=150)
    assert forest.nodes.select("part").distinct().count() > 2
    assert forest.nodes.filter("part = 0 and tree = 0").count() > 50
    forest.save(frame, f"{workdir}/model")
    own = {tuple(r[:2]): r[2:] for r in M.predict(forest, frame, "soh").select("cell_id", "cycle_id", "actual", "prediction").collect()}
    stored = RandomForestRegressionModel.load(f"{workdir}/model").transform(frame)
    assert {tuple(r[:2]): r[2] for r in stored.select("cell_id", "cycle_id", "prediction").collect()} == {
        key: pytest.approx(prediction, abs=1e-12) for key, (_, prediction) in own.items()}
    assert sum(abs(actual - prediction) for actual, prediction in own.values()) / 400 < 0.03
