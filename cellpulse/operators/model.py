"""Cross-validated random forests for state of health and state of power.

Training rows are the cycles of one OEM with all seven charge features and
both labels. Folds are contiguous blocks in (cell, cycle) order; positions
come from per-block counts, so no step sorts the whole table in one task.
The forests are those of :mod:`cellpulse.operators.forest`.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cellpulse.config import CYCLE_KEY, FEATURE_COLUMNS, FOLDS, FOREST_SEED, MAPE_EPS
from cellpulse.operators import forest

TARGETS = ["soh", "sop"]
CYCLES_PER_BLOCK = 100_000
LEAST_PARTITIONS, ROWS_PER_PARTITION = 8, 50_000
ROWS_PER_BLOCK = 100_000  # rows among which a feature's values are exchanged


def _complete(c: list[str]):
    cond = F.lit(True)
    for name in c:
        cond = cond & F.col(name).isNotNull()
    return cond


def complete_rows(train: DataFrame) -> DataFrame:
    """Training rows with no null feature or label."""
    return train.filter(_complete([*FEATURE_COLUMNS, *TARGETS]))


def check_trainable(train: DataFrame, oem: str, k: int = FOLDS) -> DataFrame:
    """One row: the OEM's row count, incomplete rows and whether k-fold CV can run."""
    t = train.filter(F.col("oem") == oem)
    agg = t.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~_complete([*FEATURE_COLUMNS, *TARGETS])).alias("n_incomplete"),
    )
    status = (F.when(F.col("n_rows") == 0, F.lit("empty"))
              .when(F.col("n_rows") - F.col("n_incomplete") < k, F.lit("too_few"))
              .otherwise(F.lit("trainable")))
    return agg.select(F.lit(oem).alias("oem"), "n_rows", "n_incomplete", status.alias("status"))


def require_trainable(train: DataFrame, oem: str, k: int = FOLDS) -> dict:
    """Raise ValueError unless the OEM's table can be cross-validated; return the check row."""
    row = check_trainable(train, oem, k).first().asDict()
    if row["status"] == "empty":
        raise ValueError(f"no training rows for {oem}")
    if row["status"] == "too_few":
        raise ValueError(
            f"{row['n_rows'] - row['n_incomplete']} complete training rows for {oem}, fewer than {k} folds"
        )
    return row


def assemble_features(train: DataFrame) -> DataFrame:
    """Complete rows with the seven charge features as one ordered array."""
    return complete_rows(train).select(
        *CYCLE_KEY, F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features")
    )


def assign_folds(train: DataFrame, oem: str, k: int = FOLDS) -> DataFrame:
    """Contiguous, unshuffled folds over the OEM's complete rows in (cell, cycle) order.

    With ``n`` rows, ``q = n div k`` and ``r = n mod k``, the first ``r``
    folds hold ``q + 1`` rows and the rest ``q``.
    """
    rows = complete_rows(train.filter(F.col("oem") == oem)).select(
        *CYCLE_KEY, F.floor(F.col("cycle_id") / CYCLES_PER_BLOCK).alias("_blk")
    )
    blocks = rows.groupBy("oem", "cell_id", "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    # One small row per (cell, block): the offsets are a running sum over them.
    order = Window.partitionBy("oem").orderBy("cell_id", "_blk")
    blocks = blocks.select(
        "oem", "cell_id", "_blk",
        F.coalesce(F.sum("_cnt").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy("oem")).alias("_n"),
    )
    local = Window.partitionBy("oem", "cell_id", "_blk").orderBy("cycle_id")
    pos = rows.select("*", (F.row_number().over(local) - 1).alias("_r")).join(
        blocks, ["oem", "cell_id", "_blk"]
    )
    i, n = F.col("_off") + F.col("_r"), F.col("_n")
    q, r = F.floor(n / k), n % k
    big = r * (q + 1)
    fold = F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor((i - big) / q))
    return pos.select(*CYCLE_KEY, fold.cast("int").alias("fold"))


def partitions_for(rows: int) -> int:
    """How many partitions a training frame of ``rows`` cycles gets; the same for every run over the same table."""
    return max(LEAST_PARTITIONS, -(-rows // ROWS_PER_PARTITION))


def training_frame(train: DataFrame, oem: str, k: int = FOLDS, partitions: int = LEAST_PARTITIONS) -> DataFrame:
    """Complete rows of the OEM with fold, feature vector and labels.

    The rows are hash-partitioned by cycle and sorted, so a seeded forest
    sees the same partitions, in the same order, on every run.
    """
    rows = complete_rows(train.filter(F.col("oem") == oem))
    folds = assign_folds(train, oem, k)
    frame = rows.join(folds, CYCLE_KEY).select(*CYCLE_KEY, "fold", *FEATURE_COLUMNS, *TARGETS)
    vec = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(frame)
    return vec.repartition(partitions, *CYCLE_KEY).sortWithinPartitions(*CYCLE_KEY)


def fit_forest(frame: DataFrame, label: str, **params) -> forest.Forest:
    """Fit one forest on all rows of ``frame`` for ``label``: bootstrap samples, squared-error splits, all features per split."""
    return forest.fit(frame, label, **params)


def predict(model: forest.Forest, frame: DataFrame, label: str) -> DataFrame:
    """Score ``frame`` with ``model``: one row per cycle with actual and predicted label."""
    return model.predict(frame, F.col(label)).select(*CYCLE_KEY, F.lit(label).alias("target"), "actual", "prediction")


def grade(features: DataFrame, models: dict[str, forest.Forest]) -> DataFrame:
    """One column ``<label>_pred`` per model for every cycle; null where a feature is null."""
    rows = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(features.filter(_complete(FEATURE_COLUMNS)))
    graded = features.select(*CYCLE_KEY)
    for label, model in models.items():
        graded = graded.join(model.predict(rows).select(*CYCLE_KEY, F.col("prediction").alias(f"{label}_pred")), CYCLE_KEY, "left")
    return graded


def out_of_fold_predict(frame: DataFrame, k: int = FOLDS, **params) -> DataFrame:
    """Predict every row once per target with a forest that never saw its fold."""
    found = forest.predict_unseen(frame, frame.withColumn("variant", F.lit("")), TARGETS, k, **params)
    return found.select(*CYCLE_KEY, F.col("forest").alias("target"), "fold", "actual", "prediction")


def mean_baseline_oof(frame: DataFrame) -> DataFrame:
    """Out-of-fold baseline: each row predicted by the mean label of the other folds."""
    long = frame.select(*CYCLE_KEY, "fold", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("actual")) for t in TARGETS
    ])).alias("_t")).select(*CYCLE_KEY, "fold", "_t.target", "_t.actual")
    per_fold = long.groupBy("target", "fold").agg(F.sum("actual").alias("_s"),
                                                  F.count(F.lit(1)).alias("_c"))
    tot = Window.partitionBy("target")
    per_fold = per_fold.select(
        "target", "fold",
        F.try_divide(F.sum("_s").over(tot) - F.col("_s"), F.sum("_c").over(tot) - F.col("_c"))
        .alias("prediction"),
    )
    return long.join(per_fold, ["target", "fold"]).select(
        *CYCLE_KEY, "target", "fold", "actual", "prediction"
    )


def regression_metrics(pred: DataFrame) -> DataFrame:
    """Pooled MAPE (a fraction), MAE and RMSE per target."""
    e = F.col("actual") - F.col("prediction")
    return pred.groupBy("target").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e) / F.greatest(F.abs(F.col("actual")), F.lit(MAPE_EPS))).alias("mape"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def cv_summary(pred: DataFrame, k: int = FOLDS) -> DataFrame:
    """One wide row of pooled cross-validation errors; only MAPE is in percent."""
    m = regression_metrics(pred)

    def pick(target, col, scale=1.0):
        return F.max(F.when(F.col("target") == target, F.col(col) * scale))
    return m.agg(
        pick("soh", "mape", 100.0).alias("soh_mape_pct"), pick("soh", "mae").alias("soh_mae"),
        pick("soh", "rmse").alias("soh_rmse"),
        pick("sop", "mape", 100.0).alias("sop_mape_pct"), pick("sop", "mae").alias("sop_mae"),
        pick("sop", "rmse").alias("sop_rmse"),
    ).select(F.lit(k).cast("int").alias("cv"), "*")


def scramble_features(frame: DataFrame, rows: int, seed: int = FOREST_SEED, block_rows: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``other_<feature>`` columns: the feature's values, randomly exchanged among the rows of a fold.

    Each value is used once. The exchange takes place within blocks of about
    ``block_rows`` rows that a hash picks from all over the fold, so no task holds a fold.
    """
    others = [f"other_{c}" for c in FEATURE_COLUMNS]
    columns = [*CYCLE_KEY, "fold", *FEATURE_COLUMNS, *TARGETS]
    block = F.pmod(F.xxhash64(F.lit(seed), "cell_id", "cycle_id"), F.lit(-(-rows // block_rows))).alias("block")
    plain = frame.select(*columns, block)

    def exchange(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(CYCLE_KEY, ignore_index=True)
        dice = np.random.default_rng([seed, int(part["fold"].iloc[0]), int(part["block"].iloc[0])])
        for name, other in zip(FEATURE_COLUMNS, others):
            part[other] = dice.permutation(part[name].to_numpy())
        return part[[*columns, *others]]

    schema = StructType([*plain.select(*columns).schema.fields, *[StructField(c, DoubleType()) for c in others]])
    return plain.groupBy("fold", "block").applyInPandas(exchange, schema)


def feature_importance(frame: DataFrame, scrambled: DataFrame, k: int = FOLDS, **params) -> DataFrame:
    """How much worse unseen cycles are predicted when one charge feature is scrambled.

    ``frame`` is a training frame and ``scrambled`` its rows from
    :func:`scramble_features`. One row per target and feature: the mean absolute
    error of out-of-fold predictions, the same with the feature scrambled, and the difference.
    """
    asked = reduce(DataFrame.unionByName, [
        VectorAssembler(inputCols=[f"other_{c}" if c == name else c for c in FEATURE_COLUMNS], outputCol="features").transform(
            scrambled).select(*CYCLE_KEY, "fold", *TARGETS, "features", F.lit(name).alias("variant"))
        for name in ["", *FEATURE_COLUMNS]])
    found = forest.predict_unseen(frame, asked, TARGETS, k, **params)
    error = F.abs(F.col("actual") - F.col("prediction"))
    # All errors of a cycle stand in one row, so that equal predictions give equal means.
    errors = found.groupBy(F.col("forest").alias("target"), *CYCLE_KEY).agg(*[
        F.max(F.when(F.col("variant") == name, error)).alias(f"by_{name}") for name in ["", *FEATURE_COLUMNS]])
    means = errors.groupBy("target").agg(*[F.avg(f"by_{name}").alias(f"by_{name}") for name in ["", *FEATURE_COLUMNS]])
    return means.select("target", F.col("by_").alias("mae"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(f"by_{name}").alias("mae_scrambled")) for name in FEATURE_COLUMNS]))).select(
        "target", "feature", "mae", "mae_scrambled", (F.col("mae_scrambled") - F.col("mae")).alias("importance"))
