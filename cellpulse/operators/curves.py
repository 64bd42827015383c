"""Charge curves: where charging adds the most charge, and which tested cycles charged alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.config import CYCLE_KEY, FEATURE_COLUMNS, THRESHOLD_MA, materialize
from cellpulse.operators.health import steady_charge

STEP_MV = 20
SAME_MAH = 0.001   # charges of two steps that differ by less are equal
MATCHES = 5
LANDMARKS = 1024   # tested cycles per OEM around which the others are gathered, at most
PER_LANDMARK = 500
PART_ROWS = 4000   # cycles of each kind compared in one go
TASKS = 200        # over which the comparisons are spread: few bytes, but much work


def charge_curve_peaks(tel: DataFrame, step_mv: int = STEP_MV, threshold_ma: float = THRESHOLD_MA) -> DataFrame:
    """Each cycle's voltage step in which charging at constant current adds the most charge.

    The curve has the cycle's constant-current rows by capacity, then voltage.
    It is put on a fixed voltage grid: the capacity at a grid voltage is
    interpolated between the first row that reaches it and the row before. A
    step must begin above the first row's voltage and end within the curve; of
    equal steps the lowest counts. Cycles without a whole step are left out.

    Between two rows every whole step adds the same charge, so only the first
    two and the last grid voltages are worked out: a stray voltage of any size costs no more.
    """
    along = Window.partitionBy(*CYCLE_KEY).orderBy("capacity_mah", "voltage_mv")
    curve = steady_charge(tel, threshold_ma).filter("voltage_mv is not null and capacity_mah is not null").select(
        *CYCLE_KEY, "voltage_mv", "capacity_mah",
        F.max("voltage_mv").over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("reached"),
        F.lag("voltage_mv").over(along).alias("before_mv"), F.lag("capacity_mah").over(along).alias("before_mah"))
    first = F.floor(F.col("reached") / step_mv) + 1
    last = F.floor(F.col("voltage_mv") / step_mv)
    rise = (F.col("capacity_mah") - F.col("before_mah")) / (F.col("voltage_mv") - F.col("before_mv"))
    grid = curve.filter(first <= last).select(
        *CYCLE_KEY, "before_mv", "before_mah", rise.alias("rise"),
        F.explode(F.array_distinct(F.array(first, F.least(first + 1, last), last))).alias("at"))
    reached = grid.select(*CYCLE_KEY, "at", (
        F.col("before_mah") + (F.col("at") * step_mv - F.col("before_mv")) * F.col("rise")).alias("mah"))

    upwards = Window.partitionBy(*CYCLE_KEY).orderBy("at")
    steps = reached.select(
        *CYCLE_KEY, "at", (F.lead("mah").over(upwards) - F.col("mah")).alias("added"),
        F.lead("at").over(upwards).alias("next")).filter(F.col("next") == F.col("at") + 1)
    most = steps.withColumn("most", F.max("added").over(Window.partitionBy(*CYCLE_KEY)))
    return most.groupBy(*CYCLE_KEY).agg(
        (F.min(F.when(F.col("added") >= F.col("most") - SAME_MAH, F.col("at"))) * step_mv).cast("double").alias("peak_mv"),
        F.max("most").alias("peak_mah"))


def _nearest(landmarks: dict[str, np.ndarray], share: float):
    """The closest landmark of each vector, or as many as make up a share of them (8 at least)."""
    @F.pandas_udf("array<int>")
    def nearest(oem: pd.Series, vector: pd.Series) -> pd.Series:
        found = []
        for name, v in zip(oem, vector):
            marks = landmarks.get(name)
            if marks is None:
                found.append([])
                continue
            n = min(len(marks), max(8, round(share * len(marks)))) if share else 1
            far = ((marks - v) ** 2).sum(axis=1)
            found.append(np.argpartition(far, n - 1)[:n] if n < len(far) else np.arange(n))
        return pd.Series(found)

    return nearest("oem", "vector")


def _compare(k: int):
    """The ``k`` tested cycles nearest to each new one, among those of one part."""
    def compare(tested: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        columns = ["oem", "cell_id", "cycle_id", "tested_cell_id", "tested_cycle_id", "distance", "soh", "sop"]
        if tested.empty or new.empty:
            return pd.DataFrame(columns=columns)
        tested = tested.sort_values(["cell_id", "cycle_id"], ignore_index=True)
        these, nearest, distances, n = np.stack(tested["vector"]), [], [], min(k, len(tested))
        for v in new["vector"]:
            far = np.sqrt(((these - v) ** 2).sum(axis=1))
            near = np.flatnonzero(far <= np.partition(far, n - 1)[n - 1])
            near = near[np.argsort(far[near], kind="stable")[:n]]
            nearest.append(near)
            distances.append(far[near])
        found = tested.loc[np.concatenate(nearest), ["cell_id", "cycle_id", "soh", "sop"]].reset_index(drop=True).assign(
            distance=np.concatenate(distances)).rename(columns={"cell_id": "tested_cell_id", "cycle_id": "tested_cycle_id"})
        asked = new.loc[new.index.repeat(n), CYCLE_KEY].reset_index(drop=True)
        return pd.concat([asked, found], axis=1)[columns]

    return compare


def match_charge_curves(training: DataFrame, features: DataFrame, k: int = MATCHES, per_landmark: int = PER_LANDMARK,
                        share: float = 0.1, part_rows: int = PART_ROWS) -> DataFrame:
    """For each new cycle the ``k`` tested cycles of its OEM that charged most like it, with their health.

    ``training`` is a training table, ``features`` the charge features of the new
    cycles; rows with a null are left out of both. The distance is Euclidean over
    the seven features, each over its standard deviation in the OEM's tested cycles;
    a feature with a single value there is left out.

    Tested cycles are gathered around landmarks: up to ``LANDMARKS`` of them per OEM,
    picked by a hash. A new cycle is compared with those around its nearest
    landmarks, a ``share`` of all and at least 8. So some near cycles may be missed, but nine in ten
    of the true ones are found; the distances are exact. Crowded landmarks are
    split on both sides into parts of about ``part_rows`` cycles.
    """
    tested = materialize(training.select(
        *CYCLE_KEY, *FEATURE_COLUMNS, "discharge_capacity", "peak_power", "soh", "sop").dropna(), "tested-cycles")
    scales = materialize(tested.groupBy("oem").agg(F.count("*").alias("n"), *[
        F.when(F.max(c) > F.min(c), F.stddev_samp(c)).alias(f"{c}_scale") for c in FEATURE_COLUMNS]), "feature-scales")
    vector = F.array(*[F.coalesce(F.col(c) / F.col(f"{c}_scale"), F.lit(0.0)) for c in FEATURE_COLUMNS]).alias("vector")
    tested = materialize(tested.join(scales, "oem").select(*CYCLE_KEY, "soh", "sop", "n", vector), "tested-vectors")
    new = features.select(*CYCLE_KEY, *FEATURE_COLUMNS).dropna().join(scales, "oem").select(*CYCLE_KEY, vector)

    picked = Window.partitionBy("oem").orderBy(F.xxhash64("cell_id", "cycle_id"), "cell_id", "cycle_id")
    chosen = tested.withColumn("rank", F.row_number().over(picked)).filter(F.col("rank") <= LANDMARKS).filter(
        F.col("rank") <= F.ceil(F.col("n") / per_landmark)).select("oem", "vector").toPandas()
    landmarks = {oem: np.stack(rows["vector"]) for oem, rows in chosen.groupby("oem")}

    place = ["oem", "landmark"]
    tested = materialize(tested.drop("n").withColumn("landmark", _nearest(landmarks, 0)[0]), "tested-by-landmark")
    new = materialize(new.withColumn("landmark", F.explode(_nearest(landmarks, share))), "new-by-landmark")
    parts = lambda rows, name: rows.groupBy(*place).agg(F.ceil(F.count("*") / part_rows).cast("int").alias(name))
    crowds = materialize(parts(tested, "tested_parts").join(parts(new, "new_parts"), place), "landmark-parts")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one of its own parts, once for every part of the other side."""
        return rows.join(crowds, place).withColumn(own, F.pmod(F.xxhash64("cell_id", "cycle_id"), F.col(own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    key = [*place, "tested_parts", "new_parts"]
    near = dealt(tested, "tested_parts", "new_parts").repartition(TASKS, *key).groupBy(*key).cogroup(
        dealt(new, "new_parts", "tested_parts").repartition(TASKS, *key).groupBy(*key)).applyInPandas(
        _compare(k), "oem string, cell_id long, cycle_id long, tested_cell_id long, tested_cycle_id long, "
                     "distance double, soh double, sop double")
    order = Window.partitionBy(*CYCLE_KEY).orderBy("distance", "tested_cell_id", "tested_cycle_id")
    return near.withColumn("match_no", F.row_number().over(order)).filter(F.col("match_no") <= k).select(
        *CYCLE_KEY, "match_no", "tested_cell_id", "tested_cycle_id", "distance", "soh", "sop")
