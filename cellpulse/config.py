"""Column names, defaults and session helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Positional columns of a cycler export, in file order (positions 0 to 11).
CYCLER_COLUMNS = [
    "dataset_id", "cell_id", "cycle_id", "step_id", "record_id", "ts_text",
    "test_time_min", "voltage_mv", "current_ma", "capacity_mah", "energy_mwh", "power_w",
]
ID_COLUMNS = ["dataset_id", "cell_id", "cycle_id", "step_id", "record_id"]
TEXT_NUMBER_COLUMNS = ["voltage_mv", "current_ma", "power_w"]
TYPED_NUMBER_COLUMNS = ["test_time_min", "capacity_mah", "energy_mwh"]

# Column order of parsed telemetry.
TELEMETRY_COLUMNS = [
    "oem", "source_file", "line_no", "dataset_id", "cell_id", "cycle_id", "step_id",
    "record_id", "ts", "test_time_min", "voltage_mv", "current_ma", "capacity_mah",
    "energy_mwh", "power_w",
]

CELL_KEY = ["oem", "cell_id"]
CYCLE_KEY = ["oem", "cell_id", "cycle_id"]

# The seven charge features, in feature-vector order.
FEATURE_COLUMNS = [
    "chg_v_mean", "chg_v_std", "chg_v_min", "chg_v_max", "chg_i_mean", "chg_p_mean", "chg_time",
]

# Physical thresholds and ratings.
THRESHOLD_MA = 50.0          # charge above +50 mA, discharge below -50 mA
REST_MA = 20.0               # a DCIR edge needs a predecessor under 20 mA either way
MIN_OHM, MAX_OHM = 0.0, 1.5  # plausible DCIR range, both ends exclusive
RATED_CAPACITY_MAH = 4800.0
RATED_POWER_W = 26.0

# Sampling and model defaults.
SAMPLE_N, SAMPLE_SEED = 5000, 42
NUM_TREES, FOREST_SEED, FOLDS = 100, 42, 5
MAX_DEPTH, MAX_BINS = 30, 256
MAPE_EPS = 2.220446049250313e-16  # machine epsilon of a double

DEFAULT_OEM = "OEM1"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it, never to a
    machine-local temporary folder. Only a local-mode session without the
    setting (a single machine) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job outputs"
            )
        root = tempfile.mkdtemp(prefix="cellpulse-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/cellpulse/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` once as Parquet below the checkpoint root and read it back.

    Used where a result feeds several later passes, so the plan behind it
    runs once and the lineage is cut. The shuffle files behind the table are
    deleted at once, as jobs of many steps would fill the disks with them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)
