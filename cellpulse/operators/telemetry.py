"""Per-sample operators: states, derived signals, order and time steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.config import SAMPLE_N, SAMPLE_SEED, THRESHOLD_MA
from cellpulse.functions.physics import calc_power_w, energy_proxy_mwh, is_discharge, state_of
from cellpulse.operators.sequence import ORDER_COLUMNS, epoch_seconds, with_previous, with_run_sums

SAMPLE_KEY = ["oem", "source_file", "line_no"]
ROWS_PER_TASK = 250_000  # samples that one task integrates, about


def classify_state(tel: DataFrame, threshold_ma: float = THRESHOLD_MA) -> DataFrame:
    """Label each sample Charge, Discharge or Rest from its current alone."""
    return tel.select(*SAMPLE_KEY, "current_ma",
                      state_of(F.col("current_ma"), threshold_ma).alias("state"))


def flag_discharge(tel: DataFrame, threshold_ma: float = THRESHOLD_MA) -> DataFrame:
    """Flag samples drawing more than ``threshold_ma`` (false for a missing current)."""
    return tel.select(*SAMPLE_KEY, "current_ma",
                      is_discharge(F.col("current_ma"), threshold_ma).alias("is_discharge"))


def select_phase(tel: DataFrame, state: str, threshold_ma: float = THRESHOLD_MA) -> DataFrame:
    """Keep the charge rows (``state='Charge'``) or the discharge rows, all columns."""
    i = F.col("current_ma")
    if state == "Charge":
        return tel.filter(i > threshold_ma)
    if state == "Discharge":
        return tel.filter(i < -threshold_ma)
    raise ValueError(f"state must be 'Charge' or 'Discharge', not {state!r}")


def instant_power(tel: DataFrame) -> DataFrame:
    """Instantaneous power in W as volts times absolute amps."""
    return tel.select(*SAMPLE_KEY,
                      calc_power_w(F.col("voltage_mv"), F.col("current_ma")).alias("calc_power_w"))


def energy_proxy(tel: DataFrame) -> DataFrame:
    """The energy proxy capacity x volts next to the unlabelled energy column."""
    return tel.select(*SAMPLE_KEY, "energy_mwh",
                      energy_proxy_mwh(F.col("capacity_mah"), F.col("voltage_mv"))
                      .alias("energy_proxy_mwh"))


def _cells(tel: DataFrame) -> DataFrame:
    return tel.filter(F.col("cell_id").isNotNull())


def order_samples(tel: DataFrame) -> DataFrame:
    """Number each cell's samples in time order (null times last, then file order)."""
    seq = with_previous(_cells(tel).select(*ORDER_COLUMNS), [])
    return seq.select("oem", "cell_id", "source_file", "line_no", "ts", "sample_no")


def previous_sample(tel: DataFrame) -> DataFrame:
    """Current and voltage of the same cell's preceding sample (null for the first)."""
    seq = with_previous(_cells(tel).select(*ORDER_COLUMNS), ["current_ma", "voltage_mv"])
    return seq.select("oem", "cell_id", "source_file", "line_no", "prev_current_ma",
                      "prev_voltage_mv")


def _dt_hours(prev_ts, ts):
    return F.coalesce((epoch_seconds(ts) - epoch_seconds(prev_ts)) / 3600.0, F.lit(0.0))


def time_delta_hours(tel: DataFrame) -> DataFrame:
    """Hours since the cell's preceding sample; 0 for the first or a missing time."""
    seq = with_previous(_cells(tel).select(*ORDER_COLUMNS), ["ts"])
    return seq.select("oem", "cell_id", "source_file", "line_no",
                      _dt_hours(F.col("prev_ts"), F.col("ts")).alias("dt_h"))


def integrate_energy(tel: DataFrame, threshold_ma: float = THRESHOLD_MA, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Running time integral of instantaneous power within runs of constant cycle and state.

    A run starts at a cell's first sample and wherever ``cycle_id`` or the
    state differs from the preceding sample. Each interval's energy
    ``1000 * calc_power_w * dt_h`` belongs to the sample that ends it.

    A task sorts its samples several times and keeps each order in memory, so
    their number grows with that of the samples.
    """
    base = _cells(tel).select(
        *ORDER_COLUMNS,
        state_of(F.col("current_ma"), threshold_ma).alias("state"),
        calc_power_w(F.col("voltage_mv"), F.col("current_ma")).alias("calc_power_w"),
    )
    tasks = -(-tel.count() // rows_per_task)
    enough = tasks <= int(tel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seq = with_previous(base, ["ts", "cycle_id", "state"], partitions=None if enough else tasks)
    start = (~F.col("_has_prev")
             | ~F.col("cycle_id").eqNullSafe(F.col("prev_cycle_id"))
             | ~F.col("state").eqNullSafe(F.col("prev_state")))
    inc = F.coalesce(1000.0 * F.col("calc_power_w") * _dt_hours(F.col("prev_ts"), F.col("ts")),
                     F.lit(0.0))
    runs = with_run_sums(seq, start, inc)
    return runs.select("oem", "cell_id", "source_file", "line_no", "run_no",
                       F.col("run_sum").alias("calc_energy_mwh"))


def sample_exact(
    tel: DataFrame, oem: str | None = None, n: int = SAMPLE_N, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded hash.

    Rows are ranked by a 64-bit hash of the seed and the row's file position;
    the ``n`` smallest are kept (a distributed top-k). The choice depends
    only on the seed and the data, not on partitioning.
    """
    rows = tel if oem is None else tel.filter(F.col("oem") == oem)
    pts = rows.select(
        "oem", "source_file", "line_no", "energy_mwh",
        energy_proxy_mwh(F.col("capacity_mah"), F.col("voltage_mv")).alias("energy_proxy_mwh"),
    )
    h = F.xxhash64(F.lit(seed), "oem", "source_file", "line_no")
    return pts.orderBy(h, "oem", "source_file", "line_no", "energy_mwh", "energy_proxy_mwh").limit(n)
