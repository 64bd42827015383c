"""Per-cycle charge features, discharge targets and health labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.config import (
    CELL_KEY, CYCLE_KEY, FEATURE_COLUMNS, RATED_CAPACITY_MAH, RATED_POWER_W, THRESHOLD_MA,
)


def _cycles(tel: DataFrame) -> DataFrame:
    return tel.filter(F.col("cell_id").isNotNull() & F.col("cycle_id").isNotNull())


def _feature_aggs(charge):
    """The seven charge statistics; ``charge`` is a boolean column selecting rows."""
    def on(c):
        return F.when(charge, F.col(c))
    return [
        F.avg(on("voltage_mv")).alias("chg_v_mean"),
        F.stddev_samp(on("voltage_mv")).alias("chg_v_std"),
        F.min(on("voltage_mv")).alias("chg_v_min"),
        F.max(on("voltage_mv")).alias("chg_v_max"),
        F.avg(on("current_ma")).alias("chg_i_mean"),
        F.avg(on("power_w")).alias("chg_p_mean"),
        F.max(on("test_time_min")).alias("chg_time"),
    ]


def charge_features(tel: DataFrame, threshold_ma: float = THRESHOLD_MA) -> DataFrame:
    """Seven statistics of each cycle's charging samples (current above threshold)."""
    c = _cycles(tel).filter(F.col("current_ma") > threshold_ma)
    return c.groupBy(*CYCLE_KEY).agg(*_feature_aggs(F.lit(True)))


def discharge_targets(tel: DataFrame, threshold_ma: float = THRESHOLD_MA) -> DataFrame:
    """Each cycle's discharge capacity and peak logged power (no absolute value)."""
    d = _cycles(tel).filter(F.col("current_ma") < -threshold_ma)
    return d.groupBy(*CYCLE_KEY).agg(
        F.max("capacity_mah").alias("discharge_capacity"),
        F.max("power_w").alias("peak_power"),
    )


def capacity_fade(targets: DataFrame) -> DataFrame:
    """Each cycle's discharge capacity relative to its cell's first cycle.

    The baseline is the discharge capacity of the cell's lowest-numbered
    cycle with a positive capacity; ``retention`` is a cycle's capacity over
    it (null where the cycle's capacity is null). Cells without a positive
    capacity drop out. The baseline is one aggregate row per cell, so a cell
    with very many samples never lands in one task.
    """
    base = targets.filter(F.col("discharge_capacity") > 0).groupBy(*CELL_KEY).agg(
        F.min("cycle_id").alias("base_cycle_id"),
        F.min_by("discharge_capacity", "cycle_id").alias("base_capacity"),
    )
    return targets.join(base, CELL_KEY).select(
        *CYCLE_KEY, "discharge_capacity", "base_cycle_id", "base_capacity",
        (F.col("discharge_capacity") / F.col("base_capacity")).alias("retention"),
    )


def state_of_health(targets: DataFrame, rated_capacity_mah: float = RATED_CAPACITY_MAH) -> DataFrame:
    """Discharge capacity as a fraction of the rated capacity, not capped."""
    return targets.select(*CYCLE_KEY, "discharge_capacity",
                          (F.col("discharge_capacity") / rated_capacity_mah).alias("soh"))


def state_of_power(targets: DataFrame, rated_power_w: float = RATED_POWER_W) -> DataFrame:
    """Peak discharge power as a fraction of the rated power, not capped."""
    return targets.select(*CYCLE_KEY, "peak_power",
                          (F.col("peak_power") / rated_power_w).alias("sop"))


TRAINING_COLUMNS = [*CYCLE_KEY, *FEATURE_COLUMNS, "discharge_capacity", "peak_power", "soh", "sop"]


def training_table(
    tel: DataFrame,
    threshold_ma: float = THRESHOLD_MA,
    rated_capacity_mah: float = RATED_CAPACITY_MAH,
    rated_power_w: float = RATED_POWER_W,
) -> DataFrame:
    """Charge features joined to discharge targets per cycle, with SOH and SOP.

    Equivalent to the inner join of :func:`charge_features` and
    :func:`discharge_targets`, computed as one conditional aggregate: a
    single scan and a single shuffle by cycle. Cycles lacking either phase
    are dropped by their row counts, not by possibly-null aggregates.
    """
    i = F.col("current_ma")
    chg, dis = i > threshold_ma, i < -threshold_ma
    agg = _cycles(tel).filter(chg | dis).groupBy(*CYCLE_KEY).agg(
        *_feature_aggs(chg),
        F.max(F.when(dis, F.col("capacity_mah"))).alias("discharge_capacity"),
        F.max(F.when(dis, F.col("power_w"))).alias("peak_power"),
        F.count_if(chg).alias("_n_chg"),
        F.count_if(dis).alias("_n_dis"),
    )
    both = agg.filter((F.col("_n_chg") > 0) & (F.col("_n_dis") > 0))
    return both.select(
        *CYCLE_KEY, *FEATURE_COLUMNS, "discharge_capacity", "peak_power",
        (F.col("discharge_capacity") / rated_capacity_mah).alias("soh"),
        (F.col("peak_power") / rated_power_w).alias("sop"),
    )


def cycle_efficiency(tel: DataFrame, threshold_ma: float = THRESHOLD_MA) -> DataFrame:
    """Charge and energy that each cycle's discharge returned, as shares of what its charge took in.

    Cycles need samples of both phases. A share is null if a side is missing
    or nothing was taken in; it may exceed 1.
    """
    i = F.col("current_ma")
    phases = {"charge": i > threshold_ma, "discharge": i < -threshold_ma}
    both = _cycles(tel).groupBy(*CYCLE_KEY).agg(
        *[F.max(F.when(rows, F.col(value))).alias(f"{phase}_{unit}")
          for value, unit in (("capacity_mah", "mah"), ("energy_mwh", "mwh")) for phase, rows in phases.items()],
        *[F.count_if(rows).alias(f"_n_{phase}") for phase, rows in phases.items()],
    ).filter("_n_charge > 0 and _n_discharge > 0").drop("_n_charge", "_n_discharge")
    return both.withColumns({
        "coulombic_efficiency": F.try_divide("discharge_mah", "charge_mah"),
        "energy_efficiency": F.try_divide("discharge_mwh", "charge_mwh"),
    })


def steady_charge(tel: DataFrame, threshold_ma: float = THRESHOLD_MA, constant: float = 0.95) -> DataFrame:
    """The constant-current rows of each cycle's charge: those with ``constant`` times its largest current or more."""
    charge = _cycles(tel).filter(F.col("current_ma") > threshold_ma)
    peak = charge.groupBy(*CYCLE_KEY).agg((constant * F.max("current_ma")).alias("_least"))
    return charge.join(peak, CYCLE_KEY).filter(F.col("current_ma") >= F.col("_least")).drop("_least")


def charge_phases(tel: DataFrame, threshold_ma: float = THRESHOLD_MA, constant: float = 0.95) -> DataFrame:
    """Time and capacity of each cycle's charge at constant current, and what the constant-voltage rest added.

    Current counts as constant while it is at least ``constant`` times the
    cycle's largest.
    """
    charge = _cycles(tel).filter(F.col("current_ma") > threshold_ma)
    peak = charge.groupBy(*CYCLE_KEY).agg((constant * F.max("current_ma")).alias("_least"))
    steady = F.col("current_ma") >= F.col("_least")
    parts = {"time_min": "test_time_min", "capacity_mah": "capacity_mah"}
    return charge.join(peak, CYCLE_KEY).groupBy(*CYCLE_KEY).agg(*[
        c for name, value in parts.items() for c in (
            F.max(F.when(steady, F.col(value))).alias(f"cc_{name}"),
            (F.max(value) - F.max(F.when(steady, F.col(value)))).alias(f"cv_{name}"))
    ]).select(*CYCLE_KEY, "cc_time_min", "cv_time_min", "cc_capacity_mah", "cv_capacity_mah")


def forecast_end_of_life(health: DataFrame, end_soh: float = 0.8) -> DataFrame:
    """Per cell: the cycle at which the straight line through its state of health falls to ``end_soh``.

    ``health`` has one row per cycle with ``soh``. A cell's last cycle may be
    unfinished and is left out. Without fade, or with fewer than two cycles,
    there is no forecast.
    """
    last = health.groupBy(*CELL_KEY).agg(F.max("cycle_id").alias("last_cycle"))
    used = health.join(last, CELL_KEY).withColumn("_y", F.when(F.col("cycle_id") < F.col("last_cycle"), F.col("soh")))
    fit = used.groupBy(*CELL_KEY, "last_cycle").agg(
        F.count("_y").alias("n_cycles"), F.regr_slope("_y", "cycle_id").alias("_slope"),
        F.regr_intercept("_y", "cycle_id").alias("_start"))
    return fit.withColumn("soh_slope", F.when(F.col("n_cycles") > 1, F.col("_slope"))).select(
        *CELL_KEY, "last_cycle", "n_cycles", "soh_slope",
        F.when(F.col("soh_slope") < -1e-9, (end_soh - F.col("_start")) / F.col("soh_slope")).alias("eol_cycle"))


def fade_knee(health: DataFrame, least: int = 3) -> DataFrame:
    """Per cell: the cycle from which its state of health falls faster than before.

    ``health`` has one row per cycle with ``soh``. A cell's last cycle may be
    unfinished and is left out, as are cycles without a value. Every split into
    ``least`` or more cycles on each side is tried, with a straight line
    through either side; running sums from both ends give all lines in one pass. The
    split with the smallest squared error counts, of equal ones (within 1e-9)
    the earliest. Without a split, or if the fade doesn't speed up, the result is null.
    """
    cell = Window.partitionBy(*CELL_KEY)
    used = health.withColumn("_last", F.max("cycle_id").over(cell)).filter("cycle_id < _last and soh is not null")
    onward, back = cell.orderBy("cycle_id"), cell.orderBy(F.desc("cycle_id"))
    sums = [F.regr_count, F.regr_sxx, F.regr_sxy, F.regr_syy]
    line = lambda order: F.struct(*[f("soh", "cycle_id").over(order).alias(f.__name__) for f in sums])
    splits = used.withColumns({"_a": line(onward), "_z": line(back)}).select(
        *CELL_KEY, "cycle_id", "_a", F.lead("_z").over(onward).alias("_b")
    ).filter((F.col("_a.regr_count") >= least) & (F.col("_b.regr_count") >= least))
    error = lambda side: F.col(f"{side}.regr_syy") - F.col(f"{side}.regr_sxy") ** 2 / F.col(f"{side}.regr_sxx")
    slope = lambda side: F.col(f"{side}.regr_sxy") / F.col(f"{side}.regr_sxx")
    best = splits.withColumn("_error", error("_a") + error("_b")).withColumn("_least", F.min("_error").over(cell)).filter(
        F.col("_error") <= F.col("_least") + 1e-9).groupBy(*CELL_KEY).agg(F.min(F.struct(
            F.col("cycle_id").alias("knee_cycle"), slope("_a").alias("slope_before"), slope("_b").alias("slope_after"))).alias("_k"))
    knees = best.filter("_k.slope_after < _k.slope_before - 1e-9").select(*CELL_KEY, "_k.*")
    return health.select(*CELL_KEY).distinct().join(knees, CELL_KEY, "left")


def rated_power(tel: DataFrame, threshold_ma: float = THRESHOLD_MA) -> DataFrame:
    """Peak discharge power per OEM and the fleet-wide peak (the SOP denominator)."""
    per_oem = tel.filter(F.col("current_ma") < -threshold_ma).groupBy("oem").agg(
        F.max("power_w").alias("peak_power_w")
    )
    # One row per OEM: the fleet peak is a window over that small table.
    return per_oem.select("oem", "peak_power_w",
                          F.max("peak_power_w").over(Window.partitionBy()).alias("fleet_peak_power_w"))
