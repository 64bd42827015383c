"""Physical formulas over telemetry columns (volts, amps, watts, ohms)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellpulse.config import THRESHOLD_MA


def state_of(current_ma: Column, threshold_ma: float = THRESHOLD_MA) -> Column:
    """'Charge' above +threshold, 'Discharge' below -threshold, else 'Rest'.

    Comparisons are strict; exactly +-threshold and a null current are 'Rest'.
    """
    return (
        F.when(current_ma > threshold_ma, F.lit("Charge"))
        .when(current_ma < -threshold_ma, F.lit("Discharge"))
        .otherwise(F.lit("Rest"))
    )


def is_discharge(current_ma: Column, threshold_ma: float = THRESHOLD_MA) -> Column:
    """True below -threshold; a null current gives false, never null."""
    return F.coalesce(current_ma < -threshold_ma, F.lit(False))


def calc_power_w(voltage_mv: Column, current_ma: Column) -> Column:
    """Instantaneous power in W: volts times absolute amps."""
    return (voltage_mv / 1000.0) * F.abs(current_ma / 1000.0)


def energy_proxy_mwh(capacity_mah: Column, voltage_mv: Column) -> Column:
    """Energy proxy in mWh: charge moved in mAh times the cell voltage in V."""
    return capacity_mah * (voltage_mv / 1000.0)


def dcir_parts(prev_v: Column, v: Column, prev_i: Column, i: Column) -> tuple[Column, Column, Column]:
    """Voltage step (V), current step (A) and DC resistance (ohm) of an edge.

    A zero current step gives a null resistance instead of an error.
    """
    dv_v = F.abs(prev_v - v) / 1000.0
    di_a = F.abs(prev_i - i) / 1000.0
    return dv_v, di_a, F.try_divide(dv_v, di_a)
