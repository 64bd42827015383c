"""Every query with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from cellpulse.plans import queries as Q
from cellpulse.plans.reference_sql import reference_queries
from compare import assert_same_rows

SLOW = {"mean_baseline_oof", "regression_metrics"}


def _query(name):
    return getattr(Q, f"{name}_query", None) or getattr(Q, name)


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_sf001(spark, tables, name):
    d = os.path.join(tables, "sf0.01")
    assert_same_rows(_query(name)(spark, d), reference_queries()[name], d)


ODD = ["parse_telemetry", "capacity_fade", "previous_sample", "integrate_energy", "order_samples",
       "cell_metrics", "training_table", "telemetry_quality_report", "fleet_inventory",
       "repair_tab_shift", "reconcile_row_counts", "raw_logs_cell_metrics", "box_stats",
       "signal_correlation", "dcir_growth", "cycle_efficiency", "late_lines_report", "duplicate_records",
       "cross_file_rows", "energy_capacity_ratio", "charge_phases", "forecast_end_of_life",
       "charge_curve_peaks", "resistance_since_charge", "fade_knee"]
