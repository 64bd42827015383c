"""Capacity retention against each cell's first cycle with a positive capacity."""

from __future__ import annotations

from cellpulse.operators.health import capacity_fade


def test_baseline_skips_empty_first_cycles(spark):
    # Made-up per-cycle targets: cell 1's first cycle logged no capacity,
    # cell 2 has a null-capacity cycle, cell 3 never has a positive capacity,
    # and OEM2 reuses cell id 1.
    rows = [
        ("OEM1", 1, 1, 0.0, 10.0), ("OEM1", 1, 2, 4000.0, 10.0), ("OEM1", 1, 3, 3800.0, 10.0),
        ("OEM1", 2, 5, 4500.0, 11.0), ("OEM1", 2, 6, None, 11.0), ("OEM1", 2, 7, 4050.0, 11.0),
        ("OEM1", 3, 1, None, 9.0), ("OEM1", 3, 2, 0.0, 9.0),
        ("OEM2", 1, 1, 5000.0, 20.0),
    ]
    targets = spark.createDataFrame(
        rows, "oem string, cell_id bigint, cycle_id bigint, discharge_capacity double, "
              "peak_power double")
    got = sorted(tuple(r) for r in capacity_fade(targets).collect())
    assert got == [
        ("OEM1", 1, 1, 0.0, 2, 4000.0, 0.0),
        ("OEM1", 1, 2, 4000.0, 2, 4000.0, 1.0),
        ("OEM1", 1, 3, 3800.0, 2, 4000.0, 0.95),
        ("OEM1", 2, 5, 4500.0, 5, 4500.0, 1.0),
        ("OEM1", 2, 6, None, 5, 4500.0, None),
        ("OEM1", 2, 7, 4050.0, 5, 4500.0, 0.9),
        ("OEM2", 1, 1, 5000.0, 1, 5000.0, 1.0),
    ]
