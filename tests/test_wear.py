"""Cycle counts by depth equal the one-pass method over whole cells, for any length of the parts."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from cellpulse.operators.wear import count_depth_cycles
from cellpulse.plans import queries as Q

SCHEMA = "oem string, cell_id long, cycle_id long, ts timestamp_ntz, current_ma double, capacity_mah double"


def _plain(rows):
    """All rows of one cell at once; inner ranges are sought anywhere, not only at the end."""
    level, levels, before = 0, [0], None
    for _, mah, current, cycle in sorted(rows):
        up = current > 0
        move = mah - (before[0] if before and before[1:] == (cycle, up) and mah >= before[0] else 0)
        level = min(480_000, max(0, level + (move if up else -move)))
        levels.append(level)
        before = mah, cycle, up
    points = [levels[0]]
    for k in range(1, len(levels)):
        if levels[k] != points[-1]:
            if len(points) > 1 and (levels[k] - points[-1]) * (points[-1] - points[-2]) > 0:
                points.pop()
            points.append(levels[k])
    counts = Counter()
    while True:
        ranges = [abs(a - b) for a, b in zip(points, points[1:])]
        inner = next((k for k in range(1, len(ranges) - 1) if ranges[k] <= min(ranges[k - 1], ranges[k + 1])), None)
        if inner is None:
            break
        counts[ranges[inner] * 10 // 480_000 * 10] += 1
        del points[inner:inner + 2]
    for r in ranges:
        counts[r * 10 // 480_000 * 10] += 0.5
    return dict(counts)


def _compare(tel, **options):
    cells = {}
    for r in tel.select("oem", "cell_id", "ts", "capacity_mah", "current_ma", "cycle_id").collect():
        if None not in tuple(r) and abs(r["current_ma"]) > 50:
            cells.setdefault(tuple(r[:2]), []).append((r["ts"], round(r["capacity_mah"] * 100), *r[4:]))
    got = {}
    for r in count_depth_cycles(tel, **options).collect():
        got.setdefault((r["oem"], r["cell_id"]), {})[r["depth_pct"]] = r["n_cycles"]
    assert got == {cell: counts for cell, rows in cells.items() if (counts := _plain(rows))}
    return got


@pytest.mark.parametrize("hours", [1, 24, 10**5])
def test_equals_one_pass(spark, hours):
    rng = random.Random(2)
    rows = [("OEM1", 99, 1, dt.datetime(2024, 1, 1), -100.0, 50.0), ("OEM1", None, 1, None, 100.0, None)]
    for cell in range(40):
        for k in range(rng.randrange(1, 150)):
            rows.append(("OEM1", cell, rng.choice([k // 9, k // 9, None]), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=30 * (k // 2)),
                         rng.choice([-1, 1]) * rng.choice([20.0, 100.0, 900.0]), rng.choice([0.0, 480.0, 1000.0, 4800.0, 33.33])))
    got = _compare(spark.createDataFrame(rows + rows[:50], SCHEMA), seconds_per_part=hours * 3600)
    assert ("OEM1", 99) not in got and len(got) > 30


def test_given_tables(spark, tables):
    assert _compare(Q.parse_telemetry_query(spark, os.path.join(tables, "odd")))
