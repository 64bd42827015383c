"""Decoded phases equal a plain search over whole cells, for any length of the parts."""

from __future__ import annotations

import datetime as dt
import random
from itertools import product

import pytest

from cellpulse.operators.phases import PHASES, decode_phases

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "oem string, cell_id long, source_file string, line_no long, ts timestamp_ntz, current_ma double"
STATE = {100.0: "Charge", -100.0: "Discharge", 0.0: "Rest", None: None}


def _plain(currents, switch):
    """The cheapest sequence, row by row; equal costs are settled by comparing the sequences themselves."""
    best = {p: (0, ()) for p in PHASES}
    for k, current in enumerate(currents):
        here = {p: 10 * (current is not None and STATE[current] != p) for p in PHASES}
        best = {p: min((c + here[p] + switch * (k > 0 and seq[-1] != p), (*seq, p)) for c, seq in best.values()) for p in PHASES}
    return min(best.values())[1]


def _table(spark, cells):
    rows = [("OEM1", cell, "f", k, T0 + dt.timedelta(hours=k), current) for cell, currents in enumerate(cells)
            for k, current in enumerate(currents)]
    return spark.createDataFrame(rows + [("OEM1", None, "f", 1, T0, 0.0), ("OEM1", 1, "f", 9999, None, 0.0)], SCHEMA)


@pytest.mark.parametrize("seconds,switch", [(3600, 9), (5 * 3600, 9), (86_400, 15), (10**9, 10)])
def test_equals_plain_search(spark, seconds, switch):
    rng = random.Random(switch)
    cells = [[c for _ in range(rng.randrange(1, 12)) for c in [rng.choice(list(STATE))] * rng.choice([1, 1, 2, 5])] for _ in range(60)]
    cells += [list(c) for c in product(STATE, repeat=3)]
    got = {}
    for r in decode_phases(_table(spark, cells), switch=switch, seconds_per_part=seconds).orderBy("line_no").collect():
        got.setdefault(r["cell_id"], []).append(r["phase"])
    assert {k: tuple(v) for k, v in got.items()} == {k: _plain(c, switch) for k, c in enumerate(cells)}


def test_examples_and_repeated_rows(spark):
    tel = _table(spark, [[0.0, -100.0, 0.0], [100.0, 0.0, -100.0], [100.0, None, -100.0]])
    got = decode_phases(tel).orderBy("cell_id", "line_no").collect()
    assert [r["phase"] for r in got] == ["Rest"] * 3 + ["Charge", "Rest", "Discharge"] + ["Charge", "Charge", "Discharge"]
    twice = decode_phases(tel.unionByName(tel)).filter("cell_id = 0")
    assert sorted(r["phase"] for r in twice.collect()) == ["Discharge"] * 2 + ["Rest"] * 4
    assert decode_phases(tel.limit(0)).count() == 0
