"""The most plausible charge, rest and discharge sequence of each cell.

Single noisy currents should not break a phase, so a sample may be given
another phase than its current suggests, at a cost, if that saves changes of phase.
The cheapest sequence is found day by day: equal neighbours are counted as one
run, and each day is reduced to what its cheapest sequence costs for every first and
last phase. These small tables merge like matrix products along the days of a
cell, which fixes the first and last phase of each day; then the days are
decoded on their own. No task holds more of a cell than a day of its runs or one
table per day.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.config import CELL_KEY, THRESHOLD_MA, materialize
from cellpulse.functions.physics import state_of
from cellpulse.operators.sequence import epoch_seconds

PHASES = ("Charge", "Discharge", "Rest")  # in alphabetical order, which decides between equal costs
MISMATCH, SWITCH = 10, 9
DAY = 86_400
_NO_PATH = (float("inf"), 0)


def _advance(paths: list[tuple], costs: Sequence[float], switch: float) -> tuple[list[tuple], list[int]]:
    """The best paths to each phase of the next run, as (cost, rank), and where they come from.

    Equally cheap paths are compared by their rank, which is their alphabetical order.
    """
    best = []
    for phase, cost in enumerate(costs):
        total, rank, came = min((c + switch * (k != phase), r, k) for k, (c, r) in enumerate(paths))
        best.append((total + cost, (rank, phase), came))
    ranks = sorted(b[1] for b in best)
    return [(total, ranks.index(rank)) for total, rank, _ in best], [came for *_, came in best]


def _run_costs(kinds: Sequence[int], counts: Sequence[int], mismatch: float) -> list[list[float]]:
    """What each phase costs in each run; kind -1 has no current, so any phase is free."""
    return [[0 if kind in (-1, phase) else mismatch * n for phase in range(3)] for kind, n in zip(kinds, counts)]


def _start(first: int, costs: Sequence[float]) -> list[tuple]:
    return [(costs[k], k) if k == first else _NO_PATH for k in range(3)]


def day_table(costs: list[list[float]], switch: float) -> list[tuple]:
    """(cost, rank) of the best path through the runs, for each first phase and then each last one."""
    table = []
    for first in range(3):
        paths = _start(first, costs[0])
        for run in costs[1:]:
            paths, _ = _advance(paths, run, switch)
        table += paths
    return table


def day_ends(tables: list[list[tuple]], switch: float) -> list[tuple[int, int]]:
    """First and last phase of each day in the best sequence over all days."""
    paths, back = None, []
    for table in tables:
        best = []
        for last in range(3):
            options = []
            for first in range(3):
                cost, rank = table[3 * first + last]
                if paths is None:
                    options.append((cost, (0, first, rank), -1, first))
                else:
                    options += [(c + switch * (k != first) + cost, (r, first, rank), k, first) for k, (c, r) in enumerate(paths)]
            best.append(min(options))
        ranks = sorted(b[1] for b in best)
        paths = [(b[0], ranks.index(b[1])) for b in best]
        back.append([(b[2], b[3]) for b in best])
    last, ends = min(range(3), key=lambda k: paths[k]), []
    for day in reversed(back):
        before, first = day[last]
        ends.append((first, last))
        last = before
    return ends[::-1]


def day_phases(costs: list[list[float]], first: int, last: int, switch: float) -> list[int]:
    """The best phase of each run, given the first and the last one."""
    paths, back = _start(first, costs[0]), []
    for run in costs[1:]:
        paths, came = _advance(paths, run, switch)
        back.append(came)
    phases = [last]
    for came in reversed(back):
        phases.append(came[phases[-1]])
    return phases[::-1]


def decode_phases(tel: DataFrame, mismatch: float = MISMATCH, switch: float = SWITCH, threshold_ma: float = THRESHOLD_MA,
                  seconds_per_part: int = DAY) -> DataFrame:
    """Each sample's state by its current, and its phase in the cheapest sequence of its cell.

    A phase costs ``mismatch`` for each sample with a current of another state,
    and ``switch`` for each change from one sample to the next. Of equally cheap
    sequences the first by alphabet counts. Samples are in order of time, file,
    line and current; those without a cell or a time are left out. Repeated
    rows stay, and each costs.
    """
    state = state_of(F.col("current_ma"), threshold_ma)
    kind = F.when(F.col("current_ma").isNull(), -1).otherwise(F.array_position(F.array(*map(F.lit, PHASES)), state) - 1).cast("int")
    day = [*CELL_KEY, "day"]
    order = Window.partitionBy(*day).orderBy("ts", "source_file", "line_no", F.col("current_ma").asc_nulls_last())
    rows = tel.filter(F.col("cell_id").isNotNull() & F.col("ts").isNotNull()).select(
        *CELL_KEY, "source_file", "line_no", "ts", "current_ma", state.alias("state"), kind.alias("kind"),
        F.floor(epoch_seconds(F.col("ts")) / seconds_per_part).alias("day"))
    rows = rows.withColumn("new", F.coalesce(F.col("kind") != F.lag("kind").over(order), F.lit(True)).cast("int"))
    rows = materialize(rows.select(*day, "source_file", "line_no", "state", "kind", F.sum("new").over(
        order.rowsBetween(Window.unboundedPreceding, 0)).alias("run")), "sample-runs")

    runs = rows.groupBy(*day, "run").agg(F.first("kind").alias("kind"), F.count("kind").alias("n"))
    days = materialize(runs.groupBy(*day).agg(F.sort_array(F.collect_list(F.struct("run", "kind", "n"))).alias("runs")).select(
        *day, F.col("runs.kind").alias("kinds"), F.col("runs.n").alias("counts")), "day-runs")

    @F.pandas_udf("array<struct<cost: double, rank: int>>")
    def reduce_day(kinds: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([day_table(_run_costs(k, n, mismatch), switch) for k, n in zip(kinds, counts)])

    @F.pandas_udf("array<struct<first: int, last: int>>")
    def merge_days(tables: pd.Series) -> pd.Series:
        pair = lambda entry: (entry["cost"], entry["rank"])
        return pd.Series([day_ends([[pair(e) for e in table] for table in cell], switch) for cell in tables])

    @F.pandas_udf("array<int>")
    def decode_day(kinds: pd.Series, counts: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([day_phases(_run_costs(k, n, mismatch), a, b, switch)
                          for k, n, a, b in zip(kinds, counts, first, last)])

    tables = days.select(*day, reduce_day("kinds", "counts").alias("table"))
    cells = tables.groupBy(*CELL_KEY).agg(F.sort_array(F.collect_list(F.struct("day", F.col("table.cost").alias("cost"),
                                                                              F.col("table.rank").alias("rank")))).alias("days"))
    whole = F.transform("days", lambda d: F.arrays_zip(d["cost"].alias("cost"), d["rank"].alias("rank")))
    ends = cells.select(*CELL_KEY, F.col("days.day").alias("day"), merge_days(
        whole.cast("array<array<struct<cost: double, rank: int>>>")).alias("end"))
    ends = ends.select(*CELL_KEY, F.inline(F.arrays_zip("day", "end"))).select(*day, "end.first", "end.last")
    found = days.join(ends, day).select(*day, F.posexplode(decode_day("kinds", "counts", "first", "last")).alias("at", "phase"))
    found = found.select(*day, (F.col("at") + 1).cast("long").alias("run"),
                         F.element_at(F.array(*map(F.lit, PHASES)), F.col("phase") + 1).alias("phase"))
    return rows.join(found, [*day, "run"]).select(*CELL_KEY, "source_file", "line_no", "state", "phase")
