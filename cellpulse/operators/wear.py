"""How often and how deeply cells were cycled, counted by the rainflow method.

The charge level of a cell is followed through its whole history, but no task
holds more of a cell than a day of its rows, or a short summary of each day. A
day moves the level by a sum and keeps it between two limits, whatever it was before, so
the levels at which days begin follow from three numbers a day. Within a day
closed cycles are counted at once; only the turning points of open ones are left, and
these are joined along the days and counted in the same way.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.config import CELL_KEY, RATED_CAPACITY_MAH, THRESHOLD_MA, materialize
from cellpulse.operators.sequence import epoch_seconds

UNITS = 100  # per mAh; levels are whole numbers, so that sums are exact


def level_moves(mah: np.ndarray, cycle: np.ndarray, up: np.ndarray, before: dict | None) -> list[int]:
    """By how much the rows of a day raise or lower the level, those of one direction in a row added up."""
    move = mah.copy()
    same = (cycle[1:] == cycle[:-1]) & (up[1:] == up[:-1]) & (mah[1:] >= mah[:-1])
    move[1:] -= np.where(same, mah[:-1], 0)
    if before is not None and (before["cycle"], before["up"]) == (cycle[0], up[0]) and mah[0] >= before["mah"]:
        move[0] -= before["mah"]
    move = np.where(up, move, -move)
    move = move[move != 0]
    starts = np.flatnonzero(np.r_[True, (move[1:] > 0) != (move[:-1] > 0)][:len(move)])
    return np.add.reduceat(move, starts).tolist() if len(starts) else []


def overall_move(moves: Iterable[int], full: int) -> tuple[int, int, int]:
    """What all moves do to any level: add the first number, then keep it between the other two."""
    total, low, high = 0, 0, full
    for move in moves:
        total, low, high = total + move, min(full, max(0, low + move)), min(full, max(0, high + move))
    return total, low, high


def count_closed(levels: Iterable[int]) -> tuple[list[int], list[int]]:
    """Turning points of open cycles that are left, and the ranges of the closed ones."""
    points, closed = [], []
    for level in levels:
        if points and level == points[-1]:
            continue
        if len(points) > 1 and (level > points[-1]) == (points[-1] > points[-2]):
            points.pop()  # the direction did not turn there
        points.append(level)
        while len(points) > 3:
            a, b, c, d = points[-4:]
            if abs(b - c) > min(abs(a - b), abs(c - d)):
                break
            closed.append(abs(b - c))
            points[-3:-1] = []
    return points, closed


def _by_depth(closed: Iterable[int], halves: Iterable[int], full: int) -> list[dict]:
    counts = Counter()
    for ranges, weight in ((closed, 1.0), (halves, 0.5)):
        for size in ranges:
            counts[10 * size // full * 10] += weight
    return [{"depth_pct": depth, "n": n} for depth, n in counts.items()]


def count_depth_cycles(tel: DataFrame, rated_capacity_mah: float = RATED_CAPACITY_MAH, threshold_ma: float = THRESHOLD_MA,
                       seconds_per_part: int = 86_400) -> DataFrame:
    """Charge cycles of each cell by depth, in tens of percent of the rated capacity; partial swings count, too.

    Only charge and discharge rows count that have a cell, a cycle, a time and a
    capacity (rounded to 0.01 mAh), in order of time, capacity, current and cycle. The
    level starts at 0 and stays between 0 and the rated capacity. A row moves it by its
    capacity, less that of the row before if cycle and direction are the
    same and the capacity hasn't fallen. A swing within a larger one is a whole
    cycle; what is left open at the end counts half. A cell whose level never moves has no row.
    """
    full = round(rated_capacity_mah * UNITS)
    day = [*CELL_KEY, "day"]
    known = reduce(and_, [F.col(c).isNotNull() for c in ("cell_id", "cycle_id", "ts", "capacity_mah")])
    rows = tel.filter((F.abs("current_ma") > threshold_ma) & known).select(
        *CELL_KEY, F.floor(epoch_seconds(F.col("ts")) / seconds_per_part).alias("day"), F.struct(
            "ts", F.round(F.col("capacity_mah") * UNITS).cast("long").alias("mah"), "current_ma", "cycle_id").alias("row"))
    days = rows.groupBy(*day).agg(F.sort_array(F.collect_list("row")).alias("rows"))
    days = materialize(days.select(*day, F.col("rows.mah").alias("mah"), F.col("rows.cycle_id").alias("cycle"),
                                   F.transform("rows", lambda r: r["current_ma"] > 0).alias("up")), "day-rows")
    end = F.struct(*[F.element_at(c, -1).alias(c) for c in ("mah", "cycle", "up")]).alias("end")
    ends = days.select(*day, end).select(
        *day, F.lag("end").over(Window.partitionBy(*CELL_KEY).orderBy("day")).alias("before"))

    @F.pandas_udf("struct<moves: array<long>, total: long, low: long, high: long>")
    def summarise(mah: pd.Series, cycle: pd.Series, up: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        known = before.to_dict("records")
        moves = [level_moves(m, c, u, None if pd.isna(b["mah"]) else b) for m, c, u, b in zip(mah, cycle, up, known)]
        return pd.DataFrame([(m, *overall_move(m, full)) for m in moves], columns=["moves", "total", "low", "high"])

    @F.pandas_udf("array<long>")
    def begin(total: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
        found = []
        for cell in zip(total, low, high):
            levels = [0]
            for t, a, b in zip(*cell):
                levels.append(int(min(b, max(a, levels[-1] + t))))
            found.append(levels[:-1])
        return pd.Series(found)

    @F.pandas_udf("struct<open: array<long>, closed: array<struct<depth_pct: int, n: double>>>")
    def count_day(level: pd.Series, moves: pd.Series) -> pd.DataFrame:
        found = []
        for at, steps in zip(level, moves):
            levels = [int(at)]
            for step in steps:
                levels.append(int(min(full, max(0, levels[-1] + step))))
            left, closed = count_closed(levels)
            found.append((left, _by_depth(closed, (), full)))
        return pd.DataFrame(found, columns=["open", "closed"])

    @F.pandas_udf("array<struct<depth_pct: int, n: double>>")
    def count_rest(days_open: pd.Series) -> pd.Series:
        found = []
        for cell in days_open:
            left, closed = count_closed(int(level) for part in cell for level in part)
            found.append(_by_depth(closed, np.abs(np.diff(left)).tolist(), full))
        return pd.Series(found)

    moved = materialize(days.join(ends, day).select(*day, summarise("mah", "cycle", "up", "before").alias("s"))
                        .select(*day, "s.*"), "level-moves")
    cells = moved.groupBy(*CELL_KEY).agg(F.sort_array(F.collect_list(F.struct("day", "total", "low", "high"))).alias("d"))
    levels = cells.select(*CELL_KEY, F.inline(F.arrays_zip(
        F.col("d.day").alias("day"), begin("d.total", "d.low", "d.high").alias("level"))))
    counted = materialize(moved.join(levels, day).select(*day, count_day("level", "moves").alias("c")).select(*day, "c.*"), "day-cycles")
    rest = counted.groupBy(*CELL_KEY).agg(F.sort_array(F.collect_list(F.struct("day", "open"))).alias("d")).select(
        *CELL_KEY, F.inline(count_rest("d.open")))
    return counted.select(*CELL_KEY, F.inline("closed")).unionByName(rest).groupBy(*CELL_KEY, "depth_pct").agg(
        F.sum("n").alias("n_cycles"))
