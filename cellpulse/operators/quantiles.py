"""Exact percentiles per group without holding a group in one task.

``percentile`` keeps every distinct value of a group in memory, which does
not survive a group holding a third of all rows. Instead:

1. Equal values of a group are counted, so repeated ones cost one row.
2. A sketch (``percentile_approx``) cuts each group's values into a few parts,
   with narrow ones around the wanted percentiles, and each part is counted.
   From these exact counts it is known which part holds a wanted position.
3. Only the values of those parts are put in order. For a large group they are
   a few per ten thousand of its values.

The result does not depend on the sketch: if a cut is off, a wider part is put
in order. Rows meet the few figures of their group in ``SPREAD`` tasks, so that
large groups are never gathered in one. Percentiles interpolate linearly between
the values at position ``p * (n - 1)``, like ``percentile`` does.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
SPREAD = 16


def exact_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value: Column | str,
    probs: dict[str, float],
    accuracy: int = ACCURACY,
    spread: int = SPREAD,
) -> DataFrame:
    """Exact linear-interpolated percentiles of ``value`` per group.

    Returns ``group_cols``, ``n`` (non-null values) and one column per entry
    of ``probs`` (name -> probability). Null values are ignored; groups with
    no value are absent.
    """
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(*group_cols, v.cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    points = sorted({min(1.0, max(0.0, p + side * 4 / accuracy)) for p in probs.values() for side in (-1, 1)})
    keys = [*group_cols, "_spot"]

    def everywhere(per_group: DataFrame) -> DataFrame:
        return per_group.withColumn("_spot", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))

    cuts = base.groupBy(*group_cols).agg(F.percentile_approx("_v", points, accuracy).alias("_cuts"))
    counts = base.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_spot", F.pmod(F.xxhash64("_v"), F.lit(spread)).cast("int"))
    part = reduce(add, [(F.col("_v") > F.col("_cuts")[i]).cast("int") for i in range(len(points))])
    placed = counts.join(everywhere(cuts), keys).select(*keys, "_v", "_c", part.alias("_part"))

    # How many values stand before each part, and in the end all of them.
    before = [F.coalesce(F.sum(F.when(F.col("_part") < i, F.col("_c"))), F.lit(0)) for i in range(len(points) + 2)]
    starts = placed.groupBy(*group_cols).agg(F.sum("_c").alias("n"), F.array(*before).alias("_starts"))

    spot = {name: F.lit(p) * (F.col("n") - 1) for name, p in probs.items()}
    ranks = [edge(at) for at in spot.values() for edge in (F.floor, F.ceil)]
    first, after = F.col("_starts")[F.col("_part")], F.col("_starts")[F.col("_part") + 1]
    sought = placed.join(everywhere(starts), keys).filter(reduce(or_, [(k >= first) & (k < after) for k in ranks]))

    order = Window.partitionBy(*group_cols, "_part").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = sought.select(*group_cols, "n", "_v", "_c", (first + F.sum("_c").over(order)).alias("_upto"))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_c")), F.col("_v")))

    found = ranked.groupBy(*group_cols, "n").agg(
        *[value_at(F.floor(at)).alias(f"_low_{name}") for name, at in spot.items()],
        *[value_at(F.ceil(at)).alias(f"_high_{name}") for name, at in spot.items()])
    return found.select(*group_cols, "n", *[
        (F.col(f"_low_{name}") + (F.col(f"_high_{name}") - F.col(f"_low_{name}")) * (at - F.floor(at))).alias(name)
        for name, at in spot.items()])
