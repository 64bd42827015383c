"""Packs of cells alike in capacity and resistance, for second-life use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.config import CELL_KEY, materialize

PACK_SIZE = 4
SLICES = 100


def rank_by(rows: DataFrame, value: str, name: str, slices: int = SLICES) -> DataFrame:
    """Number each OEM's rows from 0 by ``value``, then cell, without sorting an OEM in one task.

    A sketch cuts the values into slices; rows are put in order within a slice and
    moved on by the counts of the slices before. The cuts don't affect the numbers.
    """
    cuts = materialize(rows.groupBy("oem").agg(
        F.percentile_approx(value, [k / slices for k in range(1, slices)]).alias("_cuts")), "value-cuts")
    placed = rows.join(cuts, "oem").withColumn(
        "_slice", F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))).drop("_cuts")
    earlier = Window.partitionBy("oem").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("oem", "_slice").count().select(
        "oem", "_slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("oem", "_slice").orderBy(value, "cell_id")
    return placed.withColumn("_row", F.row_number().over(within)).join(offsets, ["oem", "_slice"]).withColumn(
        name, F.col("_offset") + F.col("_row") - 1).drop("_slice", "_row", "_offset")


def match_packs(cells: DataFrame, pack_size: int = PACK_SIZE) -> DataFrame:
    """Put each OEM's cells into packs of ``pack_size`` that are alike in capacity and in resistance.

    ``cells`` has one row per cell with capacity_mah and dcir_ohm; cells
    without a capacity are left out. An OEM's cells are cut into bands by capacity, and
    each band is filled into packs by resistance. The number of bands grows with the
    root of the number of cells, so that packs are about as narrow in one as in the other. Packs
    are numbered from 1; cells that don't fill a pack have none.
    """
    known = materialize(cells.filter(F.col("capacity_mah").isNotNull()).select(*CELL_KEY, "capacity_mah", "dcir_ohm"), "pack-cells")
    sizes = materialize(known.groupBy("oem").agg(F.count("*").alias("_n")), "pack-sizes")
    bands = F.greatest(F.lit(1), F.round(F.sqrt(F.col("_n") / (pack_size + 1))))
    width = F.ceil(F.col("_n") / bands / pack_size) * pack_size
    ranked = rank_by(known, "capacity_mah", "_rank").join(sizes, "oem").withColumn("_width", width).withColumn(
        "_band", F.floor(F.col("_rank") / F.col("_width")))
    within = Window.partitionBy("oem", "_band").orderBy("dcir_ohm", "cell_id")
    place = F.col("_band") * F.col("_width") + F.row_number().over(within) - 1
    full = F.col("_n") - F.col("_n") % pack_size
    return ranked.withColumn("_place", place).select(
        *CELL_KEY, "capacity_mah", "dcir_ohm",
        F.when(F.col("_place") < full, F.floor(F.col("_place") / pack_size) + 1).cast("long").alias("pack_no"))
