"""Unbroken test sessions of each cell: when it was under test, and where logging stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.config import CELL_KEY
from cellpulse.operators.sequence import epoch_seconds

GAP_MINUTES = 30


def session_parts(tel: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Samples counted by slices of time as long as the gap; samples of one slice always share a session."""
    slice_no = F.floor(epoch_seconds(F.col("ts")) / (60 * gap_minutes))
    return tel.filter(F.col("cell_id").isNotNull() & F.col("ts").isNotNull()).groupBy(*CELL_KEY, slice_no.alias("_slice")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("n_rows")).drop("_slice")


def join_sessions(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join sessions or parts of them that lie no more than the gap apart; they may come in any order and overlap."""
    order = Window.partitionBy(*CELL_KEY).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    new = F.coalesce(F.col("session_start") > reached + gap, F.lit(True)).cast("int")
    return parts.withColumn("_new", new).withColumn("_no", F.sum("_new").over(order)).groupBy(*CELL_KEY, "_no").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_rows").alias("n_rows")).drop("_no")


def test_sessions(tel: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per session of a cell: first and last time and number of samples.

    A session ends where the next sample is more than ``gap_minutes`` later.
    Samples without a cell or a time are left out; repeated ones count each time.
    """
    return join_sessions(session_parts(tel, gap_minutes), gap_minutes)
