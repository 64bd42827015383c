"""Ordered per-cell computations that stay parallel for very large cells.

A cell's samples are ordered by time (null times last), then source file,
then line number. Lags, positions and run sums along that order would
normally sort a whole cell in one task, and a single cell may hold
a large share of all rows. Here each cell is cut into buckets of one day;
windows run per (cell, bucket) and a small table
with one row per bucket carries values across bucket edges. Rows are
shuffled once, by (cell, bucket); only bucket summaries travel further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.config import CELL_KEY

SECONDS_PER_BUCKET = 86_400
NULL_TS_LINES_PER_BUCKET = 1_000_000

# The bucket key: a struct whose field order is the bucket order within a
# cell (rows with a time first, by time slice; then null times by file and
# line range). It partitions, joins and orders the buckets.
KEY = "_bk"


# Rows that share time, file and line are put in order by these columns
# (nulls first), so every operator sees the same order.
TIEBREAK = ["record_id", "cycle_id", "current_ma", "voltage_mv"]
ORDER_COLUMNS = ["oem", "cell_id", "ts", "source_file", "line_no", *TIEBREAK]


def _order() -> list[Column]:
    """Sample order within a cell: time ascending with null times last, then file position."""
    return [F.col("ts").asc_nulls_last(), F.col("source_file").asc(), F.col("line_no").asc(),
            *[F.col(c).asc_nulls_first() for c in TIEBREAK]]


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 of a zone-less timestamp."""
    return F.unix_date(F.to_date(ts)).cast("bigint") * 86400 + (
        F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    ).cast("bigint")


def with_buckets(
    tel: DataFrame,
    seconds_per_bucket: int = SECONDS_PER_BUCKET,
    lines_per_bucket: int = NULL_TS_LINES_PER_BUCKET,
) -> DataFrame:
    """Add a bucket key whose order agrees with the cell's sample order.

    A bucket is a fixed slice of time, so it holds no more than a tester can
    log of one cell in that time, however long the cell's history is. Rows
    without a time sort last, bucketed by source file and line range.
    """
    sec = epoch_seconds(F.col("ts"))
    null_ts = F.col("ts").isNull()
    key = F.struct(
        F.when(null_ts, 1).otherwise(0).alias("null_ts"),
        F.when(null_ts, F.lit(0)).otherwise(
            F.floor(sec / seconds_per_bucket)
        ).cast("bigint").alias("slice"),
        F.when(null_ts, F.col("source_file")).otherwise(F.lit("")).alias("file"),
        F.when(null_ts, F.floor(F.col("line_no") / lines_per_bucket)).otherwise(F.lit(0))
        .cast("bigint").alias("lines"),
    )
    return tel.select(*tel.columns, key.alias(KEY))


def _local() -> Window:
    return Window.partitionBy(*CELL_KEY, KEY).orderBy(*_order())


def _across() -> Window:
    return Window.partitionBy(*CELL_KEY).orderBy(KEY)


def with_previous(tel: DataFrame, cols: list[str], prefix: str = "prev_", partitions: int | None = None,
                  **bucket_args) -> DataFrame:
    """Attach the preceding sample's values of ``cols`` within each cell.

    Adds ``{prefix}{c}`` for each column, ``_has_prev`` (false for a cell's
    first sample), ``sample_no`` (1-based position in the cell) and the
    bucket key. Rows must have a non-null ``cell_id`` and the columns
    of ``ORDER_COLUMNS``. ``partitions`` is the number of tasks that the buckets are
    dealt to, by default the session's.
    """
    b = with_buckets(tel, **bucket_args)
    if partitions:
        b = b.repartition(partitions, *CELL_KEY, KEY)
    w = _local()
    local = b.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols],
    )
    # Each bucket's last row, taken from the same window pass (same order as
    # the lags, so repeated rows resolve alike); its row number is the count.
    # It is taken whole: with the same columns on both sides, Spark reads and
    # shuffles the samples once.
    last = local.filter(F.col("_is_last")).select(
        *CELL_KEY, KEY,
        F.col("_rn").alias("_n"),
        F.struct(*[F.col(c) for c in tel.columns if c not in CELL_KEY]).alias("_last"),
    )
    acr = _across()
    seam = last.select(
        *CELL_KEY, KEY,
        F.coalesce(
            F.sum("_n").over(acr.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.lag("_last").over(acr).alias("_prev_last"),
    )
    joined = local.join(seam, [*CELL_KEY, KEY])
    first = F.col("_rn") == 1
    out = joined.select(
        *b.columns,
        *[
            F.when(first, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}")
            for c in cols
        ],
        (~first | F.col("_prev_last").isNotNull()).alias("_has_prev"),
        (F.col("_before") + F.col("_rn")).alias("sample_no"),
    )
    return out


def drop_buckets(df: DataFrame) -> DataFrame:
    """Remove the helper columns added by :func:`with_previous`."""
    return df.drop(KEY, "_has_prev")


def with_run_sums(seq: DataFrame, start: Column, increment: Column) -> DataFrame:
    """Number runs and sum increments within each run along the cell order.

    ``seq`` is the output of :func:`with_previous`. ``start`` marks rows that
    open a run; ``increment`` is each row's contribution. Adds ``run_no``
    (1-based run count within the cell) and ``run_sum`` (sum of increments
    from the run's first row through this row). Runs may cross buckets.
    """
    # ``sample_no`` is unique within a cell and follows the order the lags
    # used, so repeated rows are ordered alike in every evaluation.
    w = Window.partitionBy(*CELL_KEY, KEY).orderBy("sample_no")
    s = seq.select("*", start.cast("int").alias("_start"), increment.alias("_inc"))
    s = s.withColumn(
        "_g", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    wg = Window.partitionBy(*CELL_KEY, KEY, "_g").orderBy("sample_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    s = s.withColumn("_seg", F.sum("_inc").over(wg))
    # The bucket's open run is its last group; summing that group's increments
    # does not depend on how fully repeated rows are ordered among themselves.
    last_g = F.max("_g").over(Window.partitionBy(*CELL_KEY, KEY))
    summ = s.withColumn("_last_g", last_g).groupBy(*CELL_KEY, KEY).agg(
        F.sum("_start").alias("_starts"),
        F.sum(F.when(F.col("_g") == F.col("_last_g"), F.col("_inc"))).alias("_last_seg"),
    )
    acr = _across()
    summ = summ.select(
        "*",
        F.sum(F.when(F.col("_starts") > 0, 1).otherwise(0))
        .over(acr.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_grp"),
        F.coalesce(
            F.sum("_starts").over(acr.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_runs_before"),
    )
    wgrp = Window.partitionBy(*CELL_KEY, "_grp").orderBy(KEY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summ = summ.withColumn("_open_end", F.sum("_last_seg").over(wgrp))
    summ = summ.select(
        *CELL_KEY, KEY, "_runs_before",
        F.coalesce(F.lag("_open_end").over(acr), F.lit(0.0)).alias("_carry"),
    )
    j = s.join(summ, [*CELL_KEY, KEY])
    cont = F.col("_g") == 0
    return j.select(
        *seq.columns,
        (F.col("_runs_before") + F.col("_g")).alias("run_no"),
        F.when(cont, F.col("_carry") + F.col("_seg")).otherwise(F.col("_seg")).alias("run_sum"),
    )
