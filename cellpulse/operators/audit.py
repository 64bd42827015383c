"""Audits of the export files: late lines, repeated records and rows in the wrong file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.config import CELL_KEY, CYCLER_COLUMNS
from cellpulse.operators.sequence import epoch_seconds

FILE_KEY = ["oem", "source_file"]
LINES_PER_PART = 100_000


def late_lines_report(tel: DataFrame, lines_per_part: int = LINES_PER_PART) -> DataFrame:
    """Per export file: its lines, how many are earlier than a line before them, and by how many seconds at most.

    Rows without a time are never late; rows that share a line number don't
    precede each other. A file is read in parts of ``lines_per_part`` lines,
    so that a large file is spread over many tasks.
    """
    part = [*FILE_KEY, "_part"]
    lines = tel.select(*FILE_KEY, "line_no", "ts", F.floor(F.col("line_no") / lines_per_part).alias("_part"))
    before = Window.partitionBy(*FILE_KEY).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    latest = lines.groupBy(*part).agg(F.max("ts").alias("_latest")).select(
        *part, F.max("_latest").over(before).alias("_carried"))
    within = Window.partitionBy(*part).orderBy("line_no").rangeBetween(Window.unboundedPreceding, -1)
    late = lines.withColumn("_here", F.max("ts").over(within)).join(latest, part).withColumn(
        "_late_s", epoch_seconds(F.greatest("_here", "_carried")) - epoch_seconds(F.col("ts")))
    return late.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_late_s") > 0).alias("n_late"),
        F.greatest(F.lit(0).cast("bigint"), F.max("_late_s")).alias("max_late_s"),
    )


def duplicate_records(samples: DataFrame) -> DataFrame:
    """Records of a cell that were logged more than once with identical values, and the lines they stand on.

    Values are compared as logged; null equals null. One row per set of copies
    and line: ``n_on_line`` copies there, ``n_copies`` in the whole set. Rows
    without a cell or record id are left out.
    """
    known = samples.filter(F.col("cell_id").isNotNull() & F.col("record_id").isNotNull())
    lines = known.groupBy(F.struct("oem", *CYCLER_COLUMNS).alias("_copy"), "source_file", "line_no").agg(
        F.count(F.lit(1)).alias("n_on_line"))
    sets = lines.groupBy("_copy").agg(F.sum("n_on_line").alias("n_copies")).filter("n_copies > 1")
    return lines.join(sets, "_copy").select(
        "_copy.oem", "_copy.cell_id", "_copy.record_id", "source_file", "line_no", "n_on_line", "n_copies")


def cross_file_rows(samples: DataFrame, times: int = 10) -> DataFrame:
    """Rows in a file that holds few of their cell's rows, with the file that holds most of them.

    A row counts as misplaced if ``home_file`` has more than ``times`` as many
    rows of the cell as the row's own file. Of files with equally many rows
    the first by name is the home. Rows without a cell are left out.
    """
    known = samples.filter(F.col("cell_id").isNotNull())
    held = known.groupBy(*CELL_KEY, "source_file").agg(F.count(F.lit(1)).alias("_n"))
    home = held.groupBy(*CELL_KEY).agg(F.min(F.struct((-F.col("_n")).alias("less"), "source_file")).alias("_home"))
    strays = held.join(home, CELL_KEY).filter(F.col("_n") * times < -F.col("_home.less")).select(
        *CELL_KEY, "source_file", F.col("_home.source_file").alias("home_file"))
    return known.join(strays, [*CELL_KEY, "source_file"]).select(
        *CELL_KEY, "record_id", "source_file", "line_no", "home_file")
