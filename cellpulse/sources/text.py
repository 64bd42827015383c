"""Line numbers for text files read by Spark's splittable text source."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = (1 << 33) - 1  # row index bits of monotonically_increasing_id


def with_line_numbers(text: DataFrame, root: str) -> DataFrame:
    """Add ``source_file`` (path relative to ``root``) and 1-based ``line_no``.

    A file may be split across tasks. Within a split the rows keep file
    order, so the row's index inside its split plus the number of lines in
    the file's earlier splits is its position. Only one small row per split
    is aggregated; the lines themselves are never shuffled.
    """
    base = _path_part(root)
    scanned = text.select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)).alias("_idx"),
    )
    blocks = scanned.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        scanned.join(blocks.select("_path", "_block", "_offset", "_first"), ["_path", "_block"])
        .select(
            "value",
            _relative("_path", base).alias("source_file"),
            (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).alias("line_no"),
        )
    )


def _path_part(root: str) -> str:
    """The path of ``root`` without scheme and authority, without a trailing slash."""
    parsed = urlparse(root)
    path = parsed.path if parsed.scheme else root
    return "/" + path.strip("/")


def _relative(path_col: str, base: str):
    """The part of a file URI column after the folder ``base``."""
    marker = (base + "/").replace("'", "\\'")
    return F.expr(f"substring({path_col}, instr({path_col}, '{marker}') + {len(base) + 1})")
