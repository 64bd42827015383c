"""Writers: per-OEM CSV exports, the one-row metrics CSV and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.config import CYCLER_COLUMNS, TELEMETRY_COLUMNS
from cellpulse.sources.cycler import split_csv_line, type_text_fields
from cellpulse.sources.text import with_line_numbers

UNIFIED_COLUMNS = [c for c in TELEMETRY_COLUMNS if c not in ("source_file", "line_no")]


def write_unified_csv(tel: DataFrame, out_dir: str) -> None:
    """Write telemetry as one CSV dataset per OEM (folder ``oem=<name>``).

    Every file starts with a header line, then the 12 cycler columns in
    export order with ``ts`` as ``dd-mm-yyyy HH:MM:SS`` and nulls as empty
    fields. A rerun replaces the earlier output.
    """
    cols = [F.col(c) for c in CYCLER_COLUMNS if c != "ts_text"]
    day = F.date_format(F.to_date("ts"), "dd-MM-yyyy")
    clock = [F.lpad(part("ts").cast("string"), 2, "0") for part in (F.hour, F.minute, F.second)]
    # Put together from its parts, because formatting a timestamp would apply the session time zone.
    cols.insert(5, F.when(F.col("ts").isNotNull(), F.concat_ws(" ", day, F.concat_ws(":", *clock))).alias("ts_text"))
    (tel.select("oem", *cols).write.mode("overwrite").partitionBy("oem")
     .options(header=True, partitionOverwriteMode="static").csv(out_dir))


def read_unified_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read back a :func:`write_unified_csv` dataset; the OEM comes from the folder."""
    text = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
            .text(out_dir))
    lines = with_line_numbers(text, out_dir)
    body = lines.filter((F.col("line_no") > 1) & (F.trim("value") != ""))
    fields = body.withColumn("_f", split_csv_line(F.col("value"))).filter(F.size("_f") <= 12)
    named = fields.select(
        F.regexp_extract("source_file", r"(^|/)oem=([^/]+)/", 2).alias("oem"),
        *[F.get("_f", i).alias(c) for i, c in enumerate(CYCLER_COLUMNS)],
    )
    return type_text_fields(named, ["oem"]).select(*UNIFIED_COLUMNS)


def write_metrics_csv(summary: DataFrame, out_dir: str) -> None:
    """Overwrite ``out_dir`` with a single CSV file: a header line and the summary rows.

    The summary is one row, so one writer task is enough.
    """
    summary.coalesce(1).write.mode("overwrite").option("header", True).csv(out_dir)


def read_metrics_csv(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Read a metrics CSV written by :func:`write_metrics_csv` with a known schema."""
    return spark.read.option("header", True).schema(schema).csv(out_dir)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, keep_others: bool = False) -> None:
    """Overwrite a Parquet table (optionally partitioned); ``keep_others`` leaves partitions without new rows."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if keep_others else "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
