"""Cycler exports: typing, per-OEM CSV files and the fleet-wide union."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.config import (
    CYCLER_COLUMNS, ID_COLUMNS, TELEMETRY_COLUMNS, TEXT_NUMBER_COLUMNS, TYPED_NUMBER_COLUMNS,
)
from cellpulse.functions.parsing import parse_day_first_ts, parse_number_text, parse_whole_number
from cellpulse.sources.text import with_line_numbers

log = logging.getLogger(__name__)


def parse_telemetry(samples: DataFrame) -> DataFrame:
    """Type cycler export rows, keeping every row.

    ``ts_text`` becomes a zone-less ``ts``; voltage, current and power text
    become doubles. Text that does not parse becomes null, never NaN, and the
    row stays. Other columns pass through.
    """
    cols = [F.col(c) for c in ("oem", "source_file", "line_no", *ID_COLUMNS)]
    cols.append(parse_day_first_ts("ts_text").alias("ts"))
    cols.append(F.col("test_time_min").cast("double"))
    cols += [parse_number_text(c).alias(c) for c in ("voltage_mv", "current_ma")]
    cols += [F.col(c).cast("double") for c in ("capacity_mah", "energy_mwh")]
    cols.append(parse_number_text("power_w").alias("power_w"))
    return samples.select(*cols)


def type_text_fields(fields: DataFrame, keys: list[str]) -> DataFrame:
    """Type the twelve positional text fields of an export line.

    Ids that are not whole numbers and numbers that do not parse become
    null. ``keys`` are carried in front of the typed columns.
    """
    cols = [F.col(k) for k in keys]
    cols += [parse_whole_number(c).alias(c) for c in ID_COLUMNS]
    cols.append(parse_day_first_ts("ts_text").alias("ts"))
    cols += [
        parse_number_text(c).alias(c)
        for c in ("test_time_min", "voltage_mv", "current_ma", "capacity_mah", "energy_mwh", "power_w")
    ]
    return fields.select(*cols)


def split_csv_line(line: Column) -> Column:
    """Split a comma-separated line into its fields (trailing empties kept).

    A field in double quotes may hold commas; two quotes in it stand for one.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]|"")*"|[^,]*)'), F.lit(1))
    plain = F.transform(quoted, lambda x: F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) > 1),
        F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))
    return F.when(F.contains(line, F.lit('"')), plain).otherwise(F.split(line, ",", -1))


def read_cycler_csv(
    spark: SparkSession, root: str, oem: str | None, with_rejected: bool = False,
    lineage: list[str] | None = None,
) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Read one OEM's cycler CSV export files below ``root``.

    The first line of every file is skipped whatever it holds, the twelve
    positions are named and typed as :func:`parse_telemetry` types them.
    ``source_file`` is the file path relative to ``root`` and ``line_no`` the
    line's 1-based position in its file. Short lines are kept with nulls;
    lines with more than 12 values are rejected (returned separately when
    ``with_rejected``). Blank lines are skipped. A missing path raises
    :class:`FileNotFoundError`.

    With ``oem=None`` the OEM is taken from an ``oem=<name>`` folder in the
    path. ``lineage`` names extra trailing text columns (written after the
    twelve cycler columns) that are returned as they are.
    """
    lineage = lineage or []
    width = 12 + len(lineage)
    try:
        text = (
            spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.csv")
            .text(root)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(root) from exc
        raise
    lines = with_line_numbers(text, root)
    body = lines.filter((F.col("line_no") > 1) & (F.trim("value") != ""))
    fields = body.withColumn("fields", split_csv_line(F.col("value")))
    n = F.size("fields")
    oem_col = (F.lit(oem) if oem is not None
               else F.regexp_extract("source_file", r"(^|/)oem=([^/]+)/", 2)).alias("oem")
    kept = fields.filter(n <= width).select(
        oem_col, "source_file", "line_no",
        *[F.get("fields", i).alias(c) for i, c in enumerate([*CYCLER_COLUMNS, *lineage])],
    )
    typed = type_text_fields(kept, ["oem", "source_file", "line_no", *lineage]).select(
        *TELEMETRY_COLUMNS, *lineage
    )
    if not with_rejected:
        return typed
    rejected = fields.filter(n > width).select(
        oem_col, "source_file", "line_no", F.col("value").alias("line"),
        F.lit("too_many_fields").alias("reason"),
    )
    return typed, rejected


def union_sources(parts: list[DataFrame]) -> DataFrame:
    """Append per-OEM telemetry tables, matching columns by name, keeping duplicates."""
    if not parts:
        raise ValueError("no telemetry tables to append")
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_fleet_csv(spark: SparkSession, sources: dict[str, str]) -> DataFrame:
    """Read and label each OEM's CSV export folder and append them.

    A missing folder is reported with a warning and skipped; if every
    folder is missing a :class:`FileNotFoundError` is raised.
    """
    parts = []
    for oem, path in sources.items():
        try:
            parts.append(read_cycler_csv(spark, path, oem))
        except FileNotFoundError:
            log.warning("cycler export of %s not found at %s; skipped", oem, path)
    if not parts:
        raise FileNotFoundError("none of the configured OEM sources exists")
    return union_sources(parts)


def present_sources(samples: DataFrame, sources: DataFrame) -> tuple[list[str], list[str]]:
    """Split the configured OEMs into those with export rows and those without.

    Only the distinct OEM labels (one per configured source) reach the driver.
    """
    have = samples.select("oem").distinct()
    flagged = sources.select("oem").distinct().join(
        have.withColumn("_present", F.lit(True)), "oem", "left"
    )
    rows = flagged.collect()
    present = sorted(r["oem"] for r in rows if r["_present"])
    missing = sorted(r["oem"] for r in rows if not r["_present"])
    return present, missing


def load_fleet(samples: DataFrame, sources: DataFrame) -> DataFrame:
    """Parse and label the export rows of every configured OEM source.

    Sources without any rows are reported with a warning naming each and
    contribute nothing; if no configured source has rows a ValueError is
    raised rather than returning an empty table. Rows of OEMs that are not
    configured are left out.
    """
    present, missing = present_sources(samples, sources)
    for oem in missing:
        log.warning("OEM source %s has no cycler export rows; skipped", oem)
    if not present:
        raise ValueError("no configured OEM source has any cycler export rows")
    return parse_telemetry(samples.filter(F.col("oem").isin(present)))
