"""Raw tester logs: zipped text files to cleaned, aligned export fields.

Archives cannot be split, so each is opened by one task (``binaryFile`` and
``mapInPandas`` with :mod:`zipfile`) and streamed out as lines in batches. Those
in a mounted folder are read from there bit by bit, others are loaded whole.
Everything after that is Spark SQL over the line table.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.config import CYCLER_COLUMNS
from cellpulse.functions.parsing import trim_space

LINE_SCHEMA = "oem string, archive string, member string, line_no bigint, line string"
FILE_KEY = ["oem", "archive", "member"]
LINE_KEY = ["oem", "archive", "member", "line_no"]
BATCH_LINES = 100_000


def _explode_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the text lines of every member of every zip archive, in batches.

    Archives without ``content`` are opened by their path.
    """
    for pdf in batches:
        for oem, path, content in zip(pdf["oem"], pdf["path"], pdf["content"]):
            archive = path.rsplit("/", 1)[-1]
            with zipfile.ZipFile(path.removeprefix("file:") if content is None else io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    for start, lines in _line_batches(zf, info):
                        yield pd.DataFrame({
                            "oem": oem, "archive": archive, "member": info.filename,
                            "line_no": range(start + 1, start + 1 + len(lines)), "line": lines,
                        })


def _line_batches(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[tuple[int, list[str]]]:
    """A member's lines as it is unpacked, up to ``BATCH_LINES`` at once, each batch with how many came before.

    A member without content has one empty line.
    """
    start = 0
    with zf.open(info) as member:
        while True:
            lines = [line.removesuffix(b"\n").removesuffix(b"\r").decode("utf-8", errors="replace")
                     for line in islice(member, BATCH_LINES)]
            if not lines and start:
                return
            yield start, lines or [""]
            start += len(lines)
            if not lines:
                return


def merge_raw_logs(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Concatenate all text logs inside the zip archives of each OEM folder.

    One row per line: ``oem``, ``archive`` (zip file name), ``member`` (file
    inside the zip), ``line_no`` (1-based) and ``line`` without its line
    ending (a trailing carriage return is part of the ending).
    """
    parts = []
    for oem, folder in folders.items():
        archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
                    .option("recursiveFileLookup", "true").load(folder))
        mounted = all(file.startswith("file:") for file in archives.inputFiles())
        content = F.lit(None).cast("binary") if mounted else F.col("content")
        parts.append(archives.select(F.lit(oem).alias("oem"), "path", content.alias("content")))
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    return files.mapInPandas(_explode_archives, LINE_SCHEMA)


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def is_dummy_header(line: Column) -> Column:
    """True for the junk row whose tab-separated, trimmed fields are 0, 1, ..., 11."""
    fields = F.transform(F.split(_strip_cr(line), "\t", -1), trim_space)
    return fields == F.array(*[F.lit(str(i)) for i in range(12)])


def drop_dummy_headers(lines: DataFrame) -> DataFrame:
    """Remove the junk header rows wherever they appear; other lines pass unchanged."""
    return lines.filter(~is_dummy_header(F.col("line")))


def _align(line: Column) -> tuple[Column, Column]:
    """The twelve aligned fields of a line (or null) and the rejection reason (or null)."""
    f = F.split(_strip_cr(line), "\t", -1)
    n = F.size(f)
    dense = F.filter(f, lambda x: x != "")
    kept = (F.when(n == 12, F.transform(f, lambda x: F.when(x != "", x)))
            .when((n > 12) & (F.size(dense) == 12), dense))
    reason = (F.when(n < 12, F.lit("too_few_fields"))
              .when((n > 12) & (F.size(dense) < 12), F.lit("too_few_fields"))
              .when((n > 12) & (F.size(dense) > 12), F.lit("too_many_fields")))
    return kept, reason


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag each raw line as ``header``, ``kept`` or ``rejected`` with its aligned fields."""
    kept, reason = _align(F.col("line"))
    return lines.select(
        *lines.columns,
        F.when(is_dummy_header(F.col("line")), F.lit("header"))
        .when(kept.isNotNull(), F.lit("kept")).otherwise(F.lit("rejected")).alias("_class"),
        kept.alias("_fields"), reason.alias("reason"),
    )


def repair_tab_shift(lines: DataFrame, with_rejected: bool = False):
    """Realign tab-shifted lines into the twelve cycler fields, as text.

    A 12-field line is kept as it is (empty fields become null). From a
    longer line the empty fields are dropped and it is kept if exactly 12
    remain. Other lines are rejected with reason ``too_few_fields`` or
    ``too_many_fields``; with ``with_rejected`` they are returned as a second
    table. Junk header rows are dropped first.
    """
    c = classify_lines(lines).filter(F.col("_class") != "header")
    kept = c.filter(F.col("_class") == "kept").select(
        *LINE_KEY, *[F.get("_fields", i).alias(name) for i, name in enumerate(CYCLER_COLUMNS)]
    )
    if not with_rejected:
        return kept
    rejected = c.filter(F.col("_class") == "rejected").select(*LINE_KEY, "line", "reason")
    return kept, rejected


def reconcile_row_counts(lines: DataFrame, kept: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per raw file: lines = junk headers + kept + rejected, from the actual outputs."""
    totals = lines.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_dummy_header(F.col("line"))).alias("n_headers"),
    )
    k = kept.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("n_kept"))
    r = rejected.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("n_rejected"))
    j = totals.join(k, FILE_KEY, "full").join(r, FILE_KEY, "full")
    z = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("n_lines", "n_headers", "n_kept", "n_rejected")]
    out = j.select(*FILE_KEY, *z)
    return out.withColumn(
        "balanced",
        F.col("n_lines") == F.col("n_headers") + F.col("n_kept") + F.col("n_rejected"),
    )


def require_balanced(recon: DataFrame) -> None:
    """Raise ValueError naming the files whose line counts do not add up."""
    bad = recon.filter(~F.col("balanced")).select(*FILE_KEY).limit(20).collect()
    if bad:
        names = ", ".join(f"{r['archive']}/{r['member']}" for r in bad)
        raise ValueError(f"raw log reconciliation failed for: {names}")
