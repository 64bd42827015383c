"""Whole jobs: ingest, raw-log cleaning, signal identification, OEM comparison,
health estimation and incremental cell metrics.

Each job reads DataFrames or folders, writes its outputs below a folder it
is given, and returns the table the job is about. Intermediate results that
feed several outputs are written once and read back, which also cuts the
lineage before the next stage.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.config import (
    CELL_KEY, CYCLER_COLUMNS, DEFAULT_OEM, FOLDS, SAMPLE_N, SAMPLE_SEED, TELEMETRY_COLUMNS,
)
from cellpulse.operators import model as M
from cellpulse.operators.forest import Forest
from cellpulse.operators.health import charge_features, training_table
from cellpulse.operators.quantiles import exact_percentiles
from cellpulse.operators.reports import box_outliers, box_stats, energy_scatter, parity_table, performance_map
from cellpulse.operators.resistance import cell_metrics
from cellpulse.operators.stats import pearson, telemetry_quality_report
from cellpulse.sources.cycler import load_fleet, load_fleet_csv, type_text_fields
from cellpulse.sources.raw_logs import (
    LINE_KEY, merge_raw_logs, reconcile_row_counts, repair_tab_shift, require_balanced,
)
from cellpulse.sources.sinks import read_metrics_csv, write_metrics_csv, write_table
from cellpulse.functions.physics import energy_proxy_mwh

log = logging.getLogger(__name__)

CV_SCHEMA = ("cv int, soh_mape_pct double, soh_mae double, soh_rmse double, "
             "sop_mape_pct double, sop_mae double, sop_rmse double")
RAW_LINEAGE = ["archive", "member", "raw_line_no"]
# CSV options under which any text field, with commas, quotes or blanks, reads back as it was written.
EXACT_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
PARSE_FAILURE_COLUMNS = ["ts_text", "voltage_mv", "current_ma", "power_w"]


def ingest_telemetry(samples: DataFrame, sources: DataFrame, out_dir: str) -> DataFrame:
    """Parse every configured OEM's export rows and store them partitioned by OEM.

    OEMs listed without rows are skipped with a warning; if none has rows the
    job fails. The table is written with dynamic partition overwrite, so a
    rerun or a restart after a stop replaces each OEM's partition and never
    adds a second copy. Per-OEM parse-failure counts go to ``quality``.
    """
    tel = load_fleet(samples, sources)
    spark = samples.sparkSession
    write_table(tel, f"{out_dir}/telemetry", ["oem"], keep_others=True)
    # The few source names go to the rows: a join by source would put all rows of one into one task.
    quality = telemetry_quality_report(samples.join(F.broadcast(sources.select("oem").distinct()), "oem", "left_semi")).filter(
        F.col("column_name").isin(PARSE_FAILURE_COLUMNS)
    )
    write_table(quality, f"{out_dir}/quality")
    return spark.read.parquet(f"{out_dir}/telemetry").select(*TELEMETRY_COLUMNS)


def raw_telemetry(kept: DataFrame) -> DataFrame:
    """Typed telemetry from aligned raw-log fields; ``source_file`` is the member."""
    t = type_text_fields(kept, LINE_KEY)
    return t.select(
        "oem", F.col("member").alias("source_file"), "line_no",
        *[c for c in TELEMETRY_COLUMNS if c not in ("oem", "source_file", "line_no")],
    )


def raw_logs_cell_metrics(lines: DataFrame) -> DataFrame:
    """Clean raw log lines and compute per-cell capacity and resistance from them."""
    return cell_metrics(raw_telemetry(repair_tab_shift(lines)))


def clean_raw_logs(spark: SparkSession, folders: dict[str, str], out_dir: str) -> DataFrame:
    """Merge zipped raw logs, drop junk headers, repair tab shift and write CSVs per OEM.

    Rejected lines are quarantined with their reason; every raw file must
    reconcile (lines = headers + kept + rejected) or the job fails before
    writing. Each OEM's CSV dataset holds the twelve cycler columns followed
    by the raw lineage (archive, member, line number). Reruns overwrite.
    Returns the written datasets read back and typed.
    """
    lines = merge_raw_logs(spark, folders)
    write_table(lines, f"{out_dir}/_lines")
    lines = spark.read.parquet(f"{out_dir}/_lines")
    kept, rejected = repair_tab_shift(lines, with_rejected=True)
    recon = reconcile_row_counts(lines, kept, rejected)
    write_table(recon, f"{out_dir}/reconciliation")
    require_balanced(spark.read.parquet(f"{out_dir}/reconciliation"))
    write_table(rejected, f"{out_dir}/quarantine")
    before = spark.conf.get(OPEN_WRITERS)
    spark.conf.set(OPEN_WRITERS, "64")  # else each task sorts all its lines by OEM, in memory
    try:
        (kept.select("oem", *CYCLER_COLUMNS, "archive", "member",
                     F.col("line_no").cast("string").alias("raw_line_no"))
         .write.mode("overwrite").partitionBy("oem").options(header=True, partitionOverwriteMode="static", **EXACT_TEXT)
         .csv(f"{out_dir}/csv"))
    finally:
        spark.conf.set(OPEN_WRITERS, before)
    columns = [*CYCLER_COLUMNS, *RAW_LINEAGE, "oem"]
    back = (spark.read.options(header=True, **EXACT_TEXT).schema(", ".join(f"{c} string" for c in columns))
            .csv(f"{out_dir}/csv"))
    return type_text_fields(back, ["oem", *RAW_LINEAGE]).select(
        "oem", "archive", "member", F.col("raw_line_no").cast("bigint").alias("line_no"),
        *[c for c in TELEMETRY_COLUMNS if c not in ("oem", "source_file", "line_no")],
    )


def identify_energy_column(
    tel: DataFrame, out_dir: str, oem: str = DEFAULT_OEM, n: int = SAMPLE_N, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Correlate the unlabelled energy column with capacity x volts for one OEM.

    Fails when the OEM has no rows. Writes the scatter table to
    ``{out_dir}/energy_scatter`` and returns one row: oem, n, r.
    """
    rows = tel.filter(F.col("oem") == oem)
    if rows.limit(1).count() == 0:
        raise ValueError(f"no telemetry rows for {oem}")
    write_table(energy_scatter(tel, oem, n, seed), f"{out_dir}/energy_scatter")
    e = F.col("energy_mwh")
    p = energy_proxy_mwh(F.col("capacity_mah"), F.col("voltage_mv"))
    return rows.groupBy("oem").agg(F.regr_count(e, p).alias("n"), pearson(e, p).alias("r"))


def compare_oems(samples: DataFrame, sources: DataFrame, out_dir: str) -> DataFrame:
    """Measure every configured OEM's cells and write the comparison tables."""
    return compare_telemetry(load_fleet(samples, sources), out_dir)


def compare_csv_exports(spark: SparkSession, folders: dict[str, str], out_dir: str) -> DataFrame:
    """The comparison of :func:`compare_oems`, from one folder of CSV exports per OEM.

    Missing folders are warned about and skipped; if all are missing the job
    fails. Returns the box statistics of capacity and resistance.
    """
    compare_telemetry(load_fleet_csv(spark, folders), out_dir)
    return spark.read.parquet(f"{out_dir}/box_stats")


def compare_telemetry(tel: DataFrame, out_dir: str) -> DataFrame:
    """Write cell metrics, box statistics, outlier cells and performance map of ``tel`` below ``out_dir``.

    Cell metrics are written once and read back; the other tables are
    computed from those rows. Returns the cell metrics.
    """
    spark = tel.sparkSession
    write_table(cell_metrics(tel), f"{out_dir}/cell_metrics")
    cells = spark.read.parquet(f"{out_dir}/cell_metrics")
    write_table(box_stats(cells), f"{out_dir}/box_stats")
    stats = spark.read.parquet(f"{out_dir}/box_stats")
    write_table(box_outliers(cells, stats), f"{out_dir}/box_outliers")
    write_table(performance_map(cells), f"{out_dir}/performance_map")
    return cells.select(*CELL_KEY, "capacity_mah", "dcir_ohm")


def prepare_training(tel: DataFrame, out_dir: str, oem: str = DEFAULT_OEM, k: int = FOLDS) -> DataFrame:
    """Write the OEM's training table, check it can be cross-validated, and
    return its complete rows with folds and feature vectors (read back)."""
    spark = tel.sparkSession
    write_table(training_table(tel.filter(F.col("oem") == oem)), f"{out_dir}/training_table")
    train = spark.read.parquet(f"{out_dir}/training_table")
    check = M.require_trainable(train, oem, k)
    if check["n_incomplete"]:
        log.warning("%d training rows of %s have a null feature or label; left out",
                    check["n_incomplete"], oem)
    write_table(M.check_trainable(train, oem, k), f"{out_dir}/trainable_check")
    return M.training_frame(train, oem, k, M.partitions_for(check["n_rows"]))


def fit_and_save(frame: DataFrame, label: str, out_dir: str, **params) -> Forest:
    """Fit a forest for ``label`` on all rows and save it to ``{out_dir}/model_{label}``."""
    model = M.fit_forest(frame, label, **params)
    model.save(frame, f"{out_dir}/model_{label}")
    return model


def estimate_health(tel: DataFrame, out_dir: str, oem: str = DEFAULT_OEM, k: int = FOLDS,
                    **params) -> DataFrame:
    """Cross-validate SOH and SOP forests for one OEM and refit them on all rows.

    Stops with ValueError when the training table is empty or has fewer
    complete rows than folds. Writes the out-of-fold predictions, the one-row
    metrics CSV (``cv_metrics``), both refitted models and the parity table;
    returns the metrics row read back from the CSV.
    """
    spark = tel.sparkSession
    frame = prepare_training(tel, out_dir, oem, k).cache()
    try:
        write_table(M.out_of_fold_predict(frame, k, **params), f"{out_dir}/oof_predictions")
        oof = spark.read.parquet(f"{out_dir}/oof_predictions")
        write_metrics_csv(M.cv_summary(oof, k), f"{out_dir}/cv_metrics")
        preds = []
        for label in M.TARGETS:
            model = fit_and_save(frame, label, out_dir, **params)
            preds.append(M.predict(model, frame, label))
        in_sample = preds[0].unionByName(preds[1])
        write_table(parity_table(in_sample), f"{out_dir}/parity_table")
    finally:
        frame.unpersist()
    return read_metrics_csv(spark, f"{out_dir}/cv_metrics", CV_SCHEMA)


def grade_intake(tel: DataFrame, lines: DataFrame, out_dir: str, oem: str = DEFAULT_OEM, **params) -> DataFrame:
    """Predict health and power of newly delivered cells from how they charge.

    The forests are fitted on the complete cycles that ``tel`` has of the OEM;
    too few of them raise ValueError. ``lines`` are the raw logs of the
    delivery, of which only the charging samples count. Returns one row per
    charged cycle, written to ``{out_dir}/grades``; a cycle that lacks a
    feature, such as one with a single sample, has null predictions.
    """
    spark = tel.sparkSession
    intake = raw_telemetry(repair_tab_shift(lines.filter(F.col("oem") == oem)))
    write_table(charge_features(intake), f"{out_dir}/charge_features")
    frame = prepare_training(tel, out_dir, oem).cache()
    try:
        graded = M.grade(spark.read.parquet(f"{out_dir}/charge_features"),
                         {label: fit_and_save(frame, label, out_dir, **params) for label in M.TARGETS})
        write_table(graded, f"{out_dir}/grades")
    finally:
        frame.unpersist()
    return spark.read.parquet(f"{out_dir}/grades")


def health_intervals(tel: DataFrame, lines: DataFrame, out_dir: str, oem: str = DEFAULT_OEM, coverage: float = 0.9,
                     k: int = FOLDS, **params) -> DataFrame:
    """Grade newly delivered cells as :func:`grade_intake` does, with a range around each prediction.

    A range holds the true value with a chance of ``coverage``, as far as new
    cells are like the tested ones. Its half width is the error that this share of the
    tested cycles stays below when forests predict them that never saw their
    fold. Ranges are written to ``{out_dir}/intervals``; they are null where the prediction is.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must lie between 0 and 1, not {coverage}")
    spark = tel.sparkSession
    grades = grade_intake(tel, lines, out_dir, oem, **params)
    train = spark.read.parquet(f"{out_dir}/training_table")
    n = M.require_trainable(train, oem, k)["n_rows"]
    frame = M.training_frame(train, oem, k, M.partitions_for(n)).cache()
    try:
        write_table(M.out_of_fold_predict(frame, k, **params), f"{out_dir}/oof_predictions")
    finally:
        frame.unpersist()
    errors = spark.read.parquet(f"{out_dir}/oof_predictions").withColumn("error", F.abs(F.col("actual") - F.col("prediction")))
    # With one more cycle, each place among the errors is equally likely for it.
    place = min(n, math.ceil(coverage * (n + 1)))
    margins = {r["target"]: r["margin"] for r in exact_percentiles(
        errors, ["target"], "error", {"margin": (place - 1) / max(1, n - 1)}).collect()}
    ranges = [c for label in M.TARGETS for c in (
        F.col(f"{label}_pred"), (F.col(f"{label}_pred") - margins[label]).alias(f"{label}_lo"),
        (F.col(f"{label}_pred") + margins[label]).alias(f"{label}_hi"))]
    write_table(grades.select("oem", "cell_id", "cycle_id", *ranges), f"{out_dir}/intervals")
    return spark.read.parquet(f"{out_dir}/intervals")


def feature_importance(tel: DataFrame, out_dir: str, oem: str = DEFAULT_OEM, k: int = FOLDS, seed: int = SAMPLE_SEED,
                       **params) -> DataFrame:
    """Which charging statistics carry the signal for health and power of one OEM's cells.

    Stops with ValueError if there are fewer complete cycles than folds. The
    result is written to ``{out_dir}/importance``.
    """
    spark = tel.sparkSession
    frame = prepare_training(tel, out_dir, oem, k).cache()
    try:
        write_table(M.scramble_features(frame, frame.count(), seed), f"{out_dir}/scrambled")
        write_table(M.feature_importance(frame, spark.read.parquet(f"{out_dir}/scrambled"), k, **params), f"{out_dir}/importance")
    finally:
        frame.unpersist()
    return spark.read.parquet(f"{out_dir}/importance")
