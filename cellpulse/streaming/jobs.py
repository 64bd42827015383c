"""Streaming ingest, running cell and cycle aggregates, and raw-log cleaning.

Sources are folders of Parquet files that new files land in. Every query
keeps its progress in a checkpoint folder, so a restart continues where the
stop left off. Aggregates run as stateful streaming aggregations in update
mode; their changed rows are merged into versioned Parquet tables by
``foreachBatch`` with a ledger of committed batch ids, so a replayed batch
is applied once. Per-cell resistance depends on every sample's neighbours,
so late rows are handled by recomputing the touched cells over all rows
delivered so far (see :mod:`cellpulse.plans.incremental`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellpulse.config import CELL_KEY, CYCLE_KEY, FEATURE_COLUMNS, RATED_CAPACITY_MAH, RATED_POWER_W, THRESHOLD_MA
from cellpulse.operators.health import _feature_aggs
from cellpulse.operators.sessions import GAP_MINUTES, join_sessions, session_parts
from cellpulse.operators.stats import quality_aggregates, unpivot_quality
from cellpulse.plans.incremental import upsert_cell_metrics
from cellpulse.sources.cycler import parse_telemetry
from cellpulse.sources.raw_logs import FILE_KEY, LINE_KEY, classify_lines
from cellpulse.config import CYCLER_COLUMNS

BUCKETS = 64  # parts of a keyed table


def read_landing(spark: SparkSession, landing: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files that land in the folders matching ``landing``."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(landing)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# --- versioned keyed tables --------------------------------------------------------

def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there; any other fault stops the job."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _paths(ledger: DataFrame | None, store: str, buckets: list[int] | None = None) -> list[str]:
    """Where the newest committed rows of each bucket lie."""
    if ledger is None:
        return []
    newest = ledger.groupBy("bucket").agg(F.max("batch_id").alias("version")).collect()
    return [f"{store}/v={r['version']}/_bucket={r['bucket']}" for r in newest if buckets is None or r["bucket"] in buckets]


def read_versioned(spark: SparkSession, store: str) -> DataFrame:
    """A keyed table as of the last committed batch."""
    paths = _paths(_read(spark, f"{store}/ledger"), store)
    if not paths:
        raise FileNotFoundError(f"nothing committed below {store}")
    return spark.read.parquet(*paths)


def _replace_rows(key: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    return lambda old, fresh: old.join(fresh.select(*key), key, "left_anti").unionByName(fresh)


def merge_updates(updates: DataFrame, batch_id: int, store: str, key: list[str],
                  merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Merge a batch into a keyed table; by default its rows replace those with the same ``key``.

    Rows are kept in ``BUCKETS`` parts by a hash of the key, and only the parts that
    a batch touches are written anew. ``merge`` gets the stored rows of these parts and
    the batch's. A batch id already in the ledger is skipped; the ledger is
    written last, so a stop in between only repeats this batch.
    """
    spark = updates.sparkSession
    ledger = _read(spark, f"{store}/ledger")
    if ledger is not None and ledger.filter(F.col("batch_id") == batch_id).limit(1).count():
        return
    bucket = F.pmod(F.xxhash64(*key), F.lit(BUCKETS)).cast("int")
    updates = updates.persist()
    try:
        buckets = [r[0] for r in updates.select(bucket).distinct().collect()]
        if not buckets and ledger is not None:
            return
        paths = _paths(ledger, store, buckets)
        merged = (merge or _replace_rows(key))(spark.read.parquet(*paths) if paths else updates.limit(0), updates)
        if buckets:
            # One file per part: else each task writes one for every part, and their number grows from batch to batch.
            merged.withColumn("_bucket", bucket).repartition("_bucket").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
                "_bucket").parquet(f"{store}/v={batch_id}")
        else:
            merged.write.mode("overwrite").parquet(f"{store}/v={batch_id}/_bucket=0")
        spark.createDataFrame([(int(batch_id), b) for b in buckets or [0]], "batch_id bigint, bucket int").coalesce(1).write.mode(
            "append").parquet(f"{store}/ledger")
    finally:
        updates.unpersist()


# --- queries -----------------------------------------------------------------------

def stream_ingest_telemetry(spark: SparkSession, landing: str, schema: StructType, out_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse arriving export rows and append them to a table partitioned by OEM.

    The file sink commits each micro-batch once through its metadata log;
    unparseable fields are stored as nulls. Returns the stored table.
    """
    rows = parse_telemetry(read_landing(spark, landing, schema, max_files_per_trigger))
    w = rows.writeStream.format("parquet").partitionBy("oem").option("path", f"{out_dir}/telemetry")
    run_until_caught_up(w, f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/telemetry").select(*rows.columns)


def stream_test_sessions(spark: SparkSession, landing: str, schema: StructType, out_dir: str,
                         max_files_per_trigger: int | None = None, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Unbroken test sessions per cell, kept current as rows arrive.

    No row is too late: each batch is reduced to parts of sessions, which
    are joined with the stored ones, so a late row may extend a session or make one of two.
    """
    tel = parse_telemetry(read_landing(spark, landing, schema, max_files_per_trigger))
    store = f"{out_dir}/table"

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_updates(session_parts(batch, gap_minutes), batch_id, store, CELL_KEY,
                      lambda old, fresh: join_sessions(old.unionByName(fresh), gap_minutes))
    run_until_caught_up(tel.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint")
    return read_versioned(spark, store)


def _aggregate_stream(stream: DataFrame, out_dir: str, key: list[str], finish) -> None:
    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_updates(finish(batch), batch_id, f"{out_dir}/table", key)
    w = stream.writeStream.outputMode("update").foreachBatch(apply)
    run_until_caught_up(w, f"{out_dir}/_checkpoint")


def stream_cell_capacity(spark: SparkSession, landing: str, schema: StructType, out_dir: str,
                         max_files_per_trigger: int | None = None,
                         threshold_ma: float = THRESHOLD_MA) -> DataFrame:
    """Running best discharge capacity per cell; values only grow."""
    tel = parse_telemetry(read_landing(spark, landing, schema, max_files_per_trigger))
    agg = tel.filter(F.col("cell_id").isNotNull() & (F.col("current_ma") < -threshold_ma)) \
        .groupBy(*CELL_KEY).agg(F.max("capacity_mah").alias("capacity_mah"))
    _aggregate_stream(agg, out_dir, CELL_KEY, lambda b: b)
    return read_versioned(spark, f"{out_dir}/table")


def stream_training_rows(spark: SparkSession, landing: str, schema: StructType, out_dir: str,
                         max_files_per_trigger: int | None = None,
                         threshold_ma: float = THRESHOLD_MA) -> DataFrame:
    """Training rows per cycle, revised while the cycle's samples keep arriving."""
    tel = parse_telemetry(read_landing(spark, landing, schema, max_files_per_trigger))
    i = F.col("current_ma")
    chg, dis = i > threshold_ma, i < -threshold_ma
    agg = tel.filter(F.col("cell_id").isNotNull() & F.col("cycle_id").isNotNull() & (chg | dis)) \
        .groupBy(*CYCLE_KEY).agg(
            *_feature_aggs(chg),
            F.max(F.when(dis, F.col("capacity_mah"))).alias("discharge_capacity"),
            F.max(F.when(dis, F.col("power_w"))).alias("peak_power"),
            F.count_if(chg).alias("_n_chg"), F.count_if(dis).alias("_n_dis"),
        )

    def finish(b: DataFrame) -> DataFrame:
        return b.filter((F.col("_n_chg") > 0) & (F.col("_n_dis") > 0)).select(
            *CYCLE_KEY, *FEATURE_COLUMNS, "discharge_capacity", "peak_power",
            (F.col("discharge_capacity") / RATED_CAPACITY_MAH).alias("soh"),
            (F.col("peak_power") / RATED_POWER_W).alias("sop"),
        )
    _aggregate_stream(agg, out_dir, CYCLE_KEY, finish)
    return read_versioned(spark, f"{out_dir}/table")


def stream_quality_counts(spark: SparkSession, landing: str, schema: StructType, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Missing and unparseable field counts per OEM and column, kept current."""
    raw = read_landing(spark, landing, schema, max_files_per_trigger)
    agg = raw.groupBy("oem").agg(*quality_aggregates())
    _aggregate_stream(agg, out_dir, ["oem", "column_name"], unpivot_quality)
    return read_versioned(spark, f"{out_dir}/table")


def stream_cell_metrics(spark: SparkSession, landing: str, schema: StructType, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Cell capacity and resistance over arriving rows, late rows included.

    Each micro-batch is merged with :func:`upsert_cell_metrics`: the cells
    it touches are recomputed over every row delivered so far.
    """
    raw = read_landing(spark, landing, schema, max_files_per_trigger)
    store = f"{out_dir}/store"

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_cell_metrics(spark, batch, f"micro-batch-{batch_id}", store)
    run_until_caught_up(raw.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint")
    from cellpulse.plans.incremental import read_metrics
    return read_metrics(spark, store)


def stream_clean_raw_logs(spark: SparkSession, landing: str, schema: StructType, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop junk headers, realign tab-shifted lines and quarantine the rest as lines arrive.

    Each micro-batch overwrites its own ``batch=<id>`` partition of the kept,
    quarantine and per-file count tables, so a replayed batch counts once.
    Returns the kept lines.
    """
    raw = read_landing(spark, landing, schema, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        c = classify_lines(batch).withColumn("batch", F.lit(int(batch_id)))
        c.persist()
        try:
            kept = c.filter(F.col("_class") == "kept").select(
                *LINE_KEY, *[F.get("_fields", i).alias(n) for i, n in enumerate(CYCLER_COLUMNS)],
                "batch")
            kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out_dir}/kept")
            c.filter(F.col("_class") == "rejected").select(*LINE_KEY, "line", "reason", "batch") \
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("batch").parquet(f"{out_dir}/quarantine")
            c.groupBy(*FILE_KEY, "batch").agg(
                F.count(F.lit(1)).alias("n_lines"),
                F.count_if(F.col("_class") == "header").alias("n_headers"),
                F.count_if(F.col("_class") == "kept").alias("n_kept"),
                F.count_if(F.col("_class") == "rejected").alias("n_rejected"),
            ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out_dir}/counts")
        finally:
            c.unpersist()
    run_until_caught_up(raw.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/kept").drop("batch")


def raw_log_reconciliation(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-file line counts summed over all micro-batches of :func:`stream_clean_raw_logs`."""
    counts = spark.read.parquet(f"{out_dir}/counts")
    s = counts.groupBy(*FILE_KEY).agg(*[F.sum(c).alias(c) for c in
                                        ("n_lines", "n_headers", "n_kept", "n_rejected")])
    return s.withColumn("balanced", F.col("n_lines") == F.col("n_headers") + F.col("n_kept")
                        + F.col("n_rejected"))
