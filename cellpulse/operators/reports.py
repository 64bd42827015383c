"""Tables behind the charts: box plots, performance map, parity and scatter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.config import CELL_KEY, SAMPLE_N, SAMPLE_SEED
from cellpulse.operators.quantiles import exact_percentiles
from cellpulse.operators.stats import QUARTILES, signal_correlation
from cellpulse.operators.telemetry import sample_exact

BOX_METRICS = ["capacity_mah", "dcir_ohm"]


def _long_metrics(cells: DataFrame) -> DataFrame:
    return cells.select(*CELL_KEY, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in BOX_METRICS
    ])).alias("_m")).select(*CELL_KEY, "_m.metric", "_m.value").filter(F.col("value").isNotNull())


def box_stats(cells: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Per (OEM, metric) quartiles, whiskers and outlier count of cell metrics.

    Quartiles are exact and linearly interpolated. Each whisker ends at the
    furthest value within ``whisker`` x IQR of the box, never inside it.
    """
    long = _long_metrics(cells)
    q = exact_percentiles(long, ["oem", "metric"], "value", QUARTILES)
    iqr = F.col("q3") - F.col("q1")
    fence_lo, fence_hi = F.col("q1") - whisker * iqr, F.col("q3") + whisker * iqr
    v = F.col("value")
    reach = long.join(q, ["oem", "metric"]).groupBy("oem", "metric").agg(
        F.min(F.when(v >= fence_lo, v)).alias("_lo"),
        F.max(F.when(v <= fence_hi, v)).alias("_hi"),
    )
    box = q.join(reach, ["oem", "metric"]).select(
        "oem", "metric", "n", "q1", "median", "q3",
        F.least(F.col("_lo"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("_hi"), F.col("q3")).alias("whisker_hi"),
    )
    outliers = long.join(box, ["oem", "metric"]).groupBy("oem", "metric").agg(
        F.count_if((v < F.col("whisker_lo")) | (v > F.col("whisker_hi"))).alias("n_outliers")
    )
    return box.join(outliers, ["oem", "metric"]).select(
        "oem", "metric", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"
    )


def box_outliers(cells: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """The cells a box plot draws beyond its whiskers, per OEM and metric."""
    stats = box_stats(cells) if stats is None else stats
    v = F.col("value")
    return _long_metrics(cells).join(stats, ["oem", "metric"]).filter(
        (v < F.col("whisker_lo")) | (v > F.col("whisker_hi"))
    ).select(*CELL_KEY, "metric", "value")


def performance_map(cells: DataFrame) -> DataFrame:
    """One point per cell: resistance against capacity, labelled by OEM."""
    return cells.select(*CELL_KEY, "dcir_ohm", "capacity_mah")


def parity_table(pred: DataFrame) -> DataFrame:
    """Actual against predicted per target, with an identity line over the actual range."""
    span = pred.groupBy("target").agg(F.min("actual").alias("line_min"),
                                      F.max("actual").alias("line_max"))
    return pred.join(span, "target").select(
        "oem", "cell_id", "cycle_id", "target", "actual", "prediction", "line_min", "line_max"
    )


def energy_scatter(tel: DataFrame, oem: str, n: int = SAMPLE_N, seed: int = SAMPLE_SEED) -> DataFrame:
    """Sampled (proxy, energy) points with an identity line and the full-table r.

    ``line_max`` is the largest value on either axis among the sampled
    points; ``r`` is the correlation over all of the OEM's rows.
    """
    pts = sample_exact(tel, oem, n, seed)
    line = pts.groupBy("oem").agg(
        F.greatest(F.max("energy_proxy_mwh"), F.max("energy_mwh")).alias("line_max")
    )
    corr = signal_correlation(tel.filter(F.col("oem") == oem)).filter(
        (F.col("signal") == "energy_mwh") & (F.col("candidate") == "energy_proxy_mwh")
    ).select("oem", "r")
    return pts.join(line, "oem").join(corr, "oem").select(
        "source_file", "line_no", "energy_mwh", "energy_proxy_mwh", "line_max", "r"
    )
