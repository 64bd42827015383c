"""DC internal resistance from rest-to-discharge edges, and cell capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.config import CELL_KEY, CYCLE_KEY, MAX_OHM, MIN_OHM, REST_MA, THRESHOLD_MA, materialize
from cellpulse.functions.physics import dcir_parts
from cellpulse.operators.quantiles import exact_percentiles
from cellpulse.operators.sequence import KEY, ORDER_COLUMNS, epoch_seconds, with_previous

EDGE_COLUMNS = ["oem", "cell_id", "cycle_id", "source_file", "line_no", "ts",
                "prev_current_ma", "prev_voltage_mv", "current_ma", "voltage_mv"]


def detect_transitions(
    tel: DataFrame, rest_ma: float = REST_MA, threshold_ma: float = THRESHOLD_MA
) -> DataFrame:
    """Discharge samples whose preceding sample of the cell drew under ``rest_ma``.

    The predecessor is taken over all of the cell's samples before any
    filtering, across cycle and step boundaries, with no limit on the gap.
    """
    base = tel.filter(F.col("cell_id").isNotNull()).select(*ORDER_COLUMNS)
    seq = with_previous(base, ["current_ma", "voltage_mv"])
    edges = seq.filter(
        (F.col("current_ma") < -threshold_ma) & (F.abs(F.col("prev_current_ma")) < rest_ma)
    )
    return edges.select(*EDGE_COLUMNS)


def transition_dcir(edges: DataFrame) -> DataFrame:
    """Add the voltage step, current step and Ohm's-law resistance of each edge."""
    dv, di, r = dcir_parts(F.col("prev_voltage_mv"), F.col("voltage_mv"),
                           F.col("prev_current_ma"), F.col("current_ma"))
    return edges.select(*EDGE_COLUMNS, dv.alias("dv_v"), di.alias("di_a"), r.alias("dcir_ohm"))


def filter_valid_dcir(edges: DataFrame, min_ohm: float = MIN_OHM, max_ohm: float = MAX_OHM) -> DataFrame:
    """Keep edges with ``min_ohm < dcir_ohm < max_ohm`` (both strict)."""
    r = F.col("dcir_ohm")
    return edges.filter((r > min_ohm) & (r < max_ohm))


def cell_dcir(valid: DataFrame) -> DataFrame:
    """Each cell's exact median resistance over its valid edges, and their count."""
    med = exact_percentiles(valid, CELL_KEY, "dcir_ohm", {"dcir_ohm": 0.5})
    return med.select(*CELL_KEY, F.col("n").alias("n_edges"), "dcir_ohm")


def dcir_growth(valid: DataFrame) -> DataFrame:
    """Median resistance of each cell in each cycle, and relative to the cell's first measured cycle.

    Edges without a cycle id are left out.
    """
    medians = exact_percentiles(valid.filter(F.col("cycle_id").isNotNull()), CYCLE_KEY, "dcir_ohm", {"dcir_ohm": 0.5})
    medians = materialize(medians, "cycle_resistance")
    first = medians.groupBy(*CELL_KEY).agg(F.min_by("dcir_ohm", "cycle_id").alias("_first"))
    return medians.join(first, CELL_KEY).select(
        *CYCLE_KEY, F.col("n").alias("n_edges"), "dcir_ohm", (F.col("dcir_ohm") / F.col("_first")).alias("growth"))


def cell_capacity(tel: DataFrame, threshold_ma: float = THRESHOLD_MA) -> DataFrame:
    """Each cell's largest capacity reading on any discharge sample (its best cycle)."""
    d = tel.filter(F.col("cell_id").isNotNull() & (F.col("current_ma") < -threshold_ma))
    return d.groupBy(*CELL_KEY).agg(F.max("capacity_mah").alias("capacity_mah"))


def valid_edges(tel: DataFrame, rest_ma: float = REST_MA, threshold_ma: float = THRESHOLD_MA,
                min_ohm: float = MIN_OHM, max_ohm: float = MAX_OHM) -> DataFrame:
    """Edges of ``tel`` with a plausible resistance."""
    return filter_valid_dcir(transition_dcir(detect_transitions(tel, rest_ma, threshold_ma)),
                             min_ohm, max_ohm)


def cell_metrics(tel: DataFrame, rest_ma: float = REST_MA, threshold_ma: float = THRESHOLD_MA,
                 min_ohm: float = MIN_OHM, max_ohm: float = MAX_OHM) -> DataFrame:
    """Per-cell capacity and median resistance; cells lacking either drop out.

    One pass over the samples finds both the edges and, for each part of a cell's
    history, the discharge rows with the largest capacity. These few rows
    are written once below the checkpoint root, since the exact median reads them three times.
    """
    base = tel.filter(F.col("cell_id").isNotNull()).select(*ORDER_COLUMNS, "capacity_mah")
    discharge = F.col("current_ma") < -threshold_ma
    top = F.max(F.when(discharge, F.col("capacity_mah"))).over(Window.partitionBy(*CELL_KEY, KEY))
    seen = with_previous(base, ["current_ma", "voltage_mv"]).withColumns({
        "_edge": F.coalesce(F.abs(F.col("prev_current_ma")) < rest_ma, F.lit(False)), "_top": top})
    telling = materialize(seen.filter(discharge & (F.col("_edge") | (F.col("capacity_mah") == F.col("_top")))).select(
        *EDGE_COLUMNS, "capacity_mah", "_edge"), "edges-and-capacity")
    cap = telling.groupBy(*CELL_KEY).agg(F.max("capacity_mah").alias("capacity_mah"))
    valid = filter_valid_dcir(transition_dcir(telling.filter("_edge")), min_ohm, max_ohm)
    return cap.join(cell_dcir(valid).drop("n_edges"), CELL_KEY).select(*CELL_KEY, "capacity_mah", "dcir_ohm")


def resistance_since_charge(tel: DataFrame, valid: DataFrame, threshold_ma: float = THRESHOLD_MA,
                            seconds_per_part: int = 86_400) -> DataFrame:
    """Each valid edge that has a time, with what the cell's last charge row before it says.

    ``valid`` are the edges of :func:`valid_edges`. Charge rows need a current
    above the threshold, a capacity above 0 and a time. The last one is that with
    the largest time not after the edge's, then capacity, then voltage; without
    one its four columns are null. Repeated edges stay.

    Edges and charge rows of a cell are put in order within a day only. Of each day
    its last charge row is carried on to later edges, so no task sorts a whole cell.
    """
    # Never null, so that joining by it filters neither side and both share one shuffle.
    part = F.coalesce(F.floor(epoch_seconds(F.col("ts")) / seconds_per_part), F.lit(0).cast("bigint")).alias("part")
    said = F.struct(F.col("ts").alias("charge_ts"), F.col("capacity_mah").alias("charge_mah"),
                    F.col("voltage_mv").alias("charge_mv"))
    charges = tel.filter(
        F.col("cell_id").isNotNull() & F.col("ts").isNotNull() & (F.col("current_ma") > threshold_ma) & (F.col("capacity_mah") > 0)
    ).select(*CELL_KEY, part, "ts", said.alias("charge"))
    kept = ["cycle_id", "source_file", "line_no", "dcir_ohm"]
    edges = valid.filter(F.col("ts").isNotNull()).select(*CELL_KEY, part, "ts", F.struct(*kept).alias("edge"))

    within = Window.partitionBy(*CELL_KEY, "part").orderBy("ts", F.col("edge").isNotNull(), "charge")
    both = charges.unionByName(edges, allowMissingColumns=True).select(
        "*", F.last("charge", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("last"),
        F.lead(F.lit(1)).over(within).isNull().alias("ends"))
    found = both.filter(F.col("edge").isNotNull())

    # Each part's end is taken with its edge: with the same columns on both sides, Spark reads and shuffles the rows once.
    end = F.when(F.col("last").isNotNull(), F.struct("last", "edge"))
    earlier = Window.partitionBy(*CELL_KEY).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.filter("ends").select(*CELL_KEY, "part", end.alias("end")).select(
        *CELL_KEY, "part", F.last("end", ignorenulls=True).over(earlier).alias("before")).select(
        *CELL_KEY, "part", F.col("before.last").alias("carried"))
    last = found.join(carried, [*CELL_KEY, "part"]).withColumn("last", F.coalesce("last", "carried"))
    return last.select(
        *CELL_KEY, "edge.cycle_id", "edge.source_file", "edge.line_no", "ts", "edge.dcir_ohm", "last.charge_ts",
        ((epoch_seconds(F.col("ts")) - epoch_seconds(F.col("last.charge_ts"))) / 3600.0).alias("hours_since_charge"),
        "last.charge_mah", "last.charge_mv")
