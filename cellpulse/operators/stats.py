"""Fleet statistics: correlations, ratios, inventories, data quality, OEM summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.config import ID_COLUMNS, TYPED_NUMBER_COLUMNS
from cellpulse.functions.parsing import parse_day_first_ts, parse_number_text
from cellpulse.functions.physics import calc_power_w, energy_proxy_mwh
from cellpulse.operators.quantiles import exact_percentiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def pearson(y, x):
    """Pearson r over complete pairs; null for fewer than 2 pairs or a constant side."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def signal_correlation(tel: DataFrame) -> DataFrame:
    """Pearson r per OEM of the unlabelled columns with physical candidates.

    Pairs: energy with capacity x volts, energy with capacity, and logged
    power with volts x amps. All rows count, in any state.
    """
    v, i = F.col("voltage_mv"), F.col("current_ma")
    t = tel.select(
        "oem", "energy_mwh", "capacity_mah", "power_w",
        energy_proxy_mwh(F.col("capacity_mah"), v).alias("energy_proxy_mwh"),
        calc_power_w(v, i).alias("calc_power_w"),
    )
    pairs = [("energy_mwh", "energy_proxy_mwh"), ("energy_mwh", "capacity_mah"),
             ("power_w", "calc_power_w")]
    aggs = []
    for k, (s, c) in enumerate(pairs):
        aggs += [F.regr_count(F.col(s), F.col(c)).alias(f"n{k}"),
                 pearson(F.col(s), F.col(c)).alias(f"r{k}")]
    wide = t.groupBy("oem").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(s).alias("signal"), F.lit(c).alias("candidate"),
                 F.col(f"n{k}").alias("n"), F.col(f"r{k}").alias("r"))
        for k, (s, c) in enumerate(pairs)
    ]))
    return wide.select("oem", rows.alias("_p")).select("oem", "_p.*")


def _ratio(tel: DataFrame) -> DataFrame:
    e, c = F.col("energy_mwh"), F.col("capacity_mah")
    return tel.filter(e.isNotNull() & c.isNotNull() & (c != 0)).select(
        "oem", (e / c).alias("ratio")
    )


def energy_capacity_ratio(tel: DataFrame) -> DataFrame:
    """Exact quartiles per OEM of energy / capacity, which should look like a cell voltage."""
    return exact_percentiles(_ratio(tel), ["oem"], "ratio", QUARTILES)


def energy_capacity_ratio_approx(tel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of energy / capacity from a mergeable sketch, for very large inputs."""
    probs = list(QUARTILES.values())
    agg = _ratio(tel).groupBy("oem").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("ratio", probs, accuracy).alias("_q")
    )
    return agg.select("oem", "n", *[F.col("_q")[k].alias(name) for k, name in enumerate(QUARTILES)])


def fleet_inventory(tel: DataFrame) -> DataFrame:
    """Per OEM: samples, distinct cells, cycles and files, and the time range."""
    return tel.groupBy("oem").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("cell_id").alias("n_cells"),
        F.countDistinct("cell_id", "cycle_id").alias("n_cycles"),
        F.countDistinct("source_file").alias("n_files"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def fleet_inventory_approx(tel: DataFrame, log_entries: int = 14) -> DataFrame:
    """Like :func:`fleet_inventory`, with sketch-based distinct cells and cycles.

    A theta sketch keeps up to ``2**log_entries`` keys: up to there its count is
    exact, beyond it the error is about one percent (with the default).
    """
    both = F.col("cell_id").isNotNull() & F.col("cycle_id").isNotNull()

    def distinct(key):
        return F.theta_sketch_estimate(F.theta_sketch_agg(key, log_entries))

    return tel.groupBy("oem").agg(
        F.count(F.lit(1)).alias("n_rows"),
        distinct(F.col("cell_id")).alias("n_cells"),
        distinct(F.when(both, F.xxhash64("cell_id", "cycle_id"))).alias("n_cycles"),
        F.countDistinct("source_file").alias("n_files"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


QUALITY_COLUMNS = ["ts_text", "voltage_mv", "current_ma", "power_w", *ID_COLUMNS,
                   *TYPED_NUMBER_COLUMNS]


def _parsed(c: str):
    if c == "ts_text":
        return parse_day_first_ts(F.col(c))
    if c in ("voltage_mv", "current_ma", "power_w"):
        return parse_number_text(F.col(c))
    return F.col(c)


def telemetry_quality_report(samples: DataFrame) -> DataFrame:
    """Per OEM and column: rows, values missing in the export, values that failed to parse.

    One scan and one aggregate; the per-column counts are unpivoted after
    aggregation.
    """
    wide = samples.groupBy("oem").agg(*quality_aggregates())
    return unpivot_quality(wide)


def unpivot_quality(wide: DataFrame) -> DataFrame:
    """Turn the one-row-per-OEM quality counts into one row per (OEM, column)."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"z{k}").alias("n_null_raw"),
                 F.col(f"u{k}").alias("n_unparsed"))
        for k, c in enumerate(QUALITY_COLUMNS)
    ]))
    return wide.select("oem", "n_rows", rows.alias("_c")).select(
        "oem", "_c.column_name", "n_rows", "_c.n_null_raw", "_c.n_unparsed"
    )


def quality_aggregates() -> list:
    """The aggregate expressions behind :func:`telemetry_quality_report`."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for k, c in enumerate(QUALITY_COLUMNS):
        raw = F.col(c)
        aggs += [F.count_if(raw.isNull()).alias(f"z{k}"),
                 F.count_if(raw.isNotNull() & _parsed(c).isNull()).alias(f"u{k}")]
    return aggs


def oem_summary(cells: DataFrame) -> DataFrame:
    """Level and spread of capacity and resistance per OEM over its cells."""
    return cells.groupBy("oem").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.avg("capacity_mah").alias("capacity_mean"),
        F.stddev_samp("capacity_mah").alias("capacity_std"),
        F.avg("dcir_ohm").alias("dcir_mean"),
        F.stddev_samp("dcir_ohm").alias("dcir_std"),
    )


def rank_oems(summary: DataFrame) -> DataFrame:
    """Rank OEMs by highest capacity, lowest resistance and lowest capacity spread.

    ``summary`` has one row per OEM, so the global rank windows are small.
    """
    def rk(c):
        return F.rank().over(Window.orderBy(c)).cast("int")
    return summary.select(
        "oem",
        rk(F.col("capacity_mean").desc_nulls_last()).alias("capacity_rank"),
        rk(F.col("dcir_mean").asc_nulls_last()).alias("dcir_rank"),
        rk(F.col("capacity_std").asc_nulls_last()).alias("consistency_rank"),
    )
