"""Named queries over a folder of tables.

Each function takes a SparkSession and a folder holding the tables as
``<name>.parquet`` (``cycler_samples``, ``raw_log_lines``, ``oem_sources``)
and returns a DataFrame. Jobs that write files write below the session's
``spark.checkpoint.dir``. Reference SQL stating what most queries return
lives in ``sql/`` beside this module (see :mod:`cellpulse.plans.reference_sql`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.config import DEFAULT_OEM, FOLDS, materialize, scratch_path
from cellpulse.functions.parsing import parse_day_first_ts
from cellpulse.operators import audit as A
from cellpulse.operators import curves as C
from cellpulse.operators import health as H
from cellpulse.operators import model as M
from cellpulse.operators import packs as PK
from cellpulse.operators import phases as PH
from cellpulse.operators import reports as RP
from cellpulse.operators import resistance as R
from cellpulse.operators import sessions as SE
from cellpulse.operators import stats as S
from cellpulse.operators import telemetry as T
from cellpulse.operators import wear as W
from cellpulse.plans import jobs as J
from cellpulse.sources import raw_logs as RL
from cellpulse.sources import sinks as SK
from cellpulse.sources.cycler import load_fleet, parse_telemetry, union_sources
from cellpulse.sources.tables import cycler_samples, oem_sources, raw_log_lines


def _tel(spark: SparkSession, d: str) -> DataFrame:
    return parse_telemetry(cycler_samples(spark, d))


# --- typing and per-sample signals -------------------------------------------------

def parse_telemetry_query(spark, d):
    """Typed telemetry: every export row with parsed time and numbers."""
    return _tel(spark, d)


def parse_timestamp(spark, d):
    """Each row's time text next to its parsed zone-less timestamp."""
    t = cycler_samples(spark, d)
    return t.select("oem", "source_file", "line_no", "ts_text",
                    parse_day_first_ts("ts_text").alias("ts"))


def coerce_numeric(spark, d):
    """Voltage, current and power as doubles; non-numbers become null."""
    return _tel(spark, d).select("oem", "source_file", "line_no", "voltage_mv", "current_ma", "power_w")


def classify_state(spark, d):
    return T.classify_state(_tel(spark, d))


def decode_phases(spark, d):
    """Each sample's most plausible phase in its cell's charge, rest and discharge sequence."""
    return PH.decode_phases(_tel(spark, d))


def flag_discharge(spark, d):
    return T.flag_discharge(_tel(spark, d))


def select_charge_rows(spark, d):
    return T.select_phase(_tel(spark, d), "Charge")


def select_discharge_rows(spark, d):
    return T.select_phase(_tel(spark, d), "Discharge")


def instant_power(spark, d):
    return T.instant_power(_tel(spark, d))


def energy_proxy(spark, d):
    return T.energy_proxy(_tel(spark, d))


def order_samples(spark, d):
    return T.order_samples(_tel(spark, d))


def previous_sample(spark, d):
    return T.previous_sample(_tel(spark, d))


def time_delta_hours(spark, d):
    return T.time_delta_hours(_tel(spark, d))


def integrate_energy(spark, d):
    return T.integrate_energy(_tel(spark, d))


def sample_exact(spark, d, oem: str = DEFAULT_OEM):
    return T.sample_exact(_tel(spark, d), oem).drop("oem")


def union_sources_query(spark, d):
    """Split typed telemetry by OEM and append the parts again."""
    tel = _tel(spark, d)
    oems = [r[0] for r in tel.select("oem").distinct().collect()]
    return union_sources([tel.filter(F.col("oem") == o) for o in sorted(oems)])


def load_fleet_query(spark, d):
    return load_fleet(cycler_samples(spark, d), oem_sources(spark, d))


# --- resistance and capacity -------------------------------------------------------

def detect_transitions(spark, d):
    return R.detect_transitions(_tel(spark, d))


def transition_dcir(spark, d):
    return R.transition_dcir(R.detect_transitions(_tel(spark, d)))


def filter_valid_dcir(spark, d):
    return R.valid_edges(_tel(spark, d))


def cell_dcir(spark, d):
    return R.cell_dcir(materialize(R.valid_edges(_tel(spark, d)), "valid_edges"))


def dcir_growth(spark, d):
    """Median resistance per cell and cycle, and its growth since the cell's first measured cycle."""
    return R.dcir_growth(materialize(R.valid_edges(_tel(spark, d)), "valid_edges"))


def resistance_since_charge(spark, d):
    """Each valid resistance edge beside the cell's last charge before it."""
    tel = _tel(spark, d)
    return R.resistance_since_charge(tel, materialize(R.valid_edges(tel), "valid_edges"))


def cell_capacity(spark, d):
    return R.cell_capacity(_tel(spark, d))


def cell_metrics(spark, d):
    return R.cell_metrics(_tel(spark, d))


def _cells(spark, d):
    """Cell metrics written once, since the reports read them several times."""
    return materialize(R.cell_metrics(_tel(spark, d)), "cell_metrics")


def oem_summary(spark, d):
    return S.oem_summary(_cells(spark, d))


def rank_oems(spark, d):
    return S.rank_oems(S.oem_summary(_cells(spark, d)))


def box_stats(spark, d):
    return RP.box_stats(_cells(spark, d))


def box_outliers(spark, d):
    return RP.box_outliers(_cells(spark, d))


def match_packs(spark, d):
    """Packs of four cells that are alike in capacity and in resistance."""
    return PK.match_packs(R.cell_metrics(_tel(spark, d)))


def performance_map(spark, d):
    return RP.performance_map(_cells(spark, d))


# --- cycles, labels and statistics -------------------------------------------------

def charge_features(spark, d):
    return H.charge_features(_tel(spark, d))


def discharge_targets(spark, d):
    return H.discharge_targets(_tel(spark, d))


def capacity_fade(spark, d):
    """Per-cycle discharge capacity and its retention against the cell's first cycle."""
    return H.capacity_fade(H.discharge_targets(_tel(spark, d)))


def cycle_efficiency(spark, d):
    """Charge and energy returned by each cycle's discharge as shares of what its charge took in."""
    return H.cycle_efficiency(_tel(spark, d))


def charge_phases(spark, d):
    """Each cycle's charge split at the change from constant current to constant voltage."""
    return H.charge_phases(_tel(spark, d))


def charge_curve_peaks(spark, d):
    """The voltage step of each cycle in which charging adds the most charge."""
    return C.charge_curve_peaks(_tel(spark, d))


def forecast_end_of_life(spark, d):
    """The cycle at which each cell's state of health falls to 80 percent."""
    return H.forecast_end_of_life(H.state_of_health(H.discharge_targets(_tel(spark, d))))


def training_table(spark, d):
    return H.training_table(_tel(spark, d))


def test_sessions(spark, d):
    """When each cell was under test without a break."""
    return SE.test_sessions(_tel(spark, d))


def count_depth_cycles(spark, d):
    """How often each cell was cycled, by depth in tens of percent of the rated capacity."""
    return W.count_depth_cycles(_tel(spark, d))


def fade_knee(spark, d):
    """The cycle from which each cell fades faster than before."""
    return H.fade_knee(H.state_of_health(H.discharge_targets(_tel(spark, d))))


def match_charge_curves(spark, d):
    """The tested cycles that charged most like each cycle of the raw-log intake, with their health."""
    intake = J.raw_telemetry(RL.repair_tab_shift(raw_log_lines(spark, d)))
    return C.match_charge_curves(training_table(spark, d), H.charge_features(intake))


def state_of_health(spark, d):
    return H.state_of_health(H.discharge_targets(_tel(spark, d)))


def state_of_power(spark, d):
    return H.state_of_power(H.discharge_targets(_tel(spark, d)))


def rated_power(spark, d):
    return H.rated_power(_tel(spark, d))


def signal_correlation(spark, d):
    return S.signal_correlation(_tel(spark, d))


def energy_capacity_ratio(spark, d):
    return S.energy_capacity_ratio(_tel(spark, d))


def energy_capacity_ratio_approx(spark, d):
    return S.energy_capacity_ratio_approx(_tel(spark, d))


def fleet_inventory(spark, d):
    return S.fleet_inventory(_tel(spark, d))


def fleet_inventory_approx(spark, d):
    return S.fleet_inventory_approx(_tel(spark, d))


def telemetry_quality_report(spark, d):
    return S.telemetry_quality_report(cycler_samples(spark, d))


def late_lines_report(spark, d):
    """How many lines of each export file are out of time order, and by how much."""
    return A.late_lines_report(_tel(spark, d))


def duplicate_records(spark, d):
    """Records logged more than once with identical values, and the lines they stand on."""
    return A.duplicate_records(cycler_samples(spark, d))


def cross_file_rows(spark, d):
    """Rows that landed in another export file than nearly all rows of their cell."""
    return A.cross_file_rows(cycler_samples(spark, d))


def energy_scatter(spark, d, oem: str = DEFAULT_OEM):
    return RP.energy_scatter(_tel(spark, d), oem)


# --- models ------------------------------------------------------------------------

def _train(spark, d):
    return H.training_table(_tel(spark, d))


def check_trainable(spark, d, oem: str = DEFAULT_OEM):
    return M.check_trainable(_train(spark, d), oem, FOLDS)


def assemble_features(spark, d):
    return M.assemble_features(_train(spark, d))


def assign_folds(spark, d, oem: str = DEFAULT_OEM):
    return M.assign_folds(_train(spark, d), oem, FOLDS)


def _frame(spark, d, name, oem=DEFAULT_OEM):
    out = scratch_path(spark, name)
    return J.prepare_training(_tel(spark, d), out, oem, FOLDS), out


def mean_baseline_oof(spark, d):
    frame, _ = _frame(spark, d, "mean_baseline_oof")
    return M.mean_baseline_oof(frame)


def regression_metrics(spark, d):
    frame, _ = _frame(spark, d, "regression_metrics")
    return M.regression_metrics(M.mean_baseline_oof(frame))


def _fit_query(spark, d, label):
    frame, out = _frame(spark, d, f"fit_{label}_forest")
    model = J.fit_and_save(frame, label, out)
    n = spark.read.parquet(f"{out}/training_table").transform(M.complete_rows).filter(
        F.col("oem") == DEFAULT_OEM).count()
    return spark.createDataFrame(
        [(label, model.growth.num_trees, model.num_features, n)],
        "target string, num_trees int, num_features int, n_train bigint",
    )


def fit_soh_forest(spark, d):
    return _fit_query(spark, d, "soh")


def fit_sop_forest(spark, d):
    return _fit_query(spark, d, "sop")


def _in_sample(spark, d, name):
    frame, out = _frame(spark, d, name)
    frame = frame.cache()
    parts = [M.predict(J.fit_and_save(frame, t, out), frame, t) for t in M.TARGETS]
    SK.write_table(parts[0].unionByName(parts[1]), f"{out}/predictions")
    frame.unpersist()
    return spark.read.parquet(f"{out}/predictions")


def predict_health(spark, d):
    return _in_sample(spark, d, "predict_health")


def parity_table(spark, d):
    return RP.parity_table(_in_sample(spark, d, "parity_table"))


def _oof(spark, d, name):
    frame, out = _frame(spark, d, name)
    frame = frame.cache()
    SK.write_table(M.out_of_fold_predict(frame, FOLDS), f"{out}/oof")
    frame.unpersist()
    return spark.read.parquet(f"{out}/oof")


def out_of_fold_predict(spark, d):
    return _oof(spark, d, "out_of_fold_predict")


def cv_summary(spark, d):
    return M.cv_summary(_oof(spark, d, "cv_summary"), FOLDS)


def write_metrics_csv(spark, d):
    out = scratch_path(spark, "write_metrics_csv")
    SK.write_metrics_csv(M.cv_summary(_oof(spark, d, "cv_for_csv"), FOLDS), out)
    return SK.read_metrics_csv(spark, out, J.CV_SCHEMA)


def estimate_health(spark, d):
    return J.estimate_health(_tel(spark, d), scratch_path(spark, "estimate_health"))


def grade_intake(spark, d):
    """Predicted health and power of every charged cycle in the raw logs, from charging data alone."""
    return J.grade_intake(_tel(spark, d), raw_log_lines(spark, d), scratch_path(spark, "grade_intake"))


def health_intervals(spark, d):
    """Health and power of every charged cycle in the raw logs, each with a range that holds nine in ten true values."""
    return J.health_intervals(_tel(spark, d), raw_log_lines(spark, d), scratch_path(spark, "health_intervals"))


def feature_importance(spark, d):
    """How much worse health and power of unseen cycles are predicted when one charging statistic is scrambled."""
    return J.feature_importance(_tel(spark, d), scratch_path(spark, "feature_importance"))


# --- whole jobs and sinks ----------------------------------------------------------

def identify_energy_column(spark, d):
    return J.identify_energy_column(_tel(spark, d), scratch_path(spark, "identify_energy_column"))


def compare_oems(spark, d):
    return J.compare_oems(cycler_samples(spark, d), oem_sources(spark, d),
                          scratch_path(spark, "compare_oems"))


def ingest_telemetry(spark, d):
    return J.ingest_telemetry(cycler_samples(spark, d), oem_sources(spark, d),
                              scratch_path(spark, "ingest_telemetry"))


def write_unified_csv(spark, d):
    out = scratch_path(spark, "unified_csv")
    SK.write_unified_csv(_tel(spark, d), out)
    return SK.read_unified_csv(spark, out)


# --- raw logs ----------------------------------------------------------------------

def drop_dummy_headers(spark, d):
    return RL.drop_dummy_headers(raw_log_lines(spark, d))


def repair_tab_shift(spark, d):
    return RL.repair_tab_shift(raw_log_lines(spark, d))


def reconcile_row_counts(spark, d):
    lines = raw_log_lines(spark, d)
    kept, rejected = RL.repair_tab_shift(lines, with_rejected=True)
    return RL.reconcile_row_counts(lines, kept, rejected)


def raw_logs_cell_metrics(spark, d):
    return J.raw_logs_cell_metrics(raw_log_lines(spark, d))
