"""Every report with a SQL statement of its result matches DuckDB on the
small and the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from skylag.plans import feed_reports as fr
from skylag.plans import history_reports as hr
from skylag.plans import score_reports as sr
from tests.oracle import assert_same

CASES = [
    (fr.coerced_flights, fr.COERCED_FLIGHTS_SQL),
    (fr.completed_flights, fr.COMPLETED_FLIGHTS_SQL),
    (fr.known_outcome_flights, fr.KNOWN_OUTCOME_SQL),
    (fr.delay_labels, fr.DELAY_LABELS_SQL),
    (fr.pre_departure_flights, fr.PRE_DEPARTURE_FLIGHTS_SQL),
    (fr.string_codes, fr.STRING_CODES_SQL),
    (fr.sanitized_codes, fr.SANITIZED_CODES_SQL),
    (fr.filled_codes, fr.FILLED_CODES_SQL),
    (fr.cause_flags, fr.CAUSE_FLAGS_SQL),
    (fr.flight_dates, fr.FLIGHT_DATES_SQL),
    (fr.cyclic_days, fr.CYCLIC_DAYS_SQL),
    (fr.clock_parts, fr.CLOCK_PARTS_SQL),
    (fr.time_periods, fr.TIME_PERIODS_SQL),
    (fr.distance_buckets, fr.DISTANCE_BUCKETS_SQL),
    (fr.weekend_flags, fr.WEEKEND_FLAGS_SQL),
    (fr.route_keys, fr.ROUTE_KEYS_SQL),
    (fr.airline_names, fr.AIRLINE_NAMES_SQL),
    (fr.origin_attributes, fr.ORIGIN_ATTRIBUTES_SQL),
    (fr.destination_attributes, fr.DESTINATION_ATTRIBUTES_SQL),
    (fr.enriched_flights, fr.ENRICHED_FLIGHTS_SQL),
    (hr.aircraft_delay_propagation, hr.AIRCRAFT_DELAY_SQL),
    (fr.stage_counts, fr.STAGE_COUNTS_SQL),
    (fr.label_prevalence, fr.LABEL_PREVALENCE_SQL),
    (fr.temporal_split, fr.TEMPORAL_SPLIT_SQL),
    (fr.carrier_month_rates, fr.CARRIER_MONTH_RATES_SQL),
    (sr.roc_auc_by_model, sr.ROC_AUC_SQL),
    (sr.auc_differences, sr.AUC_DIFFERENCE_SQL),
    (sr.history_roc_curve, sr.ROC_CURVE_SQL),
    (sr.roc_comparison, sr.ROC_COMPARISON_SQL),
    (sr.threshold_decisions, sr.THRESHOLD_DECISIONS_SQL),
    (sr.confusion_matrix_by_model, sr.CONFUSION_MATRIX_SQL),
    (sr.binary_metrics_by_model, sr.BINARY_METRICS_SQL),
    (sr.history_classification_report, sr.CLASSIFICATION_REPORT_SQL),
    (sr.threshold_sweep_by_model, sr.THRESHOLD_SWEEP_SQL),
    (sr.best_f1_threshold_by_model, sr.BEST_F1_THRESHOLD_SQL),
    (sr.operational_precision_floor_threshold, sr.PRECISION_FLOOR_THRESHOLD_SQL),
    (sr.score_log_odds, sr.LOG_ODDS_SQL),
    (sr.calibrated_history_scores, sr.PLATT_APPLY_SQL),
    (sr.prior_shifted_history_scores, sr.PRIOR_SHIFT_SQL),
    (sr.operational_decisions, sr.OPERATIONAL_DECISIONS_SQL),
    (sr.operational_metrics_by_mode, sr.METRICS_BY_MODE_SQL),
    (sr.latest_calibrators, sr.LATEST_CALIBRATORS_SQL),
    (sr.decision_roundtrip, sr.DECISION_ROUNDTRIP_SQL),
    (sr.calibration_curve, sr.CALIBRATION_CURVE_SQL),
    (sr.score_distribution, sr.SCORE_DISTRIBUTION_SQL),
    (sr.monthly_model_monitoring, sr.MONTHLY_MONITORING_SQL),
    (sr.calibrator_drift, sr.CALIBRATOR_DRIFT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), tables_dir, sql, tol=1e-9)


def test_auc_difference_by_hand(spark):
    """Scores made up so that model a ranks all pairs right and b half of them; c met only one class."""
    rows = [(1, "a", .9, 1), (2, "a", .8, 1), (3, "a", .2, 0), (4, "a", .1, 0), (1, "b", .9, 1), (2, "b", .1, 1), (3, "b", .5, 0), (4, "b", .4, 0),
            (1, "c", .3, 1)]
    got = {(r.model_a, r.model_b): tuple(r)[2:] for r in sr.ev.auc_difference(spark.createDataFrame(rows, "flight_id long, model string, score double, delayed int")).collect()}
    # Positives differ by 0 and 1, so their variance is 0.5; negatives both by 0.5.
    assert got["a", "b"] == pytest.approx((2, 2, 1.0, 0.5, 0.5, 0.5))
    assert got["a", "c"] == got["b", "c"] == (1, 0, None, None, None, None)
