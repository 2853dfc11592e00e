"""Reports over stored model scores: ROC and AUC, confusion counts and
metrics, threshold sweeps and choices, calibration and prior shift,
histograms and monthly monitoring.

Each public function takes ``(spark, tables_dir)``.  Scores are the stored
``predictions`` with exact repeats removed; labels come from the current
flight records.  ``*_SQL`` constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions import columns as C
from skylag.operators import calibration as cal
from skylag.operators import enrich
from skylag.operators import evaluation as ev
from skylag.plans import base
from skylag.session import new_run_dir
from skylag.sources.tables import read_table

SCORED = base.SCORED_ROWS_SQL
LAB = base.LABELLED_FLIGHTS_SQL

# Calibrators the reports are pinned to: 103 calibrates the history model,
# 104 is the operational (history_ops) setting with a 0.66 precision floor.
HISTORY_CALIBRATOR = 103
OPERATIONAL_CALIBRATOR = 104


def scored(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    return base.scored_rows(spark, tables_dir, model, extra=["MONTH"])


# Exact AUC per model; ties count half.
ROC_AUC_SQL = f"""
WITH s AS ({SCORED}),
g AS (SELECT model, score, sum(delayed) AS pos, count(*) - sum(delayed) AS neg FROM s GROUP BY ALL),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT model, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY model
"""


def roc_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of each stored model against the delay label."""
    return ev.roc_auc(scored(spark, tables_dir), "delayed", "score", ["model"])


def _placement_sql(score: str) -> str:
    def total(of: str, order: str = "") -> str:
        return f"sum({of}) OVER (PARTITION BY model_a, model_b{order})"

    upto, same = f" ORDER BY {score}", f", {score}"
    return (f"CASE WHEN delayed = 1 THEN ({total('1 - delayed', upto)} - {total('1 - delayed', same)} / 2.0) / nullif({total('1 - delayed')}, 0) "
            f"ELSE ({total('delayed')} - {total('delayed', upto)} + {total('delayed', same)} / 2.0) / nullif({total('delayed')}, 0) END")


# AUC difference of every two models over their common flights, with the standard error of paired scores.
AUC_DIFFERENCE_SQL = f"""
WITH s AS ({SCORED}),
c AS (SELECT a.model AS model_a, b.model AS model_b, a.delayed, a.score AS x, b.score AS y FROM s a JOIN s b USING (flight_id) WHERE a.model < b.model),
p AS (SELECT *, {_placement_sql("x")} AS px, {_placement_sql("y")} AS py FROM c)
SELECT model_a, model_b, CAST(sum(delayed) AS BIGINT) AS positives, CAST(sum(1 - delayed) AS BIGINT) AS negatives,
       avg(px) FILTER (delayed = 1) AS auc_a, avg(py) FILTER (delayed = 1) AS auc_b, auc_a - auc_b AS difference,
       sqrt(var_samp(px - py) FILTER (delayed = 1) / nullif(sum(delayed), 0) + var_samp(px - py) FILTER (delayed = 0) / nullif(sum(1 - delayed), 0)) AS standard_error
FROM p GROUP BY model_a, model_b
"""


def auc_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether one stored model ranks flights better than another, over the flights that both scored."""
    return ev.auc_difference(scored(spark, tables_dir))


# ROC points of one model: one per distinct score.
def _roc_points_sql(model_filter: str) -> str:
    return f"""
WITH s AS (SELECT * FROM ({SCORED}) WHERE {model_filter}),
g AS (SELECT model, score, sum(delayed) AS pos, count(*) - sum(delayed) AS neg FROM s GROUP BY ALL),
c AS (SELECT model, score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
      FROM g WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model, score AS threshold, fp / N AS fpr, tp / P AS tpr FROM c
"""


ROC_CURVE_SQL = "SELECT threshold, fpr, tpr FROM (" + _roc_points_sql("model = 'history'") + ")"
ROC_COMPARISON_SQL = _roc_points_sql("TRUE")


def history_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of the history model's stored scores."""
    return ev.roc_curve(scored(spark, tables_dir, "history"), "delayed", "score")


def roc_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of every stored model side by side."""
    return ev.roc_curve(scored(spark, tables_dir), "delayed", "score", ["model"])


# Decisions at 0.5 for every stored score (null score gives null).
THRESHOLD_DECISIONS_SQL = """
SELECT flight_id, model, score, CAST(CASE WHEN score IS NULL THEN NULL WHEN score >= 0.5 THEN 1 ELSE 0 END AS INTEGER)
       AS predicted
FROM (SELECT DISTINCT flight_id, model, score FROM predictions)
"""


def threshold_decisions(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    preds = base.unique_predictions(spark, tables_dir, drop_null_scores=False)
    return preds.select("flight_id", "model", "score", C.at_threshold("score", threshold).alias("predicted"))


# Confusion cells per model at 0.5.
CONFUSION_MATRIX_SQL = f"""
WITH s AS (SELECT model, delayed AS actual, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS predicted FROM ({SCORED})),
cells AS (SELECT DISTINCT model, a AS actual, p AS predicted FROM s, (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p))
SELECT c.model, CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
       CAST(count(s.model) AS BIGINT) AS count
FROM cells c LEFT JOIN s ON s.model = c.model AND s.actual = c.actual AND s.predicted = c.predicted
GROUP BY ALL
"""


def _decided(spark: SparkSession, tables_dir: str, threshold: float = 0.5, model: str | None = None) -> DataFrame:
    s = scored(spark, tables_dir, model)
    return s.withColumn("predicted", C.at_threshold("score", threshold))


def confusion_matrix_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_matrix(_decided(spark, tables_dir), "delayed", "predicted", ["model"])


# Precision, recall and F1 per model at 0.5.
BINARY_METRICS_SQL = f"""
WITH c AS (SELECT model,
  count(*) FILTER (WHERE delayed = 1 AND score >= 0.5) AS tp,
  count(*) FILTER (WHERE delayed = 0 AND score >= 0.5) AS fp,
  count(*) FILTER (WHERE delayed = 1 AND score < 0.5) AS fn FROM ({SCORED}) GROUP BY model),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""


def binary_metrics_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = ev.binary_metrics(_decided(spark, tables_dir), "delayed", "predicted", ["model"])
    return m.select("model", "tp", "fp", "fn", "precision", "recall", "f1")


# Per-class report of the history model at 0.5.
CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT
  count(*) FILTER (WHERE delayed = 1 AND score >= 0.5) AS tp, count(*) FILTER (WHERE delayed = 0 AND score >= 0.5) AS fp,
  count(*) FILTER (WHERE delayed = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE delayed = 0 AND score < 0.5) AS tn
  FROM ({SCORED}) WHERE model = 'history'),
k AS (SELECT
  CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
  tn + fp AS s0, tp + fn AS s1, (tp + tn) / (tp + tn + fp + fn) AS acc FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
             CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM k)
SELECT '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, s0 + s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
                 (f0 * s0 + f1 * s1) / (s0 + s1), s0 + s1 FROM f
"""


def history_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.classification_report(_decided(spark, tables_dir, model="history"), "delayed", "predicted")


def _sweep_sql(model_filter: str, denominator: int, lo: int, hi: int) -> str:
    return f"""
WITH s AS (SELECT * FROM ({SCORED}) WHERE {model_filter}),
g AS (SELECT DISTINCT model, k, CAST(k AS DOUBLE) / {denominator} AS t FROM s, range({lo}, {hi + 1}) r(k)),
c AS (SELECT g.model, g.t AS threshold,
        count(s.model) FILTER (WHERE s.delayed = 1 AND s.score >= g.t) AS tp,
        count(s.model) FILTER (WHERE s.delayed = 0 AND s.score >= g.t) AS fp,
        count(s.model) FILTER (WHERE s.delayed = 1 AND s.score < g.t) AS fn
      FROM g JOIN s ON s.model = g.model GROUP BY g.model, g.t),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model, threshold, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""


# Precision, recall and F1 per model on the 0.05..0.95 grid.
THRESHOLD_SWEEP_SQL = _sweep_sql("TRUE", 100, 5, 95)

# Best-F1 grid threshold per model; the lowest threshold wins a tie.
BEST_F1_THRESHOLD_SQL = f"""
SELECT model, threshold, precision, recall, f1 FROM ({THRESHOLD_SWEEP_SQL})
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold) = 1
"""


def threshold_sweep_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.threshold_sweep(scored(spark, tables_dir), "delayed", "score", ["model"], 100, 5, 95)


def best_f1_threshold_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.best_f1_threshold(threshold_sweep_by_model(spark, tables_dir), ["model"])


PRECISION_FLOOR = 0.66

# Operational threshold under a 0.66 precision floor on validation months.
PRECISION_FLOOR_THRESHOLD_SQL = f"""
WITH sw AS ({_sweep_sql("model = 'history_ops' AND MONTH IN (9, 10)", 1000, 50, 959)}),
flag AS (SELECT *, max(CASE WHEN precision >= {PRECISION_FLOOR} THEN 1 ELSE 0 END) OVER () AS any_ok FROM sw)
SELECT threshold, precision, recall, f1,
       CASE WHEN any_ok = 1 THEN 'constraint_satisfied' ELSE 'fallback_best_precision' END AS mode
FROM flag WHERE any_ok = 0 OR precision >= {PRECISION_FLOOR}
ORDER BY CASE WHEN any_ok = 1 THEN recall ELSE precision END DESC,
         CASE WHEN any_ok = 1 THEN precision ELSE recall END DESC,
         CASE WHEN any_ok = 1 THEN f1 ELSE 0 END DESC, threshold
LIMIT 1
"""


def operational_precision_floor_threshold(spark: SparkSession, tables_dir: str,
                                          floor: float = PRECISION_FLOOR) -> DataFrame:
    """Threshold for history_ops scores on validation flights under a precision floor."""
    s = scored(spark, tables_dir, "history_ops").filter(F.col("MONTH").isin(9, 10))
    sweep = ev.threshold_sweep(s, "delayed", "score", None, 1000, 50, 959)
    return ev.precision_floor_threshold(sweep, floor)


# Stored scores as clipped log-odds and back.
LOG_ODDS_SQL = """
WITH p AS (SELECT DISTINCT flight_id, model, score FROM predictions),
c AS (SELECT *, CASE WHEN score IS NOT NULL THEN least(greatest(score, 1e-6), 1 - 1e-6) END AS pc FROM p)
SELECT flight_id, model, score, ln(pc / (1 - pc)) AS logit, 1 / (1 + exp(-ln(pc / (1 - pc)))) AS back FROM c
"""


def score_log_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = base.unique_predictions(spark, tables_dir, drop_null_scores=False)
    out = preds.select("flight_id", "model", "score", C.logit("score").alias("logit"))
    return out.withColumn("back", C.sigmoid("logit"))


def _settings(spark: SparkSession, tables_dir: str, calibrator_id: int) -> cal.DecisionSettings:
    return cal.settings_for(read_table(spark, tables_dir, "calibrators"), calibrator_id)


# Calibrated history scores with calibrator 103.
PLATT_APPLY_SQL = f"""
SELECT p.flight_id, p.score, 1 / (1 + exp(-(c.slope * p.score + c.intercept))) AS calibrated
FROM (SELECT DISTINCT flight_id, model, score FROM predictions WHERE model = 'history') p,
     (SELECT * FROM calibrators WHERE calibrator_id = {HISTORY_CALIBRATOR}) c
"""

# Calibrated history scores shifted from the source to the target prior.
PRIOR_SHIFT_SQL = f"""
WITH a AS ({PLATT_APPLY_SQL}),
c AS (SELECT * FROM calibrators WHERE calibrator_id = {HISTORY_CALIBRATOR}),
k AS (SELECT a.flight_id, a.calibrated,
        CASE WHEN a.calibrated IS NOT NULL THEN least(greatest(a.calibrated, 1e-6), 1 - 1e-6) END AS cc,
        ln((c.prior_target + 1e-6) / (1 - c.prior_target + 1e-6)) - ln((c.prior_source + 1e-6) / (1 - c.prior_source + 1e-6)) AS d
      FROM a, c)
SELECT flight_id, calibrated, 1 / (1 + exp(-(ln(cc / (1 - cc)) + d))) AS adjusted FROM k
"""


def calibrated_history_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History scores calibrated with the saved calibrator 103 (null stays null)."""
    s = _settings(spark, tables_dir, HISTORY_CALIBRATOR)
    preds = base.unique_predictions(spark, tables_dir, "history", drop_null_scores=False)
    return preds.select("flight_id", "score", C.platt("score", s.slope, s.intercept).alias("calibrated"))


def prior_shifted_history_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _settings(spark, tables_dir, HISTORY_CALIBRATOR)
    cal_scores = calibrated_history_scores(spark, tables_dir)
    return cal_scores.select("flight_id", "calibrated",
                             C.prior_shift("calibrated", s.prior_source, s.prior_target).alias("adjusted"))


# Operational decisions for history_ops scores with calibrator 104.
OPERATIONAL_DECISIONS_SQL = f"""
WITH c AS (SELECT * FROM calibrators WHERE calibrator_id = {OPERATIONAL_CALIBRATOR}),
p AS (SELECT DISTINCT flight_id, score FROM predictions WHERE model = 'history_ops' AND score IS NOT NULL),
a AS (SELECT p.flight_id, 1 / (1 + exp(-(c.slope * p.score + c.intercept))) AS calibrated,
        ln((c.prior_target + 1e-6) / (1 - c.prior_target + 1e-6)) - ln((c.prior_source + 1e-6) / (1 - c.prior_source + 1e-6)) AS d,
        c.threshold AS t FROM p, c),
b AS (SELECT *, least(greatest(calibrated, 1e-6), 1 - 1e-6) AS cc FROM a),
r AS (SELECT flight_id, calibrated, 1 / (1 + exp(-(ln(cc / (1 - cc)) + d))) AS adjusted, t FROM b)
SELECT flight_id, calibrated, adjusted, CAST(CASE WHEN adjusted >= t THEN 1 ELSE 0 END AS INTEGER) AS predicted FROM r
"""


def operational_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrate, prior-shift and threshold the operational model's stored scores."""
    s = _settings(spark, tables_dir, OPERATIONAL_CALIBRATOR)
    preds = base.unique_predictions(spark, tables_dir, "history_ops").select("flight_id", "score")
    return cal.apply_settings(preds, s).select("flight_id", "calibrated", "adjusted", "predicted")


# AUC, precision, recall, F1 of the operational decisions under three modes, test months.
METRICS_BY_MODE_SQL = f"""
WITH d AS (SELECT o.*, l.delayed FROM ({OPERATIONAL_DECISIONS_SQL}) o JOIN ({LAB}) l USING (flight_id)
           WHERE l.MONTH IN (11, 12)),
t AS (SELECT threshold FROM calibrators WHERE calibrator_id = {OPERATIONAL_CALIBRATOR}),
m AS (SELECT 'calibrated_0.5' AS mode, 0.5 AS threshold, calibrated AS s, delayed FROM d
      UNION ALL SELECT 'shifted_0.5', 0.5, adjusted, delayed FROM d
      UNION ALL SELECT 'shifted_chosen', t.threshold, adjusted, delayed FROM d, t),
g AS (SELECT mode, s, sum(delayed) AS pos, count(*) - sum(delayed) AS neg FROM m GROUP BY ALL),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY mode ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
auc AS (SELECT mode, sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) AS auc FROM cum GROUP BY mode),
c AS (SELECT mode, any_value(threshold) AS threshold,
        count(*) FILTER (WHERE delayed = 1 AND s >= threshold) AS tp, count(*) FILTER (WHERE delayed = 0 AND s >= threshold) AS fp,
        count(*) FILTER (WHERE delayed = 1 AND s < threshold) AS fn FROM m GROUP BY mode),
k AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT k.mode, k.threshold, auc.auc, k.precision, k.recall,
       CASE WHEN k.precision + k.recall = 0 THEN 0 ELSE 2 * k.precision * k.recall / (k.precision + k.recall) END AS f1
FROM k JOIN auc USING (mode)
"""


def mode_metrics(decided: DataFrame, chosen_threshold: float, label: str = "delayed",
                 by: list[str] | None = None) -> DataFrame:
    """AUC, precision, recall and F1 for calibrated@0.5, shifted@0.5 and shifted@chosen."""
    keys = list(by or [])
    modes = decided.select(*keys, label, F.inline(F.array(
        F.struct(F.lit("calibrated_0.5").alias("mode"), F.lit(0.5).alias("threshold"),
                 F.col("calibrated").alias("s")),
        F.struct(F.lit("shifted_0.5").alias("mode"), F.lit(0.5).alias("threshold"),
                 F.col("adjusted").alias("s")),
        F.struct(F.lit("shifted_chosen").alias("mode"), F.lit(float(chosen_threshold)).alias("threshold"),
                 F.col("adjusted").alias("s")))))
    modes = modes.withColumn("__pred", C.at_threshold("s", F.col("threshold")))
    auc = ev.roc_auc(modes, label, "s", [*keys, "mode"]).select(*keys, "mode", "auc")
    metrics = (ev.binary_metrics(modes, label, "__pred", [*keys, "mode", "threshold"])
                 .select(*keys, "mode", "threshold", "precision", "recall", "f1"))
    return metrics.join(auc, [*keys, "mode"], "inner").select(
        *keys, "mode", "threshold", "auc", "precision", "recall", "f1")


def operational_metrics_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _settings(spark, tables_dir, OPERATIONAL_CALIBRATOR)
    labels = base.labelled_flights(spark, tables_dir).filter(F.col("MONTH").isin(11, 12))
    decided = operational_decisions(spark, tables_dir).join(labels.select("flight_id", "delayed"), "flight_id")
    return mode_metrics(decided, s.threshold)


# The decision settings in force per (model, feature mode, precision floor).
LATEST_CALIBRATORS_SQL = """
SELECT * FROM calibrators
QUALIFY row_number() OVER (PARTITION BY model, feature_mode, precision_floor
                           ORDER BY fitted_at DESC, calibrator_id DESC) = 1
"""


def latest_calibrators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.latest_settings(read_table(spark, tables_dir, "calibrators"),
                               ["model", "feature_mode", "precision_floor"])


# Decisions per stored score with the latest calibrator of each model.
DECISION_ROUNDTRIP_SQL = """
WITH c AS (SELECT * FROM calibrators QUALIFY row_number() OVER (PARTITION BY model
           ORDER BY fitted_at DESC, calibrator_id DESC) = 1),
p AS (SELECT DISTINCT flight_id, model, score FROM predictions WHERE score IS NOT NULL),
a AS (SELECT p.flight_id, p.model, c.calibrator_id, 1 / (1 + exp(-(c.slope * p.score + c.intercept))) AS calibrated,
        ln((c.prior_target + 1e-6) / (1 - c.prior_target + 1e-6)) - ln((c.prior_source + 1e-6) / (1 - c.prior_source + 1e-6)) AS d,
        c.threshold AS t FROM p JOIN c USING (model)),
b AS (SELECT *, least(greatest(calibrated, 1e-6), 1 - 1e-6) AS cc FROM a),
r AS (SELECT flight_id, model, calibrator_id, calibrated, 1 / (1 + exp(-(ln(cc / (1 - cc)) + d))) AS adjusted, t FROM b)
SELECT flight_id, model, calibrator_id, calibrated, adjusted,
       CAST(CASE WHEN adjusted >= t THEN 1 ELSE 0 END AS INTEGER) AS predicted FROM r
"""


def decision_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the latest calibrator of each model as an artifact, reload it and
    apply it to the stored scores."""
    path = out_dir or new_run_dir(spark, "decision_settings")
    latest = cal.latest_settings(read_table(spark, tables_dir, "calibrators"), ["model"])
    cal.write_settings(spark, latest, path)
    reloaded = cal.read_settings(spark, path)
    preds = base.unique_predictions(spark, tables_dir).select("flight_id", "model", "score")
    out = cal.apply_settings_by_model(preds, reloaded)
    return out.select("flight_id", "model", "calibrator_id", "calibrated", "adjusted", "predicted")


# Mean score and observed delay rate per tenth of the score range, raw and calibrated.
CALIBRATION_CURVE_SQL = f"""
WITH a AS (SELECT x.flight_id, x.score, x.calibrated, l.delayed FROM ({PLATT_APPLY_SQL}) x JOIN ({LAB}) l USING (flight_id)),
k AS (SELECT 'raw' AS kind, score AS v, delayed FROM a UNION ALL SELECT 'calibrated', calibrated, delayed FROM a)
SELECT kind, CAST(CASE WHEN v >= 1 THEN 9 ELSE floor(10 * v) END AS INTEGER) AS bin, count(*) AS rows,
       avg(v) AS mean_score, avg(delayed) AS observed_rate
FROM k WHERE v IS NOT NULL GROUP BY ALL
"""


def calibration_curve(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Reliability table of history scores before and after calibration."""
    labels = base.labelled_flights(spark, tables_dir).select("flight_id", "delayed")
    a = calibrated_history_scores(spark, tables_dir).join(labels, "flight_id")
    kinds = a.select("delayed", F.inline(F.array(
        F.struct(F.lit("raw").alias("kind"), F.col("score").alias("v")),
        F.struct(F.lit("calibrated").alias("kind"), F.col("calibrated").alias("v")))))
    kinds = kinds.filter(F.col("v").isNotNull())
    return (kinds.groupBy("kind", ev.equal_bins("v", bins).alias("bin"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.avg("v").alias("mean_score"),
                      F.avg("delayed").alias("observed_rate")))


# Score histogram per model and actual class.
SCORE_DISTRIBUTION_SQL = f"""
SELECT model, delayed, CAST(CASE WHEN score >= 1 THEN 19 ELSE floor(20 * score) END AS INTEGER) AS bin,
       count(*) AS count
FROM ({SCORED}) GROUP BY ALL
"""


def score_distribution(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    s = scored(spark, tables_dir)
    return (s.groupBy("model", "delayed", ev.equal_bins("score", bins).alias("bin"))
             .agg(F.count(F.lit(1)).alias("count")))


def approx_roc_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC per model from a fixed-size score histogram (exact class counts)."""
    return ev.approx_roc_auc(scored(spark, tables_dir), "delayed", "score", ["model"])


# Rows, delay rate, mean score and AUC per model and flight month.
MONTHLY_MONITORING_SQL = f"""
WITH s AS ({SCORED}),
g AS (SELECT model, MONTH, score, sum(delayed) AS pos, count(*) - sum(delayed) AS neg FROM s GROUP BY ALL),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, MONTH ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
a AS (SELECT model, MONTH, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
        THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM cum GROUP BY ALL),
m AS (SELECT model, MONTH, count(*) AS rows, avg(delayed) AS delay_rate, avg(score) AS mean_score FROM s GROUP BY ALL)
SELECT m.model, m.MONTH, m.rows, m.delay_rate, m.mean_score, a.auc FROM m JOIN a USING (model, MONTH)
"""


def monthly_model_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = scored(spark, tables_dir)
    stats = s.groupBy("model", "MONTH").agg(F.count(F.lit(1)).alias("rows"),
                                            F.avg("delayed").alias("delay_rate"),
                                            F.avg("score").alias("mean_score"))
    auc = ev.roc_auc(s, "delayed", "score", ["model", "MONTH"]).select("model", "MONTH", "auc")
    return stats.join(auc, ["model", "MONTH"], "inner").select(
        "model", "MONTH", "rows", "delay_rate", "mean_score", "auc")


def history_platt_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the calibration of history scores on validation-month labels."""
    s = scored(spark, tables_dir, "history").filter(F.col("MONTH").isin(9, 10))
    a, b, n = cal.platt_fit(s, "delayed", "score")
    return spark.createDataFrame([(n, a, b)], "rows long, a double, b double")


# Reliability of every saved calibrator on its model's scores, per flight month.
CALIBRATOR_DRIFT_SQL = f"""
WITH a AS (SELECT c.calibrator_id, c.model, c.feature_mode, c.precision_floor, s.MONTH, s.delayed,
                  1 / (1 + exp(-(c.slope * s.score + c.intercept))) AS calibrated
           FROM ({SCORED}) s JOIN calibrators c USING (model))
SELECT calibrator_id, model, feature_mode, precision_floor, MONTH, count(*) AS rows,
       avg(calibrated) AS mean_calibrated, avg(delayed) AS observed_rate,
       avg(calibrated) - avg(delayed) AS calibration_gap,
       avg((calibrated - delayed) * (calibrated - delayed)) AS brier
FROM a GROUP BY ALL
"""


def calibrator_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved calibrator and flight month of its model's labelled scores:
    mean calibrated score, observed delay rate, their gap and the Brier
    score, to tell when a saved calibrator no longer fits and must be refitted.

    Scores are counted per (model, month, score) first; stored scores are
    rounded, so that table is bounded by the score grid, not by the number
    of flights, and only it meets the size-checked calibrator table.
    """
    counted = (scored(spark, tables_dir).groupBy("model", "MONTH", "score")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("delayed").alias("pos")))
    cals = read_table(spark, tables_dir, "calibrators").select(
        "calibrator_id", "model", "feature_mode", "precision_floor", "slope", "intercept")
    c = C.platt("score", "slope", "intercept")
    per_score = counted.join(cals, "model").select(
        "calibrator_id", "model", "feature_mode", "precision_floor", "MONTH", "n", "pos",
        (F.col("n") * c).alias("cal_sum"),
        (F.col("n") * c * c - F.lit(2.0) * c * F.col("pos") + F.col("pos")).alias("sq_sum"))
    g = (per_score.groupBy("calibrator_id", "model", "feature_mode", "precision_floor", "MONTH")
         .agg(F.sum("n").alias("rows"), F.sum("cal_sum").alias("cal_sum"), F.sum("pos").alias("pos"),
              F.sum("sq_sum").alias("sq_sum")))
    rows = F.col("rows").cast("double")
    return g.select("calibrator_id", "model", "feature_mode", "precision_floor", "MONTH", "rows",
                    (F.col("cal_sum") / rows).alias("mean_calibrated"), (F.col("pos") / rows).alias("observed_rate"),
                    ((F.col("cal_sum") - F.col("pos")) / rows).alias("calibration_gap"),
                    (F.col("sq_sum") / rows).alias("brier"))
