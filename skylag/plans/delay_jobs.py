"""End-to-end delay-model jobs and the model-level reports built on them.

* linear job: one-hot schedule features, two class-balanced linear models,
  the better by test AUC, an F1-tuned threshold;
* encoded job: smoothed target encodings instead of raw carrier and airport
  codes, one class-balanced logistic model at 0.5;
* boosted job: boosted trees on schedule features after an exact stratified
  down-sample, F1-tuned threshold;
* history job: boosted trees on schedule, congestion and trailing history
  with a month split, Platt calibration on validation and a prior shift;
  with the operational toggle, aircraft/origin/route history and a threshold
  chosen under a precision floor.

Every job writes its artifacts (models, lookups, settings, metrics) to a
fresh run folder and returns its per-flight result read back from storage.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from skylag.functions import columns as C
from skylag.operators import boosting as B
from skylag.operators import calibration as cal
from skylag.operators import cleaning, enrich
from skylag.operators import encoding as E
from skylag.operators import evaluation as ev
from skylag.operators import history as H
from skylag.operators import models as M
from skylag.operators import ordered_rates as O
from skylag.operators import sampling as S
from skylag.plans import base, history_reports, training_reports
from skylag.plans.score_reports import mode_metrics
from skylag.session import new_run_dir, store
from skylag.sources.tables import read_table

# The registered reports stop boosting after this many rounds without a gain in
# validation AUC; the presets wait for 200 (history) and 50 (schedule).
REPORT_PATIENCE = 25
REPORT_HISTORY = replace(B.HISTORY_BOOST, patience=REPORT_PATIENCE)
REPORT_SCHEDULE = replace(B.SCHEDULE_BOOST, patience=REPORT_PATIENCE)

LINEAR_NUMERIC = ["YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "FLIGHT_NUMBER", "DISTANCE", "SCHEDULED_TIME",
                  "SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL", "sched_dep_hour", "sched_dep_minute",
                  "sched_arr_hour", "sched_arr_minute", "is_weekend"]
LINEAR_CATEGORICAL = ["AIRLINE", "ORIGIN_AIRPORT", "ORIGIN_STATE", "DESTINATION_AIRPORT", "DEST_STATE",
                      "sched_dep_period", "sched_arr_period", "distance_bucket"]
ENCODED_CATEGORICAL = ["ORIGIN_STATE", "DEST_STATE", "sched_dep_period", "sched_arr_period", "distance_bucket"]
ENCODED_NUMERIC = LINEAR_NUMERIC + [n for n, _ in E.ENCODING_BANK]
BOOSTED_CATEGORICAL = LINEAR_CATEGORICAL + ["AIRLINE_NAME"]

HISTORY_NUMERIC = (["YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "FLIGHT_NUMBER", "DISTANCE", "SCHEDULED_TIME",
                    "sched_dep_hour", "sched_dep_minute", "sched_arr_hour", "sched_arr_minute", "is_weekend",
                    "day_of_year", "doy_sin", "doy_cos", "origin_logvol", "dest_logvol"]
                   + history_reports.BASELINE_COLUMNS)
HISTORY_CATEGORICAL = history_reports.HISTORY_CATEGORICALS
PRECISION_FLOOR = 0.66


def schedule_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled flights with carrier name, airport states and schedule features."""
    lab = base.labelled_flights(spark, tables_dir)
    airports = read_table(spark, tables_dir, "airports")
    df = enrich.join_airline(lab, read_table(spark, tables_dir, "airlines"), one_per_code=True)
    df = enrich.join_origin(df, airports, {"STATE": "STATE"})
    df = enrich.join_destination(df, airports, {"STATE": "STATE"})
    return cleaning.schedule_features(df)


def _write_json(spark: SparkSession, obj: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(obj, sort_keys=True),)], "value string").write.mode(
        "errorifexists").text(path)


def _write_metrics(scored: DataFrame, path: str, threshold: float, label: str = "delayed") -> None:
    """Test metrics (AUC, precision, recall, F1), confusion matrix and report."""
    decided = scored.withColumn("__pred", C.at_threshold("score", threshold))
    auc = ev.roc_auc(scored, label, "score").first()["auc"]
    metrics = ev.binary_metrics(decided, label, "__pred")
    metrics.withColumns({"auc": F.lit(auc).cast("double"), "threshold": F.lit(threshold)}).write.mode(
        "errorifexists").json(f"{path}/metrics")
    ev.confusion_matrix(decided, label, "__pred").write.mode("errorifexists").json(f"{path}/confusion_matrix")
    ev.classification_report(decided, label, "__pred").write.mode("errorifexists").json(f"{path}/report")


def _save_curve(sweep: DataFrame, choose: Callable[[DataFrame], DataFrame], path: str) -> Row:
    """Save the metrics at every threshold of the grid, with the one that ``choose`` picks marked, and return that one."""
    curve = store(sweep, "threshold_sweep")
    chosen = choose(curve).first()
    curve.withColumn("chosen", (F.col("threshold") == chosen["threshold"]).cast("int")).write.mode("errorifexists").parquet(f"{path}/threshold_curve")
    return chosen


def _scored(model: PipelineModel, df: DataFrame, keep=("flight_id", "delayed")) -> DataFrame:
    return M.positive_score(model.transform(df)).select(*keep, "score")


# --- linear ---------------------------------------------------------------

def _in_parallel(fn, items):
    """``fn`` over independent model candidates, each from its own thread.

    An iterative fit runs one small Spark job per iteration, so one fit at a
    time leaves most of the cluster idle between jobs; the scheduler
    interleaves the candidates' jobs instead (as MLlib's tuning does with
    its ``parallelism`` setting).  Results keep the order of ``items``.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        return list(pool.map(fn, items))


def linear_delay_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit both linear candidates, keep the better by test AUC, tune an F1
    threshold on test, score the test split and save everything."""
    path = out_dir or new_run_dir(spark, "linear_delay_job")
    split = S.stratified_split(schedule_base(spark, tables_dir), "delayed", 0.2, 42)
    split = store(M.with_label(split), "split_flights")
    train = store(S.balanced_weights(split.filter(F.col("split") == "train")), "weighted_training_rows")
    test = split.filter(F.col("split") == "test")
    medians = E.exact_medians(train, LINEAR_NUMERIC)
    total = train.count()
    spread = M.spread_rows(train, total)
    candidates = [("logistic", M.balanced_logistic(float(total), max_iter=200, tol=1e-6)),
                  ("logistic_alpha", M.alpha_logistic())]

    def fit_one(candidate):
        name, est = candidate
        model = M.linear_pipeline(LINEAR_NUMERIC, LINEAR_CATEGORICAL, medians, est).fit(spread)
        return name, model, ev.roc_auc(_scored(model, test), "delayed", "score").first()["auc"] or 0.0

    # The first candidate wins ties.
    name, model, auc = max(_in_parallel(fit_one, candidates), key=lambda r: r[2])
    model.write().save(f"{path}/model")
    scores = _scored(model, test)
    chosen = _save_curve(ev.threshold_sweep(scores, "delayed", "score"), ev.best_f1_threshold, path)
    threshold = float(chosen["threshold"])
    _write_json(spark, {"model": name, "threshold": threshold, "test_auc": auc}, f"{path}/threshold")
    _write_metrics(scores, path, threshold)
    out = scores.select("flight_id", "delayed", "score", F.lit(threshold).alias("threshold"),
                        C.at_threshold("score", threshold).alias("predicted"), F.lit(name).alias("model_name"))
    out.write.mode("errorifexists").parquet(f"{path}/test_scores")
    return spark.read.parquet(f"{path}/test_scores")


# --- encoded ---------------------------------------------------------------

def encoded_delay_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class-balanced logistic model on schedule features with six smoothed
    target encodings fitted on the training split; decisions at 0.5."""
    path = out_dir or new_run_dir(spark, "encoded_delay_job")
    split = S.stratified_split(schedule_base(spark, tables_dir), "delayed", 0.2, 42)
    split = store(M.with_label(split), "split_flights")
    train = split.filter(F.col("split") == "train")
    prior, lookups = E.fit_encoding_bank(train)
    saved = {}
    for n, lk in lookups.items():
        lk.write.mode("errorifexists").parquet(f"{path}/encodings/{n}")
        saved[n] = spark.read.parquet(f"{path}/encodings/{n}")
    _write_json(spark, {"prior": prior, "smoothing": E.SMOOTHING}, f"{path}/encodings/prior")
    # Stored once, since medians, weights and each step of the fit read the rows again.
    encoded = store(E.apply_encoding_bank(split, prior, saved), "encoded_flights")
    train = S.balanced_weights(encoded.filter(F.col("split") == "train"))
    test = encoded.filter(F.col("split") == "test")
    medians = E.exact_medians(train, ENCODED_NUMERIC)
    total = train.count()
    model = M.linear_pipeline(ENCODED_NUMERIC, ENCODED_CATEGORICAL, medians,
                              M.balanced_logistic(float(total), max_iter=250, tol=1e-6)).fit(M.spread_rows(train, total))
    model.write().save(f"{path}/model")
    scores = _scored(model, test)
    _write_metrics(scores, path, 0.5)
    out = scores.select("flight_id", "delayed", "score", C.at_threshold("score", 0.5).alias("predicted"))
    out.write.mode("errorifexists").parquet(f"{path}/test_scores")
    return spark.read.parquet(f"{path}/test_scores")


# --- boosted helpers ---------------------------------------------------------

#: Categories with too many levels for tree splits; trees get their ordered delay rates instead.
WIDE_CATEGORICAL = {"ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "ORIGIN_STATE", "DEST_STATE", "TAIL_NUMBER", "ROUTE"}
#: Pairs of categories that have delay rates of their own.
CATEGORY_PAIRS = [("AIRLINE", "ORIGIN_AIRPORT"), ("AIRLINE", "DESTINATION_AIRPORT")]
_RATE = "__rate"


@dataclass
class BoostedFit:
    """Fitted trees with all that scoring new flights needs."""

    inputs: PipelineModel
    trees: B.BoostedTrees
    counts: DataFrame
    keys: dict[str, list[str]]

    def score(self, flights: DataFrame) -> DataFrame:
        """``flights`` with ``score``; categories not seen in training get the overall delay rate."""
        # As many rows as flights, however small their files: never to be broadcast.
        rated = flights.join(O.apply_rates(flights, self.counts, self.keys).hint("merge"), "flight_id")
        return self.trees.score(self.inputs.transform(rated))

    def importance(self) -> list[tuple[str, float]]:
        """Each input feature with its importance in the kept trees."""
        names = [re.sub(f"({_RATE}|__idx)$", "", c) for c in self.inputs.stages[-1].getInputCols()]
        found = self.trees.trees.featureImportances.toArray()
        return [(name, float(found[i]) if i < len(found) else 0.0) for i, name in enumerate(names)]

    def save(self, spark: SparkSession, path: str) -> None:
        self.inputs.write().save(f"{path}/inputs")
        self.trees.save(spark, path)
        self.counts.write.parquet(f"{path}/category_counts")
        _write_json(spark, self.keys, f"{path}/category_keys")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedFit:
        return cls(PipelineModel.load(f"{path}/inputs"), B.BoostedTrees.load(spark, path), spark.read.parquet(f"{path}/category_counts"),
                   json.loads(spark.read.text(f"{path}/category_keys").first()[0]))


def fit_boosted(train: DataFrame, validation: DataFrame, numeric: list[str], cats: list[str], fill: float, settings: B.BoostSettings) -> BoostedFit:
    """Encode wide categories by ordered rates and boost until the AUC on ``validation`` stops rising."""
    train = store(train, "training_rows")
    keys = {c + _RATE: [c] for c in cats if c in WIDE_CATEGORICAL}
    keys |= {"+".join(pair) + _RATE: list(pair) for pair in CATEGORY_PAIRS if set(pair) <= set(cats)}
    counts = store(O.final_counts(train, keys), "category_counts")
    rated = store(train.join(O.training_rates(train, keys).hint("merge"), "flight_id"), "encoded_training_rows")
    inputs = M.tree_inputs([*numeric, *keys], [c for c in cats if c not in WIDE_CATEGORICAL], fill).fit(rated)
    judged = inputs.transform(validation.join(O.apply_rates(validation, counts, keys).hint("merge"), "flight_id"))
    return BoostedFit(inputs, B.boost(inputs.transform(rated), judged, settings), counts, keys)


# --- boosted (schedule only) -------------------------------------------------

def boosted_delay_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      settings: B.BoostSettings = REPORT_SCHEDULE, sample_rows: int = training_reports.SAMPLE_ROWS) -> DataFrame:
    """Boosted trees on schedule features, stopped by the test AUC, with the F1 threshold of the test flights."""
    path = out_dir or new_run_dir(spark, "boosted_delay_job")
    df = cleaning.sanitize_categoricals(schedule_base(spark, tables_dir), BOOSTED_CATEGORICAL)
    split = store(M.with_label(S.stratified_split(df, "delayed", 0.2, 42)), "split_flights")
    train = S.stratified_sample(split.filter(F.col("split") == "train"), sample_rows)
    train = S.positive_weight_column(train, "delayed", 1.0)
    test = split.filter(F.col("split") == "test")
    # Trees split a below-range sentinel away from real values, so missing
    # numbers get -1 rather than an imputed value.
    fit = fit_boosted(train, test, LINEAR_NUMERIC, BOOSTED_CATEGORICAL, -1.0, settings)
    fit.save(spark, f"{path}/model")
    scores = store(fit.score(test).select("flight_id", "delayed", "score"), "scored_flights")
    chosen = _save_curve(ev.threshold_sweep(scores, "delayed", "score"), ev.best_f1_threshold, path)
    threshold = float(chosen["threshold"])
    _write_json(spark, {"threshold": threshold, "best_round": fit.trees.best_round}, f"{path}/threshold")
    _write_metrics(scores, path, threshold)
    out = scores.select("flight_id", "delayed", "score", F.lit(threshold).alias("threshold"),
                        C.at_threshold("score", threshold).alias("predicted"))
    out.write.mode("errorifexists").parquet(f"{path}/test_scores")
    return spark.read.parquet(f"{path}/test_scores")


# --- history -----------------------------------------------------------------

@dataclass
class HistoryRun:
    path: str
    fit: BoostedFit
    scored: DataFrame
    pi_source: float
    pi_target: float
    a: float
    b: float


def history_numeric(operational: bool) -> list[str]:
    return HISTORY_NUMERIC + (history_reports.OPERATIONAL_COLUMNS if operational else [])


def fit_history_model(feats: DataFrame, operational: bool, settings: B.BoostSettings,
                      month_cap: int = training_reports.MONTH_CAP) -> tuple[BoostedFit, float]:
    """The fitted trees of the history jobs and the training delay rate."""
    prior = history_reports.training_prior(feats)
    train = S.period_capped_sample(M.with_label(feats).filter(F.col("split") == "train"), "MONTH", month_cap)
    validation = M.with_label(feats).filter(F.col("split") == "validation")
    return fit_boosted(S.positive_weight_column(train, "delayed", 0.85), validation, history_numeric(operational), HISTORY_CATEGORICAL, prior, settings), prior


def run_history_model(spark: SparkSession, feats: DataFrame, operational: bool, path: str, settings: B.BoostSettings = REPORT_HISTORY) -> HistoryRun:
    """Fit, calibrate on validation and score validation and test."""
    fit, prior = fit_history_model(feats, operational, settings)
    fit.save(spark, f"{path}/model")
    others = feats.filter(F.col("split").isin("validation", "test"))
    scored = store(fit.score(others).select("flight_id", "flight_date", "split", "delayed", "score"), "scored_flights")
    val = scored.filter(F.col("split") == "validation")
    a, b, _ = cal.platt_fit(val, "delayed", "score")
    pi_target = float(val.agg(F.avg(F.col("delayed").cast("double"))).first()[0])
    out = scored.withColumn("calibrated", C.platt("score", a, b))
    out = out.withColumn("adjusted", C.prior_shift("calibrated", prior, pi_target))
    return HistoryRun(path, fit, out, prior, pi_target, a, b)


def _save_settings(spark: SparkSession, run: HistoryRun, mode: str, floor: float | None, threshold: float) -> None:
    _write_json(spark, {"slope": run.a, "intercept": run.b, "prior_source": run.pi_source,
                        "prior_target": run.pi_target, "threshold": threshold, "feature_mode": mode,
                        "precision_floor": floor, "best_round": run.fit.trees.best_round},
                f"{run.path}/settings_{mode}_{'none' if floor is None else floor}")


def _chosen_threshold(run: HistoryRun, floor: float = PRECISION_FLOOR, score: str = "adjusted") -> Row:
    val = run.scored.filter(F.col("split") == "validation")
    sweep = ev.threshold_sweep(val, "delayed", score, None, 1000, 50, 959)
    return _save_curve(sweep, lambda curve: ev.precision_floor_threshold(curve, floor), run.path)


def history_delay_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      settings: B.BoostSettings = REPORT_HISTORY) -> DataFrame:
    path = out_dir or new_run_dir(spark, "history_delay_job")
    feats = store(history_reports.history_features(spark, tables_dir, operational=False), "history_features")
    run = run_history_model(spark, feats, False, path, settings)
    _save_settings(spark, run, "off", None, 0.5)
    test = run.scored.filter(F.col("split") == "test")
    mode_metrics(test, 0.5).write.mode("errorifexists").json(f"{path}/metrics_by_mode")
    ev.roc_curve(test, "delayed", "calibrated").write.mode("errorifexists").parquet(f"{path}/roc_points")
    out = test.select("flight_id", "delayed", "calibrated", "adjusted",
                      C.at_threshold("adjusted", 0.5).alias("predicted"))
    out.write.mode("errorifexists").parquet(f"{path}/test_scores")
    return spark.read.parquet(f"{path}/test_scores")


def history_operational_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            settings: B.BoostSettings = REPORT_HISTORY) -> DataFrame:
    path = out_dir or new_run_dir(spark, "history_operational_job")
    feats = store(history_reports.history_features(spark, tables_dir, operational=True), "history_features")
    run = run_history_model(spark, feats, True, path, settings)
    chosen = _chosen_threshold(run)
    threshold = float(chosen["threshold"])
    _save_settings(spark, run, "on", PRECISION_FLOOR, threshold)
    test = run.scored.filter(F.col("split") == "test")
    mode_metrics(test, threshold).write.mode("errorifexists").json(f"{path}/metrics_by_mode")
    out = test.select("flight_id", "delayed", "calibrated", "adjusted", F.lit(threshold).alias("threshold"),
                      C.at_threshold("adjusted", threshold).alias("predicted"), F.lit(chosen["mode"]).alias("mode"))
    out.write.mode("errorifexists").parquet(f"{path}/test_scores")
    return spark.read.parquet(f"{path}/test_scores")


def operational_ablation(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         settings: B.BoostSettings = REPORT_HISTORY) -> DataFrame:
    """History model with operational features off and on over one shared
    feature table: AUC, precision, recall and F1 per decision mode."""
    path = out_dir or new_run_dir(spark, "operational_ablation")
    feats = store(history_reports.history_features(spark, tables_dir, operational=True), "history_features")

    def one_mode(toggle):
        mode, on = toggle
        run = run_history_model(spark, feats, on, f"{path}/{mode}", settings)
        threshold = float(_chosen_threshold(run)["threshold"])
        test = run.scored.filter(F.col("split") == "test")
        n_test = test.count()
        m = mode_metrics(test, threshold)
        return m.select(F.lit(mode).alias("feature_mode"), F.col("mode").alias("decision"),
                        F.lit(n_test).cast("long").alias("n_test"), "auc", "precision", "recall", "f1")

    parts = _in_parallel(one_mode, [("off", False), ("on", True)])
    out = parts[0].unionByName(parts[1])
    out.write.mode("errorifexists").parquet(f"{path}/metrics")
    return spark.read.parquet(f"{path}/metrics")


def upcoming_flight_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: date = date(2015, 12, 1),
                           settings: B.BoostSettings = REPORT_HISTORY) -> DataFrame:
    """Delay scores of all flights scheduled in the month that begins on ``as_of``, from what was delivered before it.

    The history model is fitted, calibrated and given its threshold on known
    records alone.  Scores are not shifted to another delay rate, since the
    rate of the coming month is unknown.
    """
    path = out_dir or new_run_dir(spark, "upcoming_flight_scores")
    feats = store(history_reports.upcoming_features(spark, tables_dir, as_of), "upcoming_features")
    run = run_history_model(spark, feats, True, path, settings)
    threshold = float(_chosen_threshold(run, score="calibrated")["threshold"])
    _save_settings(spark, replace(run, pi_target=run.pi_source), "on", PRECISION_FLOOR, threshold)
    out = run.scored.filter(F.col("split") == "test").select(
        "flight_id", "flight_date", "calibrated", F.lit(threshold).alias("threshold"), C.at_threshold("calibrated", threshold).alias("predicted"))
    out.write.mode("errorifexists").parquet(f"{path}/scores")
    return spark.read.parquet(f"{path}/scores")


# --- model-level reports -----------------------------------------------------

def boosted_fit_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       settings: B.BoostSettings = REPORT_HISTORY) -> DataFrame:
    """Validation and test scores of the history model (toggle off); the model
    and its best round are saved."""
    path = out_dir or new_run_dir(spark, "boosted_fit")
    feats = store(history_reports.history_features(spark, tables_dir, operational=False), "history_features")
    fit, _ = fit_history_model(feats, False, settings)
    fit.save(spark, path)
    others = feats.filter(F.col("split").isin("validation", "test"))
    fit.score(others).select("flight_id", "split", "delayed", "score").write.mode("errorifexists").parquet(f"{path}/scores")
    return spark.read.parquet(f"{path}/scores")


def threshold_curves(spark: SparkSession, tables_dir: str, history: B.BoostSettings = REPORT_HISTORY,
                     schedule: B.BoostSettings = REPORT_SCHEDULE) -> DataFrame:
    """Precision, recall and F1 at every threshold that the linear, boosted and operational history jobs weighed, with their choice marked."""
    jobs = {"linear_delay_job": linear_delay_job, "boosted_delay_job": partial(boosted_delay_job, settings=schedule),
            "history_operational_job": partial(history_operational_job, settings=history)}

    def curve(name: str) -> DataFrame:
        path = new_run_dir(spark, name)
        jobs[name](spark, tables_dir, out_dir=path)
        return spark.read.parquet(f"{path}/threshold_curve").select(F.lit(name).alias("job"), "threshold", "precision", "recall", "f1", "chosen")

    return reduce(DataFrame.unionByName, _in_parallel(curve, jobs))


def _latest_boosted_fit(spark: SparkSession, tables_dir: str) -> BoostedFit:
    path = new_run_dir(spark, "boosted_fit")
    boosted_fit_scores(spark, tables_dir, out_dir=path)
    return BoostedFit.load(spark, path)


def boosted_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each input feature of the boosted history model, ranked."""
    rows = _latest_boosted_fit(spark, tables_dir).importance()
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def boosted_test_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved boosted history model and score the test months."""
    fit = _latest_boosted_fit(spark, tables_dir)
    feats = history_reports.history_features(spark, tables_dir, operational=False)
    test = feats.filter(F.col("MONTH").isin(11, 12))
    return fit.score(test).select("flight_id", "score")


def saved_linear_scores(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """``flight_id`` and ``score`` of the test months by a linear pipeline saved earlier, with its own preprocessing."""
    test = M.with_label(schedule_base(spark, tables_dir)).filter(F.col("MONTH").isin(11, 12))
    return _scored(PipelineModel.load(model_path), test, keep=("flight_id",))


def linear_model_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the class-balanced linear pipeline, save it with its preprocessing,
    reload it and score the test months with both copies."""
    path = out_dir or new_run_dir(spark, "model_roundtrip")
    df = store(M.with_label(schedule_base(spark, tables_dir)), "labelled_flights")
    train = S.balanced_weights(df.filter(F.col("MONTH").isin(list(range(1, 9)))))
    medians = E.exact_medians(train, LINEAR_NUMERIC)
    total = train.count()
    model = M.linear_pipeline(LINEAR_NUMERIC, LINEAR_CATEGORICAL, medians,
                              M.balanced_logistic(float(total), max_iter=200, tol=1e-6)).fit(M.spread_rows(train, total))
    model.write().save(f"{path}/model")
    test = df.filter(F.col("MONTH").isin(11, 12))
    saved = _scored(model, test, keep=("flight_id",)).withColumnRenamed("score", "score_saved")
    loaded = saved_linear_scores(spark, tables_dir, f"{path}/model").withColumnRenamed("score", "score_loaded")
    return saved.join(loaded.hint("merge"), "flight_id", "inner")


# --- logistic fits on the sparse design ------------------------------------------

DESIGN_NUMERIC = training_reports.MEDIAN_COLUMNS
DESIGN_CATEGORICAL = training_reports.ONE_HOT_COLUMNS


def _design_training(spark: SparkSession, tables_dir: str):
    df = M.with_label(training_reports.one_hot_inputs(spark, tables_dir))
    df = store(df, "labelled_flights")
    train = store(S.balanced_weights(training_reports.training_rows(df)), "weighted_training_rows")
    medians = E.exact_medians(train, DESIGN_NUMERIC)
    return df, M.spread_rows(train, train.count()), medians


def _coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    return spark.createDataFrame(M.linear_coefficients(model), "position int, coefficient double")


def balanced_logistic_coefficients(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic fit on the design rows."""
    _, train, medians = _design_training(spark, tables_dir)
    model = M.linear_pipeline(DESIGN_NUMERIC, DESIGN_CATEGORICAL, medians,
                              M.balanced_logistic(float(train.count()), max_iter=500, tol=1e-12)).fit(train)
    model.write().save(out_dir or new_run_dir(spark, "logistic_fit"))
    return _coefficients(spark, model)


def alpha_logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, train, medians = _design_training(spark, tables_dir)
    model = M.linear_pipeline(DESIGN_NUMERIC, DESIGN_CATEGORICAL, medians, M.alpha_logistic()).fit(train)
    return _coefficients(spark, model)


def linear_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of both linear candidates on months 9-12; the first best is chosen."""
    df, train, medians = _design_training(spark, tables_dir)
    held = df.filter(F.col("MONTH").isin(9, 10, 11, 12))
    candidates = [(1, "logistic_fit", M.balanced_logistic(float(train.count()), 500, 1e-12)),
                  (2, "logistic_alpha_fit", M.alpha_logistic())]

    def fit_one(candidate):
        rank, name, est = candidate
        model = M.linear_pipeline(DESIGN_NUMERIC, DESIGN_CATEGORICAL, medians, est).fit(train)
        return rank, name, ev.roc_auc(_scored(model, held), "delayed", "score").first()["auc"]

    rows = _in_parallel(fit_one, candidates)
    best = max(rows, key=lambda r: (r[2] if r[2] is not None else -1.0, -r[0]))
    return spark.createDataFrame([(r, n, a, 1 if r == best[0] else 0) for r, n, a in rows],
                                 "rank int, name string, auc double, chosen int")
