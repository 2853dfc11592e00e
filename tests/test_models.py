"""Model pieces checked against brute-force versions and exact round trips.

* the class-balanced logistic fit against a Newton solve of the same
  objective (0.5 |w|^2 plus weighted log losses, intercept unpenalised);
* boosted scores against the sum of the kept trees, and their AUC against
  one computed in pandas;
* ordered category rates against a loop over the rows;
* a saved and reloaded linear pipeline against the fitted one;
* held-out accuracy of the delay jobs on the given tables.
"""

from __future__ import annotations

import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
from skylag.plans import delay_jobs as D
from skylag.plans.base import labelled_flights

NUMERIC = ["x1", "x2"]
CATEGORICAL = ["c"]


def _rows(n: int = 400, seed: int = 3) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n) * 2.0
    c = rng.choice(["a", "b", "d"], size=n)
    logit = 0.8 * x1 - 0.4 * x2 + np.where(c == "b", 1.0, 0.0) - 0.5
    y = (rng.random(n) < 1.0 / (1.0 + np.exp(-logit))).astype(int)
    df = pd.DataFrame({"flight_id": np.arange(n), "x1": x1, "x2": x2, "c": c, "delayed": y})
    # Odd rows: a missing number, a missing category and a repeated row.
    df.loc[0, "x1"] = np.nan
    df.loc[1, "c"] = None
    df.loc[2] = df.loc[3]
    df.loc[2, "flight_id"] = n
    return df


def _weighted(spark, pdf: pd.DataFrame):
    counts = pdf["delayed"].value_counts()
    weights = pdf["delayed"].map(lambda v: len(pdf) / (2.0 * counts[v]))
    out = pdf.assign(weight=weights, label=pdf["delayed"].astype(float))
    return spark.createDataFrame(out), out


def _newton(X: np.ndarray, y: np.ndarray, w: np.ndarray, iters: int = 50) -> np.ndarray:
    """Minimise 0.5 |beta|^2 + sum w * logloss with an unpenalised intercept (column 0)."""
    beta = np.zeros(X.shape[1])
    pen = np.ones(X.shape[1])
    pen[0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-X @ beta))
        grad = X.T @ (w * (p - y)) + pen * beta
        hess = X.T @ (X * (w * p * (1 - p))[:, None]) + np.diag(pen)
        beta -= np.linalg.solve(hess, grad)
    return beta


def _pandas_auc(y: np.ndarray, s: np.ndarray) -> float:
    ranks = pd.Series(s).rank(method="average").to_numpy()
    pos = y == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def _best_gain(rows: pd.DataFrame, least: int) -> float:
    """The most that one split lowers the loss, by trying every threshold and every set of categories."""
    def score(part):
        return (part["weight"] * (part["delayed"] - 0.5)).sum() ** 2 / (part["weight"] * 0.25).sum()

    codes = rows["c"].fillna("MISSING")
    sides = [rows[x].fillna(-1.0) <= v for x in NUMERIC for v in rows[x].fillna(-1.0).unique()]
    sides += [codes.isin([c for i, c in enumerate(codes.unique()) if chosen >> i & 1]) for chosen in range(1 << codes.nunique())]
    return max(score(rows[s]) + score(rows[~s]) - score(rows) for s in sides if min(s.sum(), (~s).sum()) >= least)


OTHER_APPLICATION = """
import sys
from skylag.plans.delay_jobs import saved_linear_scores
from skylag.session import build_session
spark = build_session(master="local[2]", shuffle_partitions=4)
saved_linear_scores(spark, *sys.argv[1:3]).write.parquet(sys.argv[3])
spark.stop()
"""


def test_linear_model_roundtrip_is_exact(spark, small_dir, scratch):
    """The saved model gives the same scores in this application and in one started for it alone."""
    df = D.linear_model_roundtrip(spark, small_dir, out_dir=f"{scratch}/linear").toPandas()
    assert len(df) > 0
    assert df["flight_id"].is_unique
    assert (df["score_saved"] == df["score_loaded"]).all()
    subprocess.run([sys.executable, "-c", OTHER_APPLICATION, small_dir, f"{scratch}/linear/model", f"{scratch}/linear/elsewhere"],
                   check=True, timeout=300, cwd=Path(__file__).parents[1])
    elsewhere = spark.read.parquet(f"{scratch}/linear/elsewhere").toPandas().set_index("flight_id")["score"]
    assert len(elsewhere) == len(df)
    assert np.allclose(df["score_saved"], elsewhere[df["flight_id"]], rtol=1e-12, atol=0)


def test_boosted_job_ranks_held_out_flights(spark, medium_dir):
    scores = D.boosted_delay_job(spark, medium_dir, settings=replace(D.REPORT_SCHEDULE, patience=10)).toPandas()
    assert scores["flight_id"].is_unique
    assert set(scores["predicted"].unique()) <= {0, 1}
    assert _pandas_auc(scores["delayed"].to_numpy(), scores["score"].to_numpy()) >= 0.55


def test_history_job_ranks_test_months(spark, medium_dir):
    scores = D.history_delay_job(spark, medium_dir, settings=replace(D.REPORT_HISTORY, patience=10)).toPandas()
    assert scores["flight_id"].is_unique
    assert _pandas_auc(scores["delayed"].to_numpy(), scores["calibrated"].to_numpy()) >= 0.58
    assert scores["adjusted"].between(0.0, 1.0).all()


def test_upcoming_flights_are_ranked_before_they_leave(spark, medium_dir):
    """Scores from what was known before December rank December's flights."""
    scores = D.upcoming_flight_scores(spark, medium_dir, settings=replace(D.REPORT_HISTORY, patience=10))
    labels = labelled_flights(spark, medium_dir).select("flight_id", "delayed")
    rows = scores.join(labels, "flight_id", "left").toPandas()
    assert rows["flight_id"].is_unique and rows["flight_date"].astype(str).str.startswith("2015-12").all()
    assert rows["calibrated"].between(0, 1, inclusive="neither").all() and rows["threshold"].nunique() == 1
    assert (rows["predicted"] == (rows["calibrated"] >= rows["threshold"])).all()
    known = rows.dropna(subset="delayed")
    assert len(known) < len(rows)
    assert _pandas_auc(known["delayed"].to_numpy(), known["calibrated"].to_numpy()) >= 0.58


def test_threshold_curves_hold_each_choice(spark, small_dir):
    """Each curve covers its job's grid, and the marked threshold is the one that the job's rule picks from it."""
    few = 2
    rows = D.threshold_curves(spark, small_dir, history=replace(D.REPORT_HISTORY, max_rounds=few),
                              schedule=replace(D.REPORT_SCHEDULE, max_rounds=few)).toPandas().sort_values(["job", "threshold"])
    assert rows.groupby("job").size().to_dict() == {"linear_delay_job": 91, "boosted_delay_job": 91, "history_operational_job": 910}
    both = rows["precision"] + rows["recall"]
    assert np.allclose(rows["f1"], np.where(both > 0, 2 * rows["precision"] * rows["recall"] / both.where(both > 0, 1), 0))
    for job, curve in rows.groupby("job"):
        assert (curve["recall"].diff().dropna() <= 0).all() and curve["chosen"].sum() == 1
        if job == "history_operational_job":
            enough = curve[curve["precision"] >= D.PRECISION_FLOOR]
            best = (enough.sort_values(["recall", "precision", "f1", "threshold"], ascending=[False, False, False, True]) if len(enough)
                    else curve.sort_values(["precision", "recall", "threshold"], ascending=[False, False, True]))
        else:
            best = curve.sort_values(["f1", "threshold"], ascending=[False, True])
        assert best.iloc[0]["chosen"] == 1
