"""Feature drift and ordered delay rates of the tables against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd

from skylag.operators.drift import feature_drift
from skylag.plans import history_reports, training_reports


def _brute_drift(pdf: pd.DataFrame, categorical: list[str], numeric: list[str]) -> dict:
    before, want = pdf[pdf["MONTH"].between(1, 8)], {}
    for month in range(9, 13):
        now = pdf[pdf["MONTH"] == month]
        for c in categorical if len(now) else []:
            a, b = (d[c].where(~d[c].isin(["nan", "NaN", "<NA>", "None"])).fillna("MISSING") for d in (before, now))
            shares = pd.concat([a.value_counts(normalize=True), b.value_counts(normalize=True)], axis=1).fillna(0)
            drift = (shares.iloc[:, 0] - shares.iloc[:, 1]).abs().sum() / 2 if len(a) else None
            want[c, month] = (len(now), drift, (b == "MISSING").mean(), (~b.isin(set(a))).mean())
        for c in numeric if len(now) else []:
            a, b = np.sort(before[c].dropna()), np.sort(now[c].dropna())
            at = np.concatenate([a, b])
            gaps = np.abs(np.searchsorted(a, at, "right") / max(len(a), 1) - np.searchsorted(b, at, "right") / max(len(b), 1))
            want[c, month] = (len(now), gaps.max() if len(a) and len(b) else None, now[c].isna().mean(), None)
    return want


def _same(got, want: dict) -> None:
    rows = {(r["feature"], r["MONTH"]): tuple(r)[2:] for r in got.collect()}
    assert rows.keys() == want.keys() and rows
    for key, values in want.items():
        for a, b in zip(rows[key], values):
            assert (a is None) == (b is None) and (a is None or abs(a - b) < 1e-9), key


def test_drift_of_the_odd_tables(spark, odd_dir):
    feats = history_reports.history_features(spark, odd_dir, operational=False).cache()
    cats, nums = history_reports.HISTORY_CATEGORICALS, history_reports.DRIFT_NUMERIC
    _same(feature_drift(feats, cats, nums), _brute_drift(feats.select("MONTH", *cats, *nums).toPandas(), cats, nums))


def test_drift_without_training_or_known_values(spark):
    pdf = pd.DataFrame({"MONTH": [9, 9, 10, 1, 1], "c": ["x", None, "y", "x", "nan"], "v": [1.0, 2.0, None, 1.0, float("nan")]})
    schema = "MONTH int, c string, v double"
    _same(feature_drift(spark.createDataFrame(pdf, schema), ["c"], ["v"]), _brute_drift(pdf, ["c"], ["v"]))
    later = pdf[pdf["MONTH"] > 8]
    rows = feature_drift(spark.createDataFrame(later, schema), ["c"], ["v"]).collect()
    assert len(rows) == 4 and all(r["drift"] is None for r in rows)
    assert feature_drift(spark.createDataFrame(pdf.iloc[3:], schema), ["c"], ["v"]).collect() == []


def test_ordered_rates_of_the_odd_tables(spark, odd_dir):
    got = training_reports.ordered_category_rates(spark, odd_dir).toPandas()
    flights = training_reports.labelled(spark, odd_dir).toPandas()
    assert sorted(got["flight_id"]) == sorted(flights["flight_id"])
    train = flights[flights["MONTH"].between(1, 8)]
    assert sorted(got["position"].dropna()) == list(range(1, len(train) + 1))
    rows = got.merge(flights.assign(tail=flights["TAIL_NUMBER"].where(~flights["TAIL_NUMBER"].isin(["nan", "NaN", "<NA>", "None"])).fillna("MISSING")), on="flight_id")
    prior = train["delayed"].mean()
    trained = rows[rows["split"] == "train"].sort_values("position")
    totals = trained.groupby("tail")["delayed"].agg(["sum", "count"])
    for row in rows[rows["split"] == "test"].head(200).to_dict("records"):
        p, k = totals.loc[row["tail"]] if row["tail"] in totals.index else (0, 0)
        assert abs(row["te_tail"] - (p + 50 * prior) / (k + 50)) < 1e-12
    earlier = trained.groupby("tail")["delayed"]
    k, p = earlier.cumcount(), earlier.cumsum() - trained["delayed"]
    q = ((trained["delayed"].cumsum() - trained["delayed"]) / (trained["position"] - 1)).fillna(0.5)
    assert np.allclose(trained["te_tail"], (p + 50 * q) / (k + 50))
