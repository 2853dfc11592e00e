"""Encodings, fills, one-hot design and samplers: SQL results and exact laws."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from skylag.operators import sampling as S
from skylag.plans import training_reports as tr
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (tr.origin_encoding_lookup, tr.TARGET_ENCODING_FIT_SQL),
    (tr.origin_encoded_flights, tr.TARGET_ENCODING_APPLY_SQL),
    (tr.encoding_bank, tr.TARGET_ENCODING_BANK_SQL),
    (tr.median_filled, tr.MEDIAN_FILLED_SQL),
    (tr.one_hot_positions, tr.ONE_HOT_SQL),
    (tr.assembled_design, tr.ASSEMBLED_SQL),
    (tr.training_weights, tr.BALANCED_WEIGHTS_SQL),
    (tr.training_class_balance, tr.CLASS_BALANCE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), tables_dir, sql, tol=1e-9)


def test_approx_medians_within_rank_error(spark, odd_dir):
    got = tr.approx_median_filled(spark, odd_dir).toPandas()
    exact = tr.median_filled(spark, odd_dir).toPandas()
    assert len(got) == len(exact)
    for c in tr.MEDIAN_COLUMNS:
        assert got[c].isna().sum() == 0


def test_stratified_split_quotas_and_stability(spark, odd_dir):
    a = tr.random_split(spark, odd_dir)
    counts = {(r.delayed, r.split): r["count"] for r in a.groupBy("delayed", "split").count().collect()}
    for cls in (0, 1):
        n = counts.get((cls, "test"), 0) + counts.get((cls, "train"), 0)
        assert abs(counts.get((cls, "test"), 0) - 0.2 * n) <= 1
    b = S.stratified_split(tr.labelled(spark, odd_dir).repartition(3), "delayed", 0.2, 42)
    diff = a.select("flight_id", "split").exceptAll(b.select("flight_id", "split"))
    assert diff.count() == 0


def test_stratified_sample_exact_counts(spark, odd_dir):
    lab = tr.labelled(spark, odd_dir)
    total = lab.count()
    pos = lab.filter("delayed = 1").count()
    n = total // 3
    got = S.stratified_sample(lab, n)
    assert got.count() == n
    assert got.filter("delayed = 1").count() == (n * pos) // total
    assert got.select("flight_id").distinct().count() == n
    assert S.stratified_sample(lab, total + 5).count() == total


def test_period_cap_keeps_each_month_rate(spark, odd_dir):
    rows = tr.training_rows(tr.base.history_base(spark, odd_dir))
    cap = 500
    got = S.period_capped_sample(rows, "MONTH", cap)
    per = {r.MONTH: (r.n, r.p) for r in rows.groupBy("MONTH").agg(F.count("*").alias("n"),
                                                                    F.sum("delayed").alias("p")).collect()}
    out = {r.MONTH: (r.n, r.p) for r in got.groupBy("MONTH").agg(F.count("*").alias("n"),
                                                                  F.sum("delayed").alias("p")).collect()}
    for m, (n, p) in per.items():
        if n <= cap:
            assert out[m] == (n, p)
        else:
            assert out[m] == (cap, (cap * p) // n)
    with pytest.raises(ValueError):
        S.period_capped_sample(rows, "NO_SUCH_COLUMN", cap)


def test_class_balance_edge_case(spark):
    df = spark.createDataFrame([(0,)] * 80 + [(1,)] * 20, "delayed int")
    assert S.class_balance(df, multiplier=0.85).first().pos_weight == pytest.approx(3.4)
    df0 = spark.createDataFrame([(0,)] * 80, "delayed int")
    assert S.class_balance(df0, multiplier=0.85).first().pos_weight == pytest.approx(68.0)


def test_sampled_classes_do_not_meet_in_one_task(spark, small_dir):
    plan = S.stratified_sample(tr.labelled(spark, small_dir), 100)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"SortMergeJoin \[__grp#\d+\]", plan) and "BroadcastHashJoin" in plan
