"""Trailing history features: DuckDB window SQL, chunked plan equal to the
plain plan, edge cases and causality."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from skylag.operators import airport_codes, cleaning
from skylag.operators import history as H
from skylag.plans import history_reports as hr
from tests.oracle import assert_same

CASES = [
    (hr.origin_trailing_departure_delay, hr.TRAILING_MEAN_SQL),
    (hr.baseline_history, hr.HISTORY_BASELINE_SQL),
    (hr.aircraft_history, hr.HISTORY_AIRCRAFT_SQL),
    (hr.origin_history, hr.HISTORY_ORIGIN_SQL),
    (hr.route_history, hr.HISTORY_ROUTE_SQL),
    (hr.scheduled_congestion, hr.CONGESTION_SQL),
    (hr.prior_filled_history, hr.PRIOR_FILLED_SQL),
    (hr.origin_state_period_delay, hr.ORIGIN_STATE_PERIOD_SQL),
    (hr.route_week_delay, hr.ROUTE_WEEK_SQL),
    (hr.repaired_airport_codes, hr.REPAIRED_CODES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_history_matches_sql(spark, request, fn, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), tables_dir, sql, tol=1e-9)


def test_small_chunks_equal_plain_windows(spark, odd_dir):
    """With chunks barely above the largest window, context rows carry the
    frame across chunk borders; the result must equal one window per group."""
    rows = hr.history_rows(spark, odd_dir)
    groups = H.baseline_groups() + H.operational_groups()
    chunked = H.add_history(rows, groups, method="chunked", chunk_rows=181)
    plain = H.add_history(rows, groups, method="plain")
    cols = ["flight_id"] + [f.out for _, fs in groups for f in fs]
    diff = chunked.select(*cols).exceptAll(plain.select(*cols))
    assert diff.count() == 0
    assert chunked.count() == rows.count()


def _series(spark, values):
    day = datetime.date(2015, 1, 1)
    data = [(i + 1, "K", day + datetime.timedelta(days=i), 1000.0, None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(data, "flight_id long, key string, flight_date date, "
                                       "SCHEDULED_DEPARTURE double, v double")


@pytest.mark.parametrize("method", ["chunked", "plain"])
def test_rate_of_previous_rows(spark, method):
    df = _series(spark, [1, 0, 1, 1, 0, 0])
    out = H.trailing_means(df, ["key"], [H.Trailing("t", "v", 3, H.default_min_count(3))], method=method,
                           chunk_rows=4)
    got = [r.t for r in out.orderBy("flight_id").collect()]
    assert got[:3] == [None, None, None]
    assert got[3:] == pytest.approx([2 / 3, 2 / 3, 2 / 3])


@pytest.mark.parametrize("method", ["chunked", "plain"])
def test_null_values_take_a_slot(spark, method):
    df = _series(spark, [10, None, 20, 30, 40, 50])
    out = H.trailing_means(df, ["key"], [H.Trailing("t", "v", 3, 3)], method=method, chunk_rows=3)
    got = [r.t for r in out.orderBy("flight_id").collect()]
    assert got == [None, None, None, None, None, 30.0]


def test_null_flag_counts_as_zero(spark):
    df = _series(spark, [1, None, 1, 0, 0]).withColumn("flag_weather_delay", F.col("v").cast("int"))
    df = df.withColumn("__weather", F.coalesce("flag_weather_delay", F.lit(0)))
    out = H.trailing_means(df, ["key"], [H.Trailing("t", "__weather", 3, 3)], chunk_rows=3)
    got = [r.t for r in out.orderBy("flight_id").collect()]
    assert got[:3] == [None, None, None]
    assert got[3:] == pytest.approx([2 / 3, 1 / 3])


def test_rows_of_a_grouping_move_once(spark, small_dir):
    """Cutting large groups into chunks costs no further shuffle of the rows."""
    flights = cleaning.calendar_date(cleaning.labelled_flights(spark.read.parquet(f"{small_dir}/flights.parquet")))
    out = H.trailing_means(flights, ["AIRLINE"], [H.Trailing("t", "delayed", 7, 7)], chunk_rows=50)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "__chunk" in plan and plan.count("Exchange hashpartitioning") == 1


def test_features_of_all_flights_are_not_broadcast(spark, small_dir):
    """They grow with the flights, so they must not pass through one machine, small as their files may be."""
    plan = H.add_history(hr.history_rows(spark, small_dir), H.baseline_groups())._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_windows_below_three_need_a_minimum():
    with pytest.raises(ValueError):
        H.default_min_count(2)
    assert H.default_min_count(2, 5) == 2
    assert H.default_min_count(180) == 20


def test_label_change_does_not_leak_backwards(spark, small_dir):
    """Flipping one flight's label changes no feature of that flight or of
    any flight before it in its groups."""
    rows = hr.history_rows(spark, small_dir)
    target = rows.orderBy("flight_date", "flight_id").select("flight_id", "flight_date").collect()[len(
        rows.take(1)) * 100]
    flipped = rows.withColumn("delayed", F.when(F.col("flight_id") == target.flight_id, 1 - F.col("delayed"))
                              .otherwise(F.col("delayed")))
    groups = H.baseline_groups()
    cols = ["flight_id"] + [f.out for _, fs in groups for f in fs]
    a = H.add_history(rows, groups).filter(F.col("flight_date") <= target.flight_date).select(*cols)
    b = H.add_history(flipped, groups).filter(F.col("flight_date") <= target.flight_date).select(*cols)
    same_day_later = rows.filter((F.col("flight_date") == target.flight_date)).select("flight_id")
    a = a.join(same_day_later, "flight_id", "left_anti").unionByName(
        a.filter(F.col("flight_id") == target.flight_id))
    b = b.join(same_day_later, "flight_id", "left_anti").unionByName(
        b.filter(F.col("flight_id") == target.flight_id))
    assert a.exceptAll(b).count() == 0


def test_cutoffs_match_brute_force(spark, odd_dir):
    """The last flights of the group before the day, or month, counted one by one."""
    groups = [(["ORIGIN_AIRPORT"], [H.Trailing("a", "delayed", 7, 3), H.Trailing("b", "__dep_delay", 30, 20)]),
              (["AIRLINE", "DAY_OF_WEEK"], [H.Trailing("c", "delayed", 5, 5)])]
    base = hr.history_rows(spark, odd_dir)
    got = {(r.flight_id, r.cutoff): (r.a, r.b, r.c) for r in H.cutoff_history(base, groups, chunk_rows=31).collect()}
    rows = base.select("*", H.DERIVED_VALUES["__dep_delay"]().alias("__dep_delay")).collect()
    rows.sort(key=lambda r: (r.flight_date, r.SCHEDULED_DEPARTURE is not None, r.SCHEDULED_DEPARTURE or 0, r.flight_id))
    assert len(got) == 2 * len(rows)
    members = {}
    for keys, _ in groups:
        for r in rows:
            members.setdefault((*keys, *[r[k] for k in keys]), []).append(r)
    for r in rows[::5]:
        for cutoff, end in (("day", r.flight_date), ("month", r.flight_date.replace(day=1))):
            want = []
            for keys, feats in groups:
                known = [x for x in members[(*keys, *[r[k] for k in keys])] if x.flight_date < end]
                for f in feats:
                    values = [x[f.value] for x in known[-f.window:] if x[f.value] is not None]
                    want.append(sum(values) / len(values) if len(values) >= f.min_count else None)
            assert got[r.flight_id, cutoff] == pytest.approx(tuple(want)), (r.flight_id, cutoff)


def test_upcoming_flights_see_only_what_was_known(spark, small_dir, scratch):
    """Other outcomes of the coming month, and other late deliveries, change no feature; history equals a loop over known flights."""
    as_of = datetime.date(2015, 12, 1)
    flights = spark.read.parquet(f"{small_dir}/flights.parquet")
    late = F.col("loaded_at") >= F.to_timestamp(F.lit("2015-12-01 00:00:00"))
    changed = flights.withColumns({"ARRIVAL_DELAY": F.when(late, 500.0).otherwise(F.col("ARRIVAL_DELAY")),
                                   "DEPARTURE_DELAY": F.when(late, -9.0).otherwise(F.col("DEPARTURE_DELAY")),
                                   "CANCELLED": F.when(late, F.lit(1).cast("short")).otherwise(F.col("CANCELLED"))})
    changed.write.parquet(f"{scratch}/late_outcomes/flights.parquet")
    spark.read.parquet(f"{small_dir}/airports.parquet").write.parquet(f"{scratch}/late_outcomes/airports.parquet")
    first, second = (hr.upcoming_features(spark, d, as_of).drop("loaded_at").toPandas().set_index("flight_id").sort_index()
                     for d in (small_dir, f"{scratch}/late_outcomes"))
    assert first.equals(second)

    december = {r[0] for r in flights.filter("MONTH = 12").select("flight_id").collect()}
    scored = first[first["split"] == "test"]
    assert set(scored.index) == december and scored["delayed"].isna().all()
    known = first[first["split"] != "test"].sort_values(["flight_date", "SCHEDULED_DEPARTURE", "flight_id"], na_position="first")
    for carrier, rows in scored.groupby("AIRLINE"):
        before = known.loc[known["AIRLINE"] == carrier, "delayed"].tail(7)
        want = before.mean() if len(before) == 7 else None
        assert rows["te_airline_w7"].isna().all() if want is None else rows["te_airline_w7"].tolist() == pytest.approx([want] * len(rows))


def test_ids_take_the_code_with_the_same_distances(spark, medium_dir, scratch):
    """Most October flights get real codes, so that they join their airports; no two ids share a code."""
    hr.repaired_airport_codes(spark, medium_dir, out_dir=f"{scratch}/codes")
    matches = spark.read.parquet(f"{scratch}/codes/matches").toPandas()
    assert len(matches) > 0 and matches["code"].is_unique and matches["id"].is_unique
    october = spark.read.parquet(f"{scratch}/codes/history_base").filter("MONTH = 10")
    left = {r.id: r.flights for r in spark.read.parquet(f"{scratch}/codes/unmatched_ids").collect()}
    assert october.filter("ORIGIN_STATE is not null").count() > 0 and not set(left) & set(matches["id"])


def test_equally_like_airports_are_not_matched(spark):
    """Distances made up so that one id fits one code, and another fits two codes equally well."""
    sets = {"AAA": [1, 2, 3, 4], "BBB": [10, 11, 12], "CCC": [10, 11, 12], "10001": [1, 2, 3], "10002": [10, 11, 12], "10003": [1, 2]}
    rows = [(airport, not airport.isdigit(), float(d)) for airport, ds in sets.items() for d in ds]
    got = airport_codes.match_ids(spark.createDataFrame(rows, "airport string, known boolean, distance double")).collect()
    assert [tuple(r) for r in got] == [("10001", "AAA", 3, 0.75)]
