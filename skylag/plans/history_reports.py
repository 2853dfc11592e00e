"""The history feature table and its parts: scheduled congestion, trailing
delay rates by carrier, airport, route, slot and weekday, and the
operational aircraft, origin and route history.

The base is the labelled flights with a real flight date.  History runs over
all months before any split, in the order (flight_date, scheduled departure
with nulls first, flight_id); each feature sees only earlier flights of its
group.  ``*_SQL`` constants state the same columns as DuckDB window SQL.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.functions import columns as C
from skylag.operators import airport_codes, cleaning, drift, enrich
from skylag.operators import history as H
from skylag.plans import base
from skylag.session import new_run_dir, store
from skylag.sources.tables import read_table

HIST = base.HISTORY_BASE_SQL

# Categorical columns of the history job, spelled with MISSING after the windows.
HISTORY_CATEGORICALS = ["AIRLINE", "ORIGIN_AIRPORT", "ORIGIN_STATE", "DESTINATION_AIRPORT", "DEST_STATE",
                        "sched_dep_period", "sched_arr_period", "distance_bucket", "TAIL_NUMBER", "ROUTE"]

# Outcomes that no history feature reads; jobs drop them before rows move.
UNUSED_OUTCOMES = [c for c in cleaning.LEAKAGE_COLUMNS if c not in ("TAIL_NUMBER", "DEPARTURE_DELAY")]

BASELINE_COLUMNS = [f.out for _, feats in H.baseline_groups() for f in feats]
OPERATIONAL_COLUMNS = [f.out for _, feats in H.operational_groups() for f in feats]


def _with_schedule_columns(dated: DataFrame) -> DataFrame:
    """Add clock, calendar, route and delay-cause columns."""
    df = cleaning.schedule_features(dated)
    df = cleaning.cyclic_day(df)
    df = cleaning.delay_cause_flags(df)
    return df.withColumn("ROUTE", C.route_key("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"))


def history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History base with clock, calendar, route and delay-cause columns."""
    return _with_schedule_columns(base.history_base(spark, tables_dir))


def _with_states(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the states of both airports."""
    return enrich.join_destination(enrich.join_origin(df, airports, {"STATE": "STATE"}), airports, {"STATE": "STATE"})


def history_features(spark: SparkSession, tables_dir: str, operational: bool = True,
                     method: str = "chunked", enrich_states: bool = True) -> DataFrame:
    """The full feature table (not written): schedule, calendar, congestion,
    trailing delay rates and, with ``operational``, aircraft, origin and route
    history; categoricals spelled with MISSING; ``split`` by month."""
    # Traffic is counted first, while the rows that move for it are narrow.
    df = _with_schedule_columns(H.congestion(base.history_base(spark, tables_dir))).drop(*UNUSED_OUTCOMES)
    if enrich_states:
        df = _with_states(df, read_table(spark, tables_dir, "airports"))
    groups = H.baseline_groups() + (H.operational_groups() if operational else [])
    df = H.add_history(df, groups, method=method)
    df = cleaning.sanitize_categoricals(df, HISTORY_CATEGORICALS)
    return base.month_split(df)


def upcoming_features(spark: SparkSession, tables_dir: str, as_of: date) -> DataFrame:
    """Features of the flights known on ``as_of``, the first of a month, and of those scheduled in that month.

    The latter have ``split`` test and no outcome.  Every flight sees only
    history from before its own month, as a score given ahead of the month
    would.  ``split`` is null for known flights of months 11 and 12.
    """
    flights = base.known_and_upcoming(base.flights(spark, tables_dir), as_of)
    df = _with_states(_with_schedule_columns(flights), read_table(spark, tables_dir, "airports"))
    df = store(H.congestion(df), "schedule_features")
    history = H.cutoff_history(df, H.baseline_groups() + H.operational_groups(), cutoffs=["month"]).drop("cutoff")
    known_split = F.when(F.col("MONTH") <= 10, C.split_by_month("MONTH"))
    return (cleaning.sanitize_categoricals(df.join(history.hint("merge"), "flight_id"), HISTORY_CATEGORICALS)
            .withColumn("split", F.when(F.col("flight_date") >= as_of, "test").otherwise(known_split)))


# Both airports of each current flight, with numeric ids replaced by the codes they stand for.
REPAIRED_CODES_SQL = f"""
WITH f AS ({base.CURRENT_FLIGHTS_SQL}),
d AS (SELECT DISTINCT airport, distance, airport IN (SELECT IATA_CODE FROM airports) AS known FROM (
        SELECT ORIGIN_AIRPORT AS airport, DISTANCE AS distance FROM f UNION ALL SELECT DESTINATION_AIRPORT, DISTANCE FROM f)
      WHERE airport IS NOT NULL AND distance IS NOT NULL AND NOT isnan(distance)),
n AS (SELECT airport, count(*) AS n FROM d GROUP BY airport),
p AS (SELECT i.airport AS id, c.airport AS code, count(*) AS shared, count(*) / (any_value(ni.n) + any_value(nc.n) - count(*)) AS likeness
      FROM d i JOIN d c USING (distance) JOIN n ni ON ni.airport = i.airport JOIN n nc ON nc.airport = c.airport
      WHERE NOT i.known AND regexp_full_match(i.airport, '[0-9]{{5}}') AND c.known GROUP BY ALL),
m AS (SELECT id, code FROM p WHERE shared >= 3
      AND NOT EXISTS (SELECT 1 FROM p o WHERE o.id = p.id AND o.code <> p.code AND o.likeness >= p.likeness)
      AND NOT EXISTS (SELECT 1 FROM p o WHERE o.code = p.code AND o.id <> p.id AND o.likeness >= p.likeness))
SELECT flight_id, coalesce(a.code, ORIGIN_AIRPORT) AS ORIGIN_AIRPORT, coalesce(b.code, DESTINATION_AIRPORT) AS DESTINATION_AIRPORT
FROM f LEFT JOIN m a ON a.id = ORIGIN_AIRPORT LEFT JOIN m b ON b.id = DESTINATION_AIRPORT
"""


def repaired_airport_codes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both airports of every current flight, with numeric ids replaced by the codes they stand for.

    Saves the matches, the ids left without a code, and a folder ``tables``
    with the repaired flights and the airports, from which the history jobs
    can start; the base table of those jobs is built from it.
    """
    path = out_dir or new_run_dir(spark, "airport_codes")
    airports = read_table(spark, tables_dir, "airports")
    current = store(base.current_flights(spark, tables_dir), "current_flights")
    matches = airport_codes.stored_matches(current, airports)
    matches.write.parquet(f"{path}/matches")
    airport_codes.replace_ids(current, matches).write.parquet(f"{path}/tables/flights.parquet")
    airports.write.parquet(f"{path}/tables/airports.parquet")
    repaired = base.flights(spark, f"{path}/tables")
    airport_codes.unmatched_ids(repaired).write.parquet(f"{path}/unmatched_ids")
    _with_states(history_rows(spark, f"{path}/tables"), airports).write.parquet(f"{path}/history_base")
    return repaired.select("flight_id", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")


FEATURE_TABLE_COLUMNS = (["flight_id", "delayed", "MONTH", "split", "day_of_year", "doy_sin", "doy_cos",
                          "sched_dep_hour", "sched_dep_period", "distance_bucket", "is_weekend", "ROUTE",
                          "TAIL_NUMBER", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "ORIGIN_STATE",
                          "DEST_STATE", "origin_logvol", "dest_logvol"] + BASELINE_COLUMNS)


def write_feature_table(df: DataFrame, path: str) -> DataFrame:
    """Write a feature table partitioned by split and return it read back."""
    df.write.mode("errorifexists").partitionBy("split").parquet(path)
    return df.sparkSession.read.parquet(path)


def history_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history feature table (operational toggle on), partitioned by split."""
    df = history_features(spark, tables_dir, operational=True)
    cols = FEATURE_TABLE_COLUMNS + OPERATIONAL_COLUMNS
    path = out_dir or new_run_dir(spark, "history_features")
    return write_feature_table(df.select(*cols), path)


def _trailing_sql(out: str, keys: list[str], value: str, window: int, min_count: int) -> str:
    frame = (f"OVER (PARTITION BY {', '.join(keys)} ORDER BY flight_date, SCHEDULED_DEPARTURE NULLS FIRST, "
             f"flight_id ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING)")
    return f"CASE WHEN count({value}) {frame} >= {min_count} THEN avg({value}) {frame} END AS {out}"


_DEP_HOUR_SQL = ("CASE WHEN SCHEDULED_DEPARTURE IS NOT NULL AND SCHEDULED_DEPARTURE >= 0 AND SCHEDULED_DEPARTURE < 2400 "
                 "AND CAST(floor(SCHEDULED_DEPARTURE) AS BIGINT) % 100 <= 59 "
                 "THEN CAST(floor(floor(SCHEDULED_DEPARTURE) / 100) AS INTEGER) END")
_ARR_HOUR_SQL = _DEP_HOUR_SQL.replace("SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL")

# History base with the departure hour, route key and cause flags, for DuckDB.
HISTORY_ROWS_SQL = f"""
SELECT *, {_DEP_HOUR_SQL} AS sched_dep_hour, {_ARR_HOUR_SQL} AS sched_arr_hour,
  coalesce(ORIGIN_AIRPORT, 'nan') || '_' || coalesce(DESTINATION_AIRPORT, 'nan') AS ROUTE,
  CASE WHEN coalesce(WEATHER_DELAY, 0) > 0 THEN 1 ELSE 0 END AS flag_weather_delay,
  CASE WHEN coalesce(AIR_SYSTEM_DELAY, 0) > 0 THEN 1 ELSE 0 END AS flag_system_delay,
  CASE WHEN coalesce(LATE_AIRCRAFT_DELAY, 0) > 0 THEN 1 ELSE 0 END AS flag_late_aircraft
FROM ({HIST})
"""


def _bank_sql(groups: list[tuple[list[str], list[tuple[str, str, int, int]]]]) -> str:
    cols = []
    for keys, feats in groups:
        for out, value, w, m in feats:
            cols.append(_trailing_sql(out, keys, value, w, m))
    return f"SELECT flight_id, {', '.join(cols)} FROM ({HISTORY_ROWS_SQL})"


# Mean departure delay of the previous 30 flights from the same origin (at least 20 known).
TRAILING_MEAN_SQL = f"""
SELECT flight_id, ORIGIN_AIRPORT, {_trailing_sql('trailing', ['ORIGIN_AIRPORT'], 'DEPARTURE_DELAY', 30, 20)}
FROM ({HIST})
"""

# The eleven always-built trailing delay rates.
HISTORY_BASELINE_SQL = _bank_sql([
    (["AIRLINE"], [("te_airline_w7", "delayed", 7, 7), ("te_airline_w30", "delayed", 30, 20)]),
    (["ORIGIN_AIRPORT"], [("te_origin_w7", "delayed", 7, 7), ("te_origin_w30", "delayed", 30, 20)]),
    (["DESTINATION_AIRPORT"], [("te_dest_w7", "delayed", 7, 7), ("te_dest_w30", "delayed", 30, 20)]),
    (["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"], [("te_route_w7", "delayed", 7, 7),
                                                 ("te_route_w30", "delayed", 30, 20)]),
    (["ORIGIN_AIRPORT", "sched_dep_hour"], [("te_origin_hour_w7", "delayed", 7, 7),
                                            ("te_origin_hour_w30", "delayed", 30, 20)]),
    (["ORIGIN_AIRPORT", "DAY_OF_WEEK"], [("te_origin_dow_w30", "delayed", 30, 20)]),
])

# Trailing departure delay and delay rate of the same aircraft.
HISTORY_AIRCRAFT_SQL = _bank_sql([
    (["TAIL_NUMBER"], [("tail_dep_delay_mean_w3", "DEPARTURE_DELAY", 3, 3),
                       ("tail_dep_delay_mean_w5", "DEPARTURE_DELAY", 5, 5),
                       ("tail_dep_delay_mean_w10", "DEPARTURE_DELAY", 10, 10),
                       ("tail_delayed_rate_w5", "delayed", 5, 5), ("tail_delayed_rate_w10", "delayed", 10, 10)]),
])

# Trailing departure delay and cause rates at the origin and origin hour.
HISTORY_ORIGIN_SQL = _bank_sql([
    (["ORIGIN_AIRPORT"], [("origin_dep_delay_mean_w30", "DEPARTURE_DELAY", 30, 20),
                          ("origin_dep_delay_mean_w90", "DEPARTURE_DELAY", 90, 20),
                          ("origin_weather_rate_w90", "flag_weather_delay", 90, 20),
                          ("origin_weather_rate_w180", "flag_weather_delay", 180, 20),
                          ("origin_system_rate_w90", "flag_system_delay", 90, 20),
                          ("origin_system_rate_w180", "flag_system_delay", 180, 20),
                          ("origin_late_aircraft_rate_w90", "flag_late_aircraft", 90, 20),
                          ("origin_late_aircraft_rate_w180", "flag_late_aircraft", 180, 20)]),
    (["ORIGIN_AIRPORT", "sched_dep_hour"], [("origin_hour_dep_delay_mean_w30", "DEPARTURE_DELAY", 30, 20)]),
])

# Trailing departure delay and delay rate on the same directed route.
HISTORY_ROUTE_SQL = f"""
SELECT flight_id, ROUTE, {_trailing_sql('route_dep_delay_mean_w30', ['ROUTE'], 'DEPARTURE_DELAY', 30, 20)},
       {_trailing_sql('route_delayed_rate_w30', ['ROUTE'], 'delayed', 30, 20)}
FROM ({HISTORY_ROWS_SQL})
"""

# Departures and arrivals per (date, airport, hour) with log volumes.
CONGESTION_SQL = f"""
SELECT flight_id,
  count(*) OVER (PARTITION BY flight_date, ORIGIN_AIRPORT, sched_dep_hour) AS origin_day_hour_volume,
  count(*) OVER (PARTITION BY flight_date, DESTINATION_AIRPORT, sched_arr_hour) AS dest_day_hour_volume,
  ln(1 + count(*) OVER (PARTITION BY flight_date, ORIGIN_AIRPORT, sched_dep_hour)) AS origin_logvol,
  ln(1 + count(*) OVER (PARTITION BY flight_date, DESTINATION_AIRPORT, sched_arr_hour)) AS dest_logvol
FROM ({HISTORY_ROWS_SQL})
"""


def _one_grouping(spark: SparkSession, tables_dir: str, groups, cols: list[str],
                  method: str = "chunked") -> DataFrame:
    df = H.add_history(history_rows(spark, tables_dir).drop(*UNUSED_OUTCOMES), groups, method=method)
    return df.select("flight_id", *cols)


def origin_trailing_departure_delay(spark: SparkSession, tables_dir: str, window: int = 30,
                                    min_count: int | None = None, method: str = "chunked") -> DataFrame:
    """Per origin, mean departure delay of the previous ``window`` flights."""
    m = H.default_min_count(window, min_count)
    feat = H.Trailing("trailing", "__dep_delay", window, m)
    df = H.add_history(base.history_base(spark, tables_dir), [(["ORIGIN_AIRPORT"], [feat])], method=method)
    return df.select("flight_id", "ORIGIN_AIRPORT", "trailing")


def baseline_history(spark: SparkSession, tables_dir: str, method: str = "chunked") -> DataFrame:
    return _one_grouping(spark, tables_dir, H.baseline_groups(), BASELINE_COLUMNS, method)


def aircraft_history(spark: SparkSession, tables_dir: str, method: str = "chunked") -> DataFrame:
    feats = H.aircraft_features()
    return _one_grouping(spark, tables_dir, [(["TAIL_NUMBER"], feats)], [f.out for f in feats], method)


def origin_history(spark: SparkSession, tables_dir: str, method: str = "chunked") -> DataFrame:
    groups = [(["ORIGIN_AIRPORT"], H.origin_features()),
              (["ORIGIN_AIRPORT", "sched_dep_hour"], H.origin_hour_features())]
    return _one_grouping(spark, tables_dir, groups, [f.out for _, fs in groups for f in fs], method)


def route_history(spark: SparkSession, tables_dir: str, method: str = "chunked") -> DataFrame:
    feats = H.route_features()
    return _one_grouping(spark, tables_dir, [(["ROUTE"], feats)], ["ROUTE"] + [f.out for f in feats], method)


def cutoff_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trailing features as known before the flight's day and before its month, a row for each."""
    groups = H.baseline_groups() + H.operational_groups()
    return H.cutoff_history(history_rows(spark, tables_dir).drop(*UNUSED_OUTCOMES), groups).select("flight_id", "cutoff", *BASELINE_COLUMNS, *OPERATIONAL_COLUMNS)


def scheduled_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = H.congestion(base.history_base(spark, tables_dir))
    return df.select("flight_id", "origin_day_hour_volume", "dest_day_hour_volume", "origin_logvol", "dest_logvol")


PRIOR_FILLED_COLUMNS = BASELINE_COLUMNS + ["origin_logvol", "dest_logvol"]


def fill_with_prior(df: DataFrame, cols: list[str], label: str = "delayed", split: str = "split") -> DataFrame:
    """Replace nulls of ``cols`` with the training delay rate (train-split rows).

    The prior is one aggregate over the training rows; only that scalar
    reaches the driver, and it is applied as a literal.
    """
    prior = training_prior(df, label, split)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(prior)) for c in cols})


def training_prior(df: DataFrame, label: str = "delayed", split: str = "split") -> float:
    """Mean label over the train split (one scalar)."""
    value = df.filter(F.col(split) == "train").agg(F.avg(F.col(label).cast("double"))).first()[0]
    if value is None:
        raise ValueError("no training rows to take the prior from")
    return float(value)


# History columns with nulls replaced by the training delay rate.
PRIOR_FILLED_SQL = f"""
WITH h AS (SELECT b.*, c.origin_logvol, c.dest_logvol,
             CASE WHEN r.MONTH BETWEEN 1 AND 8 THEN 'train' WHEN r.MONTH IN (9, 10) THEN 'validation'
                  WHEN r.MONTH IN (11, 12) THEN 'test' END AS split, r.delayed
           FROM ({HISTORY_BASELINE_SQL}) b JOIN ({CONGESTION_SQL}) c USING (flight_id)
           JOIN ({HIST}) r USING (flight_id)),
p AS (SELECT avg(delayed) AS prior FROM h WHERE split = 'train')
SELECT flight_id, split, {', '.join(f'coalesce({c}, p.prior) AS {c}' for c in BASELINE_COLUMNS + ['origin_logvol', 'dest_logvol'])}
FROM h, p
"""


def prior_filled_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History features (toggle off) with every null replaced by the training prior."""
    df = history_features(spark, tables_dir, operational=False, enrich_states=False)
    return fill_with_prior(df, PRIOR_FILLED_COLUMNS).select("flight_id", "split", *PRIOR_FILLED_COLUMNS)


# Test-month flights per origin state and departure period: observed delay
# rate against the origin's trailing 30-flight delay rate.
ORIGIN_STATE_PERIOD_SQL = f"""
WITH h AS (SELECT r.flight_id, r.MONTH, r.delayed, r.sched_dep_hour, b.te_origin_w30, a.STATE AS ORIGIN_STATE
           FROM ({HISTORY_ROWS_SQL}) r JOIN ({HISTORY_BASELINE_SQL}) b USING (flight_id)
           LEFT JOIN airports a ON r.ORIGIN_AIRPORT = a.IATA_CODE),
p AS (SELECT *, CASE WHEN sched_dep_hour IS NULL THEN NULL WHEN sched_dep_hour BETWEEN 5 AND 11 THEN 'morning'
             WHEN sched_dep_hour BETWEEN 12 AND 17 THEN 'afternoon' WHEN sched_dep_hour BETWEEN 18 AND 22 THEN 'evening'
             ELSE 'night' END AS sched_dep_period FROM h WHERE MONTH IN (11, 12))
SELECT ORIGIN_STATE, sched_dep_period, count(*) AS flights, sum(delayed) AS delayed_flights,
       avg(delayed) AS observed_rate, avg(te_origin_w30) AS trailing_rate
FROM p GROUP BY ALL
"""


def origin_state_period_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For test-month flights, per origin state and part of day: flights,
    observed delay rate and mean trailing 30-flight origin delay rate."""
    rows = history_rows(spark, tables_dir)
    airports = read_table(spark, tables_dir, "airports")
    rows = enrich.join_origin(rows, airports, {"STATE": "STATE"})
    feats = [(["ORIGIN_AIRPORT"], [H.Trailing("te_origin_w30", "delayed", 30, H.default_min_count(30))])]
    df = H.add_history(rows, feats).filter(F.col("MONTH").isin(11, 12))
    return (df.groupBy("ORIGIN_STATE", "sched_dep_period")
              .agg(F.count(F.lit(1)).alias("flights"), F.sum("delayed").cast("long").alias("delayed_flights"),
                   F.avg("delayed").alias("observed_rate"), F.avg("te_origin_w30").alias("trailing_rate")))


# Per directed route and week (Monday start): volume, observed delay rate and
# the mean trailing 30-flight route delay rate the history features carried.
ROUTE_WEEK_SQL = f"""
SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, CAST(date_trunc('week', flight_date) AS DATE) AS week_start,
  count(*) AS flights, sum(delayed) AS delayed_flights, avg(delayed) AS observed_rate,
  avg(te_route_w30) AS trailing_rate, count(te_route_w30) AS flights_with_history
FROM (SELECT flight_date, ORIGIN_AIRPORT, DESTINATION_AIRPORT, delayed,
             {_trailing_sql('te_route_w30', ['ORIGIN_AIRPORT', 'DESTINATION_AIRPORT'], 'delayed', 30, 20)}
      FROM ({HISTORY_ROWS_SQL}))
GROUP BY ALL
"""


def route_week_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly delay rate and volume per directed route next to the route's
    trailing 30-flight delay rate, to watch route-level drift of the history
    features: a week whose observed rate leaves its trailing rate far behind
    marks a route whose feature lags its traffic.

    The trailing rate uses the skew-safe history plan; the weekly grouping is
    map-side combined, so a hub route's week is pre-aggregated per task.
    """
    rows = history_rows(spark, tables_dir)
    feats = [(["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"],
              [H.Trailing("te_route_w30", "delayed", 30, H.default_min_count(30))])]
    df = H.add_history(rows, feats)
    week = F.date_trunc("week", F.col("flight_date")).cast("date").alias("week_start")
    return (df.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", week)
              .agg(F.count(F.lit(1)).alias("flights"), F.sum("delayed").cast("long").alias("delayed_flights"),
                   F.avg("delayed").alias("observed_rate"), F.avg("te_route_w30").alias("trailing_rate"),
                   F.count("te_route_w30").alias("flights_with_history")))


def _clock_minutes_sql(c: str) -> str:
    return f"CASE WHEN {c} >= 0 AND {c} < 2400 AND floor({c}) % 100 <= 59 THEN floor({c} / 100) * 60 + floor({c}) % 100 END"


# Each flight beside the one its aircraft flew before on that day.
AIRCRAFT_DELAY_SQL = f"""
WITH f AS (
  SELECT *, {_clock_minutes_sql("SCHEDULED_DEPARTURE")} AS dep, {_clock_minutes_sql("SCHEDULED_ARRIVAL")} AS arr,
         CASE WHEN trim(TAIL_NUMBER) <> '' AND TAIL_NUMBER NOT IN ('nan', 'NaN', '<NA>', 'None') THEN TAIL_NUMBER END AS aircraft
  FROM ({base.HISTORY_BASE_SQL})),
p AS (
  SELECT *, lag(flight_id) OVER w AS p_id, lag(DEPARTURE_DELAY) OVER w AS p_delay, lag(DESTINATION_AIRPORT) OVER w AS p_dest,
         lag(dep) OVER w AS p_dep, lag(arr) OVER w AS p_arr
  FROM f WINDOW w AS (PARTITION BY aircraft, flight_date ORDER BY SCHEDULED_DEPARTURE NULLS FIRST, flight_id))
SELECT flight_id, TAIL_NUMBER, DEPARTURE_DELAY AS departure_delay,
       CASE WHEN aircraft IS NOT NULL THEN p_id END AS previous_flight_id,
       CASE WHEN aircraft IS NOT NULL THEN p_delay END AS previous_departure_delay,
       CASE WHEN aircraft IS NOT NULL AND p_dest = ORIGIN_AIRPORT
            THEN dep - p_arr - CASE WHEN p_arr < p_dep - 180 THEN 1440 WHEN p_dep IS NOT NULL THEN 0 END END AS turnaround_minutes
FROM p
"""


def aircraft_delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight, the delay of its aircraft's previous flight that day and the scheduled turnaround.

    Flights without a usable tail number have no previous flight; each is a
    group of its own, so they never meet in one task.  The turnaround is null
    unless the previous flight ended where this one starts and all clocks are
    valid; an arrival over three hours before its own departure is the next day's.
    """
    def minutes(c: str) -> Column:
        hour, minute = C.clock_hour_minute(c)
        return hour * 60 + minute

    tail = F.col("TAIL_NUMBER")
    aircraft = F.when((F.trim(tail) != "") & ~tail.isin("nan", "NaN", "<NA>", "None"), tail)
    rows = base.history_base(spark, tables_dir).withColumns({"aircraft": aircraft, "dep": minutes("SCHEDULED_DEPARTURE"), "arr": minutes("SCHEDULED_ARRIVAL")})
    day = Window.partitionBy("aircraft", "flight_date", F.when(F.col("aircraft").isNull(), F.col("flight_id"))) \
        .orderBy(F.col("SCHEDULED_DEPARTURE").asc_nulls_first(), "flight_id")
    previous = F.lag(F.struct("flight_id", "DEPARTURE_DELAY", "DESTINATION_AIRPORT", "dep", "arr")).over(day)
    arrived = F.col("p.arr") + F.when(F.col("p.arr") < F.col("p.dep") - 180, 1440).when(F.col("p.dep").isNotNull(), 0)
    return rows.withColumn("p", previous).select(
        "flight_id", "TAIL_NUMBER", F.col("DEPARTURE_DELAY").alias("departure_delay"), F.col("p.flight_id").alias("previous_flight_id"),
        F.col("p.DEPARTURE_DELAY").alias("previous_departure_delay"),
        F.when(F.col("p.DESTINATION_AIRPORT") == F.col("ORIGIN_AIRPORT"), F.col("dep") - arrived).cast("double").alias("turnaround_minutes"))


DRIFT_NUMERIC = ["DISTANCE", "SCHEDULED_TIME", "origin_logvol", "dest_logvol"] + BASELINE_COLUMNS


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of each schedule and history feature in months 9-12 from the training months, to tell when to refit."""
    return drift.feature_drift(history_features(spark, tables_dir, operational=False), HISTORY_CATEGORICALS, DRIFT_NUMERIC)
