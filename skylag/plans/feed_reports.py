"""Reports over the cleaned flight feed: typed columns, filters, labels,
categorical spellings, calendar and clock columns, enrichment joins, stage
counts and label rates.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
The ``*_SQL`` constants state the same results for DuckDB over views named
after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions import columns as C
from skylag.operators import cleaning, enrich
from skylag.plans import base
from skylag.session import new_run_dir
from skylag.sources.tables import FLIGHT_COLUMNS, read_table

CUR = base.CURRENT_FLIGHTS_SQL
LAB = base.LABELLED_FLIGHTS_SQL
HIST = base.HISTORY_BASE_SQL

_INT_COLS = cleaning.INT_FEED_COLUMNS
_DOUBLE_COLS = cleaning.DOUBLE_FEED_COLUMNS


def _coerce_sql_column(name: str) -> str:
    if name in _INT_COLS:
        return f"CAST(trunc({name}) AS INTEGER) AS {name}"
    if name in _DOUBLE_COLS:
        return (f"CASE WHEN isnan({name}) OR isinf({name}) THEN NULL "
                f"ELSE CAST({name} AS DOUBLE) END AS {name}")
    return name


# Every feed row with date parts and flags as int, measures as finite doubles.
COERCED_FLIGHTS_SQL = "SELECT " + ", ".join(_coerce_sql_column(n) for n, _ in FLIGHT_COLUMNS) + " FROM flights"


def coerced_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with typed date parts, flags and measures (repeats kept)."""
    df = cleaning.coerce_numeric(base.flights(spark, tables_dir))
    return df.select(*[n for n, _ in FLIGHT_COLUMNS])


# Feed rows of flights that were neither cancelled nor diverted.
COMPLETED_FLIGHTS_SQL = "SELECT * FROM flights WHERE CANCELLED = 0 AND DIVERTED = 0"


def completed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_completed(base.flights(spark, tables_dir))


# Feed rows whose arrival delay is known.
KNOWN_OUTCOME_SQL = "SELECT * FROM flights WHERE ARRIVAL_DELAY IS NOT NULL AND NOT isnan(ARRIVAL_DELAY)"


def known_outcome_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_known_outcome(base.flights(spark, tables_dir))


# Delay label of each completed current flight with a known outcome.
DELAY_LABELS_SQL = f"SELECT flight_id, ARRIVAL_DELAY, delayed FROM ({LAB})"


def delay_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.labelled_flights(spark, tables_dir).select("flight_id", "ARRIVAL_DELAY", "delayed")


PRE_DEPARTURE_COLUMNS = ["YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "AIRLINE", "FLIGHT_NUMBER",
                         "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE",
                         "SCHEDULED_TIME", "DISTANCE", "SCHEDULED_ARRIVAL"]

# Labelled flights with only the columns known before departure.
PRE_DEPARTURE_FLIGHTS_SQL = (f"SELECT flight_id, delayed, {', '.join(PRE_DEPARTURE_COLUMNS)} FROM ({LAB})")


def pre_departure_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled flights with every post-departure column and the tail number removed."""
    df = cleaning.drop_leakage(base.labelled_flights(spark, tables_dir))
    return df.select("flight_id", "delayed", *PRE_DEPARTURE_COLUMNS)


CODE_COLUMNS = ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "TAIL_NUMBER"]

# Categorical codes of the current flights as strings, nulls kept.
STRING_CODES_SQL = f"SELECT flight_id, {', '.join(CODE_COLUMNS)} FROM ({CUR})"


def string_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = cleaning.stringify_categoricals(base.current_flights(spark, tables_dir), CODE_COLUMNS)
    return df.select("flight_id", *CODE_COLUMNS)


SANITIZED_COLUMNS = CODE_COLUMNS + ["CANCELLATION_REASON"]


def _sanitize_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} IN ('nan', 'NaN', '<NA>', 'None') "
            f"THEN 'MISSING' ELSE {c} END AS {c}")


# Categorical codes with null and missing spellings mapped to MISSING.
SANITIZED_CODES_SQL = f"SELECT flight_id, {', '.join(_sanitize_sql(c) for c in SANITIZED_COLUMNS)} FROM ({CUR})"


def sanitized_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = cleaning.sanitize_categoricals(base.current_flights(spark, tables_dir), SANITIZED_COLUMNS)
    return df.select("flight_id", *SANITIZED_COLUMNS)


def _fill_sql(c: str) -> str:
    return f"coalesce({c}, 'MISSING') AS {c}"


# Categorical codes with only real nulls mapped to MISSING.
FILLED_CODES_SQL = f"SELECT flight_id, {', '.join(_fill_sql(c) for c in CODE_COLUMNS)} FROM ({CUR})"


def filled_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = cleaning.impute_constant(base.current_flights(spark, tables_dir), CODE_COLUMNS)
    return df.select("flight_id", *CODE_COLUMNS)


# Delay-cause flags of the current flights.
CAUSE_FLAGS_SQL = f"""
SELECT flight_id,
  CASE WHEN coalesce(WEATHER_DELAY, 0) > 0 THEN 1 ELSE 0 END AS flag_weather_delay,
  CASE WHEN coalesce(AIR_SYSTEM_DELAY, 0) > 0 THEN 1 ELSE 0 END AS flag_system_delay,
  CASE WHEN coalesce(LATE_AIRCRAFT_DELAY, 0) > 0 THEN 1 ELSE 0 END AS flag_late_aircraft
FROM ({CUR})
"""


def cause_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = cleaning.delay_cause_flags(base.current_flights(spark, tables_dir))
    return df.select("flight_id", "flag_weather_delay", "flag_system_delay", "flag_late_aircraft")


# Flight date and day of year of current flights; impossible dates dropped.
FLIGHT_DATES_SQL = f"""
SELECT flight_id, flight_date, dayofyear(flight_date) AS day_of_year FROM (
  SELECT flight_id, try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) AS flight_date
  FROM ({CUR})) WHERE flight_date IS NOT NULL
"""


def flight_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = cleaning.calendar_date(base.current_flights(spark, tables_dir))
    return df.select("flight_id", "flight_date", "day_of_year")


# Day of year on a 365-day circle.
CYCLIC_DAYS_SQL = f"""
SELECT flight_id, day_of_year, sin(2 * pi() * day_of_year / 365) AS doy_sin,
       cos(2 * pi() * day_of_year / 365) AS doy_cos
FROM ({FLIGHT_DATES_SQL})
"""


def cyclic_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = cleaning.cyclic_day(cleaning.calendar_date(base.current_flights(spark, tables_dir)))
    return df.select("flight_id", "day_of_year", "doy_sin", "doy_cos")


def _clock_sql(col: str, part: str, alias: str) -> str:
    ok = (f"{col} IS NOT NULL AND NOT isnan({col}) AND {col} >= 0 AND {col} < 2400 "
          f"AND CAST(floor({col}) AS BIGINT) % 100 <= 59")
    val = (f"CAST(floor(floor({col}) / 100) AS INTEGER)" if part == "hour"
           else f"CAST(CAST(floor({col}) AS BIGINT) % 100 AS INTEGER)")
    return f"CASE WHEN {ok} THEN {val} END AS {alias}"


# Hour and minute of both scheduled clocks; impossible clocks give nulls.
CLOCK_PARTS_SQL = f"""
SELECT flight_id, {_clock_sql('SCHEDULED_DEPARTURE', 'hour', 'sched_dep_hour')},
  {_clock_sql('SCHEDULED_DEPARTURE', 'minute', 'sched_dep_minute')},
  {_clock_sql('SCHEDULED_ARRIVAL', 'hour', 'sched_arr_hour')},
  {_clock_sql('SCHEDULED_ARRIVAL', 'minute', 'sched_arr_minute')}
FROM ({CUR})
"""


def clock_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = base.current_flights(spark, tables_dir)
    dh, dm = C.clock_hour_minute("SCHEDULED_DEPARTURE")
    ah, am = C.clock_hour_minute("SCHEDULED_ARRIVAL")
    return cur.select("flight_id", dh.alias("sched_dep_hour"), dm.alias("sched_dep_minute"),
                      ah.alias("sched_arr_hour"), am.alias("sched_arr_minute"))


def _period_sql(h: str) -> str:
    return (f"CASE WHEN {h} IS NULL THEN NULL WHEN {h} BETWEEN 5 AND 11 THEN 'morning' "
            f"WHEN {h} BETWEEN 12 AND 17 THEN 'afternoon' WHEN {h} BETWEEN 18 AND 22 THEN 'evening' "
            f"ELSE 'night' END")


# Part of day of both scheduled clocks.
TIME_PERIODS_SQL = f"""
SELECT flight_id, sched_dep_hour, {_period_sql('sched_dep_hour')} AS sched_dep_period,
       sched_arr_hour, {_period_sql('sched_arr_hour')} AS sched_arr_period
FROM ({CLOCK_PARTS_SQL})
"""


def time_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = cleaning.schedule_features(base.current_flights(spark, tables_dir))
    return cur.select("flight_id", "sched_dep_hour", "sched_dep_period", "sched_arr_hour", "sched_arr_period")


# Distance bucket of every current flight.
DISTANCE_BUCKETS_SQL = f"""
SELECT flight_id, DISTANCE, CASE WHEN DISTANCE IS NULL OR isnan(DISTANCE) THEN NULL
  WHEN DISTANCE < 500 THEN 'short' WHEN DISTANCE < 1500 THEN 'medium' ELSE 'long' END AS distance_bucket
FROM ({CUR})
"""


def distance_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = base.current_flights(spark, tables_dir)
    return cur.select("flight_id", "DISTANCE", C.distance_bucket("DISTANCE").alias("distance_bucket"))


# Weekend flag of every current flight.
WEEKEND_FLAGS_SQL = f"""
SELECT flight_id, DAY_OF_WEEK, CASE WHEN DAY_OF_WEEK IN (6, 7) THEN 1 ELSE 0 END AS is_weekend FROM ({CUR})
"""


def weekend_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = base.current_flights(spark, tables_dir)
    return cur.select("flight_id", "DAY_OF_WEEK", C.weekend_flag("DAY_OF_WEEK").alias("is_weekend"))


# Directed route key of every current flight.
ROUTE_KEYS_SQL = f"""
SELECT flight_id, coalesce(ORIGIN_AIRPORT, 'nan') || '_' || coalesce(DESTINATION_AIRPORT, 'nan') AS ROUTE
FROM ({CUR})
"""


def route_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = base.current_flights(spark, tables_dir)
    return cur.select("flight_id", C.route_key("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").alias("ROUTE"))


# Carrier names of current flights; a code listed twice gives two rows.
AIRLINE_NAMES_SQL = f"""
SELECT f.flight_id, f.AIRLINE, a.AIRLINE AS AIRLINE_NAME
FROM ({CUR}) f LEFT JOIN airlines a ON f.AIRLINE = a.IATA_CODE
"""


def airline_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = base.current_flights(spark, tables_dir).select("flight_id", "AIRLINE")
    joined = enrich.join_airline(cur, read_table(spark, tables_dir, "airlines"))
    return joined.select("flight_id", "AIRLINE", "AIRLINE_NAME")


def _airport_sql(key: str, prefix: str) -> str:
    return f"""
SELECT f.flight_id, f.{key}, a.AIRPORT AS {prefix}AIRPORT_NAME, a.CITY AS {prefix}CITY,
       a.STATE AS {prefix}STATE, a.COUNTRY AS {prefix}COUNTRY,
       a.LATITUDE AS {prefix}LATITUDE, a.LONGITUDE AS {prefix}LONGITUDE
FROM ({CUR}) f LEFT JOIN airports a ON f.{key} = a.IATA_CODE
"""


# Origin airport attributes of current flights.
ORIGIN_ATTRIBUTES_SQL = _airport_sql("ORIGIN_AIRPORT", "ORIGIN_")
# Destination airport attributes of current flights.
DESTINATION_ATTRIBUTES_SQL = _airport_sql("DESTINATION_AIRPORT", "DEST_")


def _airport_attributes(spark: SparkSession, tables_dir: str, key: str, prefix: str) -> DataFrame:
    cur = base.current_flights(spark, tables_dir).select("flight_id", key)
    joined = enrich.join_airport(cur, read_table(spark, tables_dir, "airports"), key, prefix)
    return joined.select("flight_id", key, *[f"{prefix}{d}" for d in enrich.AIRPORT_ATTRIBUTES.values()])


def origin_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _airport_attributes(spark, tables_dir, "ORIGIN_AIRPORT", "ORIGIN_")


def destination_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _airport_attributes(spark, tables_dir, "DESTINATION_AIRPORT", "DEST_")


ENRICHED_COLUMNS = ["flight_id", "delayed", "AIRLINE", "AIRLINE_NAME", "ORIGIN_AIRPORT", "ORIGIN_STATE",
                    "DESTINATION_AIRPORT", "DEST_STATE", "ORIGIN_LATITUDE", "DEST_LATITUDE"]

# Modelling base: labelled flights with carrier name (smallest name of a repeated
# code) and origin and destination state and latitude.
ENRICHED_FLIGHTS_SQL = f"""
SELECT l.flight_id, l.delayed, l.AIRLINE, a.AIRLINE_NAME, l.ORIGIN_AIRPORT, o.STATE AS ORIGIN_STATE,
       l.DESTINATION_AIRPORT, d.STATE AS DEST_STATE, o.LATITUDE AS ORIGIN_LATITUDE, d.LATITUDE AS DEST_LATITUDE
FROM ({LAB}) l
LEFT JOIN (SELECT IATA_CODE, min(AIRLINE) AS AIRLINE_NAME FROM airlines GROUP BY 1) a ON l.AIRLINE = a.IATA_CODE
LEFT JOIN airports o ON l.ORIGIN_AIRPORT = o.IATA_CODE
LEFT JOIN airports d ON l.DESTINATION_AIRPORT = d.IATA_CODE
"""


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled flights joined to the carrier and both airport lists (not written)."""
    return enrich.enrich(base.labelled_flights(spark, tables_dir),
                         read_table(spark, tables_dir, "airlines"),
                         read_table(spark, tables_dir, "airports"))


def enriched_flights(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the modelling base table and return it read back from storage."""
    path = out_dir or new_run_dir(spark, "enriched_flights")
    enriched(spark, tables_dir).select(*ENRICHED_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Rows after each stage of the base-table build.
STAGE_COUNTS_SQL = f"""
WITH cur AS ({CUR}),
enr AS (SELECT f.* FROM cur f LEFT JOIN airlines a ON f.AIRLINE = a.IATA_CODE
        LEFT JOIN airports o ON f.ORIGIN_AIRPORT = o.IATA_CODE
        LEFT JOIN airports d ON f.DESTINATION_AIRPORT = d.IATA_CODE),
comp AS (SELECT * FROM enr WHERE CANCELLED = 0 AND DIVERTED = 0),
known AS (SELECT * FROM comp WHERE ARRIVAL_DELAY IS NOT NULL AND NOT isnan(ARRIVAL_DELAY)),
valid AS (SELECT * FROM known WHERE try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) IS NOT NULL)
SELECT 1 AS stage_no, 'raw' AS stage, (SELECT count(*) FROM flights) AS rows
UNION ALL SELECT 2, 'current', (SELECT count(*) FROM cur)
UNION ALL SELECT 3, 'enriched', (SELECT count(*) FROM enr)
UNION ALL SELECT 4, 'completed', (SELECT count(*) FROM comp)
UNION ALL SELECT 5, 'known_outcome', (SELECT count(*) FROM known)
UNION ALL SELECT 6, 'valid_date', (SELECT count(*) FROM valid)
"""


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts after load, de-duplication, enrichment, filters and date check.

    The enriched stage keeps the fan-out of a carrier code listed twice; the
    later stages are conditional counts over that one enriched table, so the
    report costs one aggregate per distinct input, not one per stage.
    """
    raw = base.flights(spark, tables_dir).agg(F.count(F.lit(1)).alias("raw"))
    cur = base.current_flights(spark, tables_dir)
    current = cur.agg(F.count(F.lit(1)).alias("current"))
    enr = enrich.join_airline(cur, read_table(spark, tables_dir, "airlines"))
    airports = read_table(spark, tables_dir, "airports").select("IATA_CODE")
    enr = enrich.join_airport(enr, airports, "ORIGIN_AIRPORT", "ORIGIN_", attributes={})
    enr = enrich.join_airport(enr, airports, "DESTINATION_AIRPORT", "DEST_", attributes={})
    completed = (F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0)
    known = completed & F.col("ARRIVAL_DELAY").isNotNull() & ~F.isnan("ARRIVAL_DELAY")
    valid = known & cleaning.flight_date_expr().isNotNull()
    later = enr.agg(F.count(F.lit(1)).alias("enriched"), F.count_if(completed).alias("completed"),
                    F.count_if(known).alias("known_outcome"), F.count_if(valid).alias("valid_date"))
    names = ["raw", "current", "enriched", "completed", "known_outcome", "valid_date"]

    def unpivoted(row: DataFrame) -> DataFrame:
        return row.select(F.explode(F.array(*[F.struct(F.lit(names.index(n) + 1).alias("stage_no"), F.lit(n).alias("stage"),
                                                       F.col(n).cast("long").alias("rows")) for n in row.columns])).alias("r")).select("r.*")

    return unpivoted(raw).unionByName(unpivoted(current)).unionByName(unpivoted(later))


# Delay rate per split and overall (split null) over the history base.
LABEL_PREVALENCE_SQL = f"""
SELECT CASE WHEN MONTH BETWEEN 1 AND 8 THEN 'train' WHEN MONTH IN (9, 10) THEN 'validation'
            WHEN MONTH IN (11, 12) THEN 'test' END AS split,
       count(*) AS rows, sum(delayed) AS positives, sum(delayed) / count(*) AS rate
FROM ({HIST}) WHERE MONTH BETWEEN 1 AND 12 GROUP BY 1
UNION ALL
SELECT NULL, count(*), sum(delayed), sum(delayed) / count(*) FROM ({HIST})
"""


def label_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positives and delay rate per month split, plus an all-rows row (split null)."""
    hist = base.month_split(base.history_base(spark, tables_dir))
    agg = hist.rollup("split").agg(F.count(F.lit(1)).alias("rows"),
                                   F.sum("delayed").cast("long").alias("positives"),
                                   F.grouping("split").alias("__total"))
    # A month outside 1-12 has no split; only the all-rows total keeps a null split.
    agg = agg.filter(F.col("split").isNotNull() | (F.col("__total") == 1))
    return agg.select("split", "rows", "positives",
                      (F.col("positives") / F.col("rows")).alias("rate"))


# Month split of the history base.
TEMPORAL_SPLIT_SQL = f"""
SELECT flight_id, MONTH, CASE WHEN MONTH BETWEEN 1 AND 8 THEN 'train' WHEN MONTH IN (9, 10) THEN 'validation'
       ELSE 'test' END AS split
FROM ({HIST}) WHERE MONTH BETWEEN 1 AND 12
"""


def temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = base.month_split(base.history_base(spark, tables_dir))
    return hist.filter(F.col("split").isNotNull()).select("flight_id", "MONTH", "split")


# Delay rate and volume per carrier code and month, with the carrier name.
CARRIER_MONTH_RATES_SQL = f"""
SELECT l.AIRLINE, l.MONTH, trim(a.name) AS airline_name, count(*) AS flights,
       sum(l.delayed) AS delayed_flights, sum(l.delayed) / count(*) AS delay_rate
FROM ({LAB}) l LEFT JOIN (SELECT IATA_CODE, min(AIRLINE) AS name FROM airlines GROUP BY 1) a
  ON l.AIRLINE = a.IATA_CODE
GROUP BY l.AIRLINE, l.MONTH, a.name
"""


def carrier_month_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, delayed flights and delay rate per (carrier code, month), with its name.

    The aggregate runs before the join, so only one row per (code, month)
    meets the carrier list.
    """
    lab = base.labelled_flights(spark, tables_dir)
    agg = lab.groupBy("AIRLINE", "MONTH").agg(F.count(F.lit(1)).alias("flights"),
                                              F.sum("delayed").cast("long").alias("delayed_flights"))
    names = enrich.airline_names(read_table(spark, tables_dir, "airlines"), one_per_code=True)
    joined = agg.join(names, agg["AIRLINE"] == names["__code"], "left")
    return joined.select("AIRLINE", "MONTH", F.trim("AIRLINE_NAME").alias("airline_name"), "flights",
                         "delayed_flights", (F.col("delayed_flights") / F.col("flights")).alias("delay_rate"))
