"""Base tables every job starts from.

* current flights: one record per ``flight_id``, the latest delivery;
* labelled flights: current, completed, with a known outcome and ``delayed``;
* history base: labelled flights with a real ``flight_date``;
* scored rows: stored scores, de-duplicated, joined to the labels.

Each function takes the folder holding the Parquet tables.  SQL constants in
this module state the same tables for DuckDB, so reports can be checked
against an independent engine.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions import columns as C
from skylag.operators import cleaning
from skylag.sources.tables import read_table

# What is known of a flight before it leaves.
SCHEDULE_COLUMNS = ["YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
                    "SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL", "SCHEDULED_TIME", "DISTANCE"]

# Current record per flight, for DuckDB: the latest delivery wins.
CURRENT_FLIGHTS_SQL = """
SELECT * EXCLUDE (__rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) AS __rn
  FROM flights) WHERE __rn = 1
"""

# Completed current flights with a known outcome and the 15-minute label.
LABELLED_FLIGHTS_SQL = f"""
SELECT *, CASE WHEN ARRIVAL_DELAY >= 15 THEN 1 ELSE 0 END AS delayed
FROM ({CURRENT_FLIGHTS_SQL})
WHERE CANCELLED = 0 AND DIVERTED = 0 AND ARRIVAL_DELAY IS NOT NULL AND NOT isnan(ARRIVAL_DELAY)
"""

# Labelled flights whose date parts form a real calendar date.
HISTORY_BASE_SQL = f"""
SELECT *, dayofyear(flight_date) AS day_of_year FROM (
  SELECT *, try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) AS flight_date
  FROM ({LABELLED_FLIGHTS_SQL})) WHERE flight_date IS NOT NULL
"""

# Stored scores without repeats or null scores, joined to the labels.
SCORED_ROWS_SQL = f"""
SELECT p.flight_id, p.model, p.score, l.delayed, l.MONTH
FROM (SELECT DISTINCT flight_id, model, score FROM predictions WHERE score IS NOT NULL AND NOT isnan(score)) p
JOIN ({LABELLED_FLIGHTS_SQL}) l USING (flight_id)
"""


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def current_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered record of every flight."""
    return cleaning.latest_per_key(flights(spark, tables_dir))


def labelled_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current completed flights with a known arrival delay and ``delayed``."""
    return cleaning.labelled_flights(current_flights(spark, tables_dir))


def history_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled flights with ``flight_date`` and ``day_of_year``; impossible dates dropped."""
    return cleaning.calendar_date(labelled_flights(spark, tables_dir))


def known_and_upcoming(flights: DataFrame, as_of: date) -> DataFrame:
    """Labelled flights as delivered before ``as_of`` (UTC), and the schedule of the month that begins then.

    Upcoming flights are those whose latest record lies in that month; all
    their columns but the schedule are null.  Known flights dated later than
    ``as_of``, or since moved into that month, are left out.
    """
    now = datetime(as_of.year, as_of.month, as_of.day, tzinfo=timezone.utc)
    upcoming = (cleaning.calendar_date(cleaning.latest_per_key(flights))
                .filter(F.trunc("flight_date", "month") == as_of).select("flight_id", *SCHEDULE_COLUMNS, "flight_date", "day_of_year"))
    known = cleaning.calendar_date(cleaning.labelled_flights(cleaning.latest_per_key(flights.filter(F.col("loaded_at") < now))))
    known = known.filter(F.col("flight_date") < as_of).join(upcoming.select("flight_id").hint("merge"), "flight_id", "left_anti")
    return known.unionByName(upcoming, allowMissingColumns=True)


def unique_predictions(spark: SparkSession, tables_dir: str, model: str | None = None,
                       drop_null_scores: bool = True) -> DataFrame:
    """Stored scores with exact repeats removed: one row per (flight_id, model).

    The table is hash-partitioned by ``flight_id`` once; the de-duplication
    (keyed by flight and model) and the later join to the labels (keyed by
    flight) both reuse that partitioning, so scores are shuffled only once.
    """
    preds = read_table(spark, tables_dir, "predictions")
    if model is not None:
        preds = preds.filter(F.col("model") == model)
    if drop_null_scores:
        preds = preds.filter(F.col("score").isNotNull() & ~F.isnan("score"))
    return preds.repartition("flight_id").dropDuplicates(["flight_id", "model"])


def scored_rows(spark: SparkSession, tables_dir: str, model: str | None = None,
                extra: list[str] | None = None) -> DataFrame:
    """(flight_id, model, score, delayed, ...) for every labelled, scored flight."""
    labels = labelled_flights(spark, tables_dir).select("flight_id", "delayed", *(extra or []))
    preds = unique_predictions(spark, tables_dir, model).select("flight_id", "model", "score")
    return preds.join(labels, "flight_id", "inner")


def calibrator(spark: SparkSession, tables_dir: str, calibrator_id: int) -> DataFrame:
    """The saved decision settings with the given id (one row)."""
    return read_table(spark, tables_dir, "calibrators").filter(F.col("calibrator_id") == calibrator_id)


def month_split(df: DataFrame, month: str = "MONTH") -> DataFrame:
    """Add ``split``: train for months 1-8, validation 9-10, test 11-12."""
    return df.withColumn("split", C.split_by_month(month))
