"""Declared schemas and readers for the five input tables.

Every reader applies a declared schema, so a job never depends on type
inference and a scan only decodes the columns the plan keeps (Parquet column
pruning and filter pushdown stay intact because the projection is left to
Catalyst).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Feed columns in delivery order, with their types as delivered.
FLIGHT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("flight_id", T.LongType()),
    ("YEAR", T.ShortType()),
    ("MONTH", T.ShortType()),
    ("DAY", T.ShortType()),
    ("DAY_OF_WEEK", T.ShortType()),
    ("AIRLINE", T.StringType()),
    ("FLIGHT_NUMBER", T.DoubleType()),
    ("TAIL_NUMBER", T.StringType()),
    ("ORIGIN_AIRPORT", T.StringType()),
    ("DESTINATION_AIRPORT", T.StringType()),
    ("SCHEDULED_DEPARTURE", T.DoubleType()),
    ("DEPARTURE_TIME", T.DoubleType()),
    ("DEPARTURE_DELAY", T.DoubleType()),
    ("TAXI_OUT", T.DoubleType()),
    ("WHEELS_OFF", T.DoubleType()),
    ("SCHEDULED_TIME", T.DoubleType()),
    ("ELAPSED_TIME", T.DoubleType()),
    ("AIR_TIME", T.DoubleType()),
    ("DISTANCE", T.DoubleType()),
    ("WHEELS_ON", T.DoubleType()),
    ("TAXI_IN", T.DoubleType()),
    ("SCHEDULED_ARRIVAL", T.DoubleType()),
    ("ARRIVAL_TIME", T.DoubleType()),
    ("ARRIVAL_DELAY", T.DoubleType()),
    ("DIVERTED", T.ShortType()),
    ("CANCELLED", T.ShortType()),
    ("CANCELLATION_REASON", T.StringType()),
    ("AIR_SYSTEM_DELAY", T.DoubleType()),
    ("SECURITY_DELAY", T.DoubleType()),
    ("AIRLINE_DELAY", T.DoubleType()),
    ("LATE_AIRCRAFT_DELAY", T.DoubleType()),
    ("WEATHER_DELAY", T.DoubleType()),
    ("loaded_at", T.TimestampType()),
]

FLIGHTS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_COLUMNS])

AIRLINES_SCHEMA = T.StructType([
    T.StructField("IATA_CODE", T.StringType(), True),
    T.StructField("AIRLINE", T.StringType(), True),
])

AIRPORTS_SCHEMA = T.StructType([
    T.StructField("IATA_CODE", T.StringType(), True),
    T.StructField("AIRPORT", T.StringType(), True),
    T.StructField("CITY", T.StringType(), True),
    T.StructField("STATE", T.StringType(), True),
    T.StructField("COUNTRY", T.StringType(), True),
    T.StructField("LATITUDE", T.DoubleType(), True),
    T.StructField("LONGITUDE", T.DoubleType(), True),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("flight_id", T.LongType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("score", T.DoubleType(), True),
    T.StructField("scored_at", T.TimestampType(), True),
])

CALIBRATORS_SCHEMA = T.StructType([
    T.StructField("calibrator_id", T.LongType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("feature_mode", T.StringType(), True),
    T.StructField("precision_floor", T.DoubleType(), True),
    T.StructField("threshold", T.DoubleType(), True),
    T.StructField("slope", T.DoubleType(), True),
    T.StructField("intercept", T.DoubleType(), True),
    T.StructField("prior_source", T.DoubleType(), True),
    T.StructField("prior_target", T.DoubleType(), True),
    T.StructField("fitted_at", T.TimestampType(), True),
])

SCHEMAS: dict[str, T.StructType] = {
    "flights": FLIGHTS_SCHEMA,
    "airlines": AIRLINES_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "calibrators": CALIBRATORS_SCHEMA,
}

# Spellings of a missing value in CSV exports of the feed; text must equal one exactly.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                  "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def path_status(spark: SparkSession, path: str) -> str | None:
    """``folder`` or ``file``, or null if nothing is stored at ``path``."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(where):
        return None
    return "folder" if files.getFileStatus(where).isDirectory() else "file"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _typed(text: Column, kind: T.DataType) -> Column:
    """Text of a CSV field as ``kind``; missing spellings, unreadable and infinite numbers become null."""
    if isinstance(kind, T.StringType):
        return F.when(~text.isin(MISSING_TOKENS), text)
    if isinstance(kind, T.DoubleType):
        number = text.try_cast(kind)
        return F.when(F.abs(number) < float("inf"), number)
    if isinstance(kind, T.IntegralType):
        # Whole numbers may be exported as "3.0".
        return F.coalesce(text.try_cast(kind), text.try_cast("double").try_cast(kind))
    return text.try_cast(kind)


def read_csv_table(spark: SparkSession, path: str, name: str, columns: list[str] | None = None,
                   line_sep: str | None = None) -> DataFrame:
    """Read a headed CSV export (a file, or a folder of them) of one of the tables.

    Columns are matched by header name and take their declared types; a
    declared column that the header lacks is left out.  ``columns`` keeps only
    the named ones.  Quotes inside a field are doubled.  Fields may hold line
    breaks, so Spark reads each file in one task: deliver large exports as
    many files.  Give ``line_sep`` if quoted fields mix kinds of line breaks.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    raw = (reader.option("lineSep", line_sep) if line_sep else reader).csv(path)
    wanted = [f for f in SCHEMAS[name].fields if f.name in raw.columns and (columns is None or f.name in columns)]
    return raw.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in wanted])
