"""Row-level cleaning of the flight feed: current records, filters, label,
leakage removal, categorical spelling and calendar columns.

All operators are narrow (no shuffle) except ``latest_per_key``, which needs
one exchange on the record key.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions import columns as C

# Columns not known before departure (outcomes, actual times, causes), plus
# the aircraft registration; a model must not see them.
LEAKAGE_COLUMNS = [
    "DEPARTURE_TIME", "DEPARTURE_DELAY", "TAXI_OUT", "WHEELS_OFF", "ELAPSED_TIME",
    "AIR_TIME", "WHEELS_ON", "TAXI_IN", "ARRIVAL_TIME", "ARRIVAL_DELAY", "DIVERTED",
    "CANCELLED", "CANCELLATION_REASON", "AIR_SYSTEM_DELAY", "SECURITY_DELAY",
    "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY", "TAIL_NUMBER", "loaded_at",
]

INT_FEED_COLUMNS = ["YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "CANCELLED", "DIVERTED"]
DOUBLE_FEED_COLUMNS = ["FLIGHT_NUMBER", "SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL",
                       "SCHEDULED_TIME", "DISTANCE", "DEPARTURE_DELAY", "ARRIVAL_DELAY"]


def latest_per_key(df: DataFrame, key: str = "flight_id", version: str = "loaded_at") -> DataFrame:
    """Keep, per key, the record with the greatest version (the current record).

    Rows equal in key and version are copies, so any of them may be kept.
    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated deliveries are dropped map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (df.withColumn("__rn", F.row_number().over(w))
              .filter(F.col("__rn") == 1)
              .drop("__rn"))


def coerce_numeric(df: DataFrame, int_cols: Iterable[str] = INT_FEED_COLUMNS,
                   float_cols: Iterable[str] = DOUBLE_FEED_COLUMNS) -> DataFrame:
    """Cast date parts and flags to int (truncated toward zero) and measures to double.

    Text that does not parse, NaN and infinities become null; valid numbers are
    unchanged.
    """
    present = set(df.columns)
    mapping = {c: C.truncated_int(c) for c in int_cols if c in present}
    mapping.update({c: C.finite_double(c) for c in float_cols if c in present})
    return df.withColumns(mapping)


def filter_completed(df: DataFrame) -> DataFrame:
    """Flights neither cancelled nor diverted; a null flag drops the row."""
    return df.filter((F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0))


def filter_known_outcome(df: DataFrame) -> DataFrame:
    """Records whose arrival delay is known (not null, not NaN)."""
    return df.filter(F.col("ARRIVAL_DELAY").isNotNull() & ~F.isnan("ARRIVAL_DELAY"))


def delay_label(df: DataFrame, minutes: float = 15, out: str = "delayed") -> DataFrame:
    """``delayed`` = 1 when the flight arrived ``minutes`` or more late, else 0."""
    return df.withColumn(out, F.when(F.col("ARRIVAL_DELAY") >= minutes, 1).otherwise(0))


def labelled_flights(current: DataFrame, minutes: float = 15) -> DataFrame:
    """Completed current flights with a known outcome and the delay label."""
    return delay_label(filter_known_outcome(filter_completed(current)), minutes)


def drop_leakage(df: DataFrame, columns: Iterable[str] = LEAKAGE_COLUMNS) -> DataFrame:
    """Drop post-departure columns; names that are absent are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def select_features(df: DataFrame, wanted: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """Keep ``keep`` columns and the listed features that exist, in list order."""
    present = set(df.columns)
    cols = list(keep) + [c for c in wanted if c in present and c not in set(keep)]
    return df.select(*cols)


def stringify_categoricals(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Categorical columns as strings, byte for byte, nulls kept."""
    return df.withColumns({c: F.col(c).cast("string") for c in cols if c in df.columns})


def sanitize_categoricals(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Categorical columns as strings; null and missing spellings become MISSING."""
    return df.withColumns({c: C.sanitize_category(c) for c in cols if c in df.columns})


def impute_constant(df: DataFrame, cols: Iterable[str], token: str = C.MISSING_TOKEN) -> DataFrame:
    """Replace real nulls of categorical columns with ``token``; other values stay."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(token))
                           for c in cols if c in df.columns})


def delay_cause_flags(df: DataFrame) -> DataFrame:
    """Weather, air-system and late-aircraft flags (1 when minutes above 0)."""
    return df.withColumns({
        "flag_weather_delay": C.delay_flag("WEATHER_DELAY"),
        "flag_system_delay": C.delay_flag("AIR_SYSTEM_DELAY"),
        "flag_late_aircraft": C.delay_flag("LATE_AIRCRAFT_DELAY"),
    })


def flight_date_expr(year="YEAR", month="MONTH", day="DAY"):
    """The calendar date of the parts, null when a part is null or no such date exists."""
    y, m, d = C.col_of(year), C.col_of(month), C.col_of(day)
    text = F.concat_ws("-", F.lpad(y.cast("string"), 4, "0"), F.lpad(m.cast("string"), 2, "0"),
                       F.lpad(d.cast("string"), 2, "0"))
    parts_ok = y.isNotNull() & m.isNotNull() & d.isNotNull() & y.between(1, 9999) \
        & m.between(1, 12) & d.between(1, 31)
    return F.when(parts_ok, F.try_to_date(text, "yyyy-MM-dd"))


def calendar_date(df: DataFrame) -> DataFrame:
    """Add ``flight_date`` and ``day_of_year``; drop rows with impossible dates."""
    return (df.withColumn("flight_date", flight_date_expr())
              .filter(F.col("flight_date").isNotNull())
              .withColumn("day_of_year", F.dayofyear("flight_date")))


def cyclic_day(df: DataFrame, day_col: str = "day_of_year") -> DataFrame:
    """Day of year on a circle of 365 days: ``doy_sin`` and ``doy_cos``."""
    angle = F.col(day_col) * F.lit(2.0 * math.pi / 365.0)
    return df.withColumns({"doy_sin": F.sin(angle), "doy_cos": F.cos(angle)})


def time_features(df: DataFrame, clock: str, prefix: str) -> DataFrame:
    """``{prefix}_hour``, ``{prefix}_minute`` and ``{prefix}_period`` of an HHMM clock."""
    hour, minute = C.clock_hour_minute(clock)
    return (df.withColumns({f"{prefix}_hour": hour, f"{prefix}_minute": minute})
              .withColumn(f"{prefix}_period", C.day_period(f"{prefix}_hour")))


def schedule_features(df: DataFrame) -> DataFrame:
    """Clock parts and periods of both scheduled clocks, weekend flag and distance bucket."""
    out = time_features(df, "SCHEDULED_DEPARTURE", "sched_dep")
    out = time_features(out, "SCHEDULED_ARRIVAL", "sched_arr")
    return out.withColumns({
        "is_weekend": C.weekend_flag("DAY_OF_WEEK"),
        "distance_bucket": C.distance_bucket("DISTANCE"),
    })
