"""Column expressions for the flight schema and for scores.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions run inside whole-stage code generation with no Python in the
task.  All of them are null-safe and NaN-safe: Spark orders NaN above every
number (``NaN >= 1500`` is true), so NaN is turned into null before any
comparison.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-6

# Textual spellings of a missing categorical value that become MISSING.
MISSING_SPELLINGS = ["nan", "NaN", "<NA>", "None"]
MISSING_TOKEN = "MISSING"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_double(c: Column | str) -> Column:
    """The value as a double; null when null, NaN, infinite or unparsable."""
    v = col_of(c).try_cast("double")
    return F.when(F.isnan(v) | (F.abs(v) == F.lit(math.inf)), F.lit(None)).otherwise(v)


def truncated_int(c: Column | str) -> Column:
    """The value read as a number and truncated toward zero, as an int."""
    v = finite_double(c)
    in_range = (v > F.lit(-2147483649.0)) & (v < F.lit(2147483648.0))
    return F.when(in_range, F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)).cast("int"))


def clock_hour_minute(c: Column | str) -> tuple[Column, Column]:
    """Hour and minute of an HHMM clock number.

    The value is truncated toward zero; both parts are null when the clock is
    null, NaN, negative, has an hour above 23 (2400 included) or a minute
    above 59.
    """
    v = finite_double(c)
    t = F.floor(v)
    ok = v.isNotNull() & (v >= 0) & (v < 2400) & (t % 100 <= 59)
    hour = F.when(ok, (t / 100).cast("int"))
    minute = F.when(ok, (t % 100).cast("int"))
    return hour, minute


def day_period(hour: Column | str) -> Column:
    """morning 5-11, afternoon 12-17, evening 18-22, night otherwise; null stays null."""
    h = col_of(hour)
    return (F.when(h.isNull(), F.lit(None))
            .when(h.between(5, 11), "morning")
            .when(h.between(12, 17), "afternoon")
            .when(h.between(18, 22), "evening")
            .otherwise("night"))


def distance_bucket(distance: Column | str) -> Column:
    """short below 500 miles, medium below 1500, long otherwise; null or NaN stays null."""
    d = finite_double(distance)
    return (F.when(d.isNull(), F.lit(None))
            .when(d < 500, "short")
            .when(d < 1500, "medium")
            .otherwise("long"))


def weekend_flag(day_of_week: Column | str) -> Column:
    """1 for Saturday (6) or Sunday (7), else 0; an unknown weekday gives 0."""
    return F.when(col_of(day_of_week).isin(6, 7), 1).otherwise(0)


def route_key(origin: Column | str, destination: Column | str) -> Column:
    """Directed route ``origin_destination``; a missing side prints as ``nan``."""
    return F.concat(F.coalesce(col_of(origin), F.lit("nan")), F.lit("_"),
                    F.coalesce(col_of(destination), F.lit("nan")))


def delay_flag(minutes: Column | str) -> Column:
    """1 when some minutes of this delay cause were recorded, else 0."""
    return F.when(F.coalesce(finite_double(minutes), F.lit(0.0)) > 0, 1).otherwise(0)


def sanitize_category(c: Column | str) -> Column:
    """String value with null and textual missing spellings mapped to MISSING."""
    s = col_of(c).cast("string")
    return F.when(s.isNull() | s.isin(MISSING_SPELLINGS), F.lit(MISSING_TOKEN)).otherwise(s)


def fill_missing_category(c: Column | str) -> Column:
    """String value with only real nulls mapped to MISSING."""
    return F.coalesce(col_of(c).cast("string"), F.lit(MISSING_TOKEN))


def clip_probability(p: Column | str, eps: float = EPS) -> Column:
    v = finite_double(p)
    return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(eps)), F.lit(1.0 - eps)))


def logit(p: Column | str, eps: float = EPS) -> Column:
    """Log-odds of a probability clipped to [eps, 1 - eps]; null stays null."""
    c = clip_probability(p, eps)
    return F.log(c / (F.lit(1.0) - c))


def sigmoid(z: Column | str) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_of(z)))


def prior_log_odds(prior: Column | str | float, eps: float = EPS) -> Column:
    """g(pi) = ln((pi + eps) / (1 - pi + eps)), the padded log-odds of a prior."""
    p = F.lit(prior) if isinstance(prior, (int, float)) else col_of(prior)
    return F.log((p + F.lit(eps)) / (F.lit(1.0) - p + F.lit(eps)))


def platt(score: Column | str, slope: Column | str | float, intercept: Column | str | float) -> Column:
    """Calibrated probability 1 / (1 + exp(-(a * score + b)))."""
    a = F.lit(slope) if isinstance(slope, (int, float)) else col_of(slope)
    b = F.lit(intercept) if isinstance(intercept, (int, float)) else col_of(intercept)
    return sigmoid(a * finite_double(score) + b)


def prior_shift(calibrated: Column | str, prior_source, prior_target, eps: float = EPS) -> Column:
    """Move a calibrated probability from the source delay rate to the target rate.

    adjusted = sigmoid(logit(clip(c)) + g(target) - g(source)).
    """
    return sigmoid(logit(calibrated, eps) + prior_log_odds(prior_target, eps)
                   - prior_log_odds(prior_source, eps))


def at_threshold(score: Column | str, threshold: Column | str | float) -> Column:
    """1 when score >= threshold (equality predicts 1), 0 below, null for a null score."""
    t = F.lit(threshold) if isinstance(threshold, (int, float)) else col_of(threshold)
    s = col_of(score)
    return F.when(s.isNull(), F.lit(None)).when(s >= t, 1).otherwise(0).cast("int")


def split_by_month(month: Column | str, train=range(1, 9), validation=(9, 10),
                   test=(11, 12), validation_name: str = "validation") -> Column:
    """Temporal split label from the calendar month; other months give null."""
    m = col_of(month)
    return (F.when(m.isin(list(train)), "train")
            .when(m.isin(list(validation)), validation_name)
            .when(m.isin(list(test)), "test"))
