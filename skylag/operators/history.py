"""Trailing history features and scheduled congestion.

A trailing feature of a flight is the mean of some value over the previous
``w`` flights of its group (carrier, airport, route, aircraft, ...), the
flight itself excluded, in the order (flight_date, scheduled departure with
nulls first, flight_id).  It is null until the frame holds ``m`` non-null
values.  Null group keys form their own group.

Two plans compute the same numbers:

* ``plain``: one window partitioned by the group.  One shuffle, but every
  row of a group meets in one task, so a hub airport or a carrier holding a
  third of all flights becomes one giant task.
* ``chunked`` (default): the same window, but groups of more than
  ``chunk_rows`` rows are cut into chunks of whole days.  The counts of these
  groups by day, a small table, tell which chunk a day belongs to, and which
  later chunks need its rows as read-only context because their first rows
  look back on it.  Rows move once, and no window holds more than
  ``chunk_rows`` rows, a day of the group and the context.

Both take a trailing sum as the difference of two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions import columns as C
from skylag.session import store

# Groups with more rows are cut into chunks of about this size; bounds the largest window task.
CHUNK_ROWS = 1 << 18


@dataclass(frozen=True)
class Trailing:
    """One trailing feature: ``out`` = mean of the ``value`` column over
    ``window`` rows, null until ``min_count`` non-null values are in the frame."""

    out: str
    value: str
    window: int
    min_count: int


# Derived value columns the feature banks average, built when first needed.
DERIVED_VALUES = {
    "__dep_delay": lambda: C.finite_double("DEPARTURE_DELAY"),
    "__weather": lambda: F.coalesce(F.col("flag_weather_delay"), F.lit(0)),
    "__system": lambda: F.coalesce(F.col("flag_system_delay"), F.lit(0)),
    "__late_aircraft": lambda: F.coalesce(F.col("flag_late_aircraft"), F.lit(0)),
}


def default_min_count(window: int, min_count: int | None = None) -> int:
    """max(3, min(w, 20)) by default; a given minimum is capped at w."""
    if min_count is not None:
        return min(min_count, window)
    if window < 3:
        raise ValueError("windows below 3 rows need an explicit min_count")
    return max(3, min(window, 20))


def history_order() -> list[Column]:
    return [F.col("flight_date").asc(), F.col("SCHEDULED_DEPARTURE").asc_nulls_first(),
            F.col("flight_id").asc()]


def _with_trailing(df: DataFrame, pairs: Sequence[tuple[Trailing, str]], spec: Window) -> DataFrame:
    """Add each trailing mean as a difference of running totals, so its cost does not grow with the window.

    Both steps use one partitioning and order, so the rows are sorted once.
    """
    before = spec.rowsBetween(Window.unboundedPreceding, -1)
    totals = {f"{kind}{v}": F.coalesce(f(v).over(before), F.lit(0)) for v in {v for _, v in pairs} for kind, f in (("__n", F.count), ("__s", F.sum))}
    summed = df.withColumns(totals)

    def within(total: str, window: int) -> Column:
        return F.col(total) - F.coalesce(F.lag(total, window).over(spec), F.lit(0))

    means = {f.out: F.when(within(f"__n{v}", f.window) >= f.min_count, within(f"__s{v}", f.window) / within(f"__n{v}", f.window)) for f, v in pairs}
    return summed.withColumns(means).drop(*totals)


def _value_columns(features: Sequence[Trailing]) -> tuple[dict[str, Column], list[tuple[Trailing, str]]]:
    """Give each distinct value column one double column to average."""
    names: dict[str, str] = {}
    cols: dict[str, Column] = {}
    pairs = []
    for f in features:
        if f.value not in names:
            names[f.value] = f"__v{len(names)}"
            cols[names[f.value]] = F.col(f.value).cast("double")
        pairs.append((f, names[f.value]))
    return cols, pairs


def _chunks(base: DataFrame, bucket: str, max_w: int, chunk_rows: int) -> DataFrame | None:
    """For each bucket of the large groups its own chunk and those it is context for; null if no group is large."""
    rows = F.count(F.lit(1)).alias("__n")
    large = store(base.groupBy("__g").agg(rows).where(F.col("__n") > chunk_rows).select("__g"), "large_groups")
    if large.isEmpty():
        return None
    in_order = Window.partitionBy("__g").orderBy(bucket)
    counts = (base.join(large, "__g", "left_semi").groupBy("__g", bucket).agg(rows)
              .withColumn("__end", F.sum("__n").over(in_order))
              .withColumn("__chunk", F.floor((F.col("__end") - F.col("__n")) / chunk_rows)))
    following = F.lead("__chunk").over(in_order)
    # A chunk that begins less than max_w rows after a bucket's end looks back on this bucket.
    near = Window.partitionBy("__g").orderBy("__end").rangeBetween(0, max_w - 1)
    later = F.collect_list("__begins").over(near)
    chunks = F.concat(F.array(F.struct(F.col("__chunk"), F.lit(False).alias("__ctx"))),
                      F.transform(later, lambda c: F.struct(c.alias("__chunk"), F.lit(True).alias("__ctx"))))
    return store(counts.withColumn("__begins", F.when(following > F.col("__chunk"), following)).select("__g", bucket, chunks.alias("__chunks")), "chunks")


def trailing_means(df: DataFrame, keys: Sequence[str], features: Sequence[Trailing],
                   method: str = "chunked", bucket: str = "flight_date",
                   order: Sequence[Column] | None = None, chunk_rows: int = CHUNK_ROWS, before_bucket: bool = False) -> DataFrame:
    """Add the trailing features of one grouping to ``df``.

    ``order`` must begin with ``bucket`` so that buckets are consecutive in
    the order; the default order is (flight_date, SCHEDULED_DEPARTURE nulls
    first, flight_id).  With ``before_bucket`` a row sees only rows of earlier
    buckets.  The chunked plan reads ``df`` more than once.
    """
    order = list(order or history_order())
    values, pairs = _value_columns(features)
    base = df.withColumns(values).withColumn("__g", F.struct(*[F.col(k) for k in keys]))
    if method not in ("plain", "chunked"):
        raise ValueError(f"unknown method {method!r}")
    chunks = _chunks(base, bucket, max(f.window for f in features), chunk_rows) if method == "chunked" else None
    parts = ["__g"]
    if chunks is not None:
        whole = F.array(F.struct(F.lit(0).cast("long").alias("__chunk"), F.lit(False).alias("__ctx")))
        base = (base.join(chunks, ["__g", bucket], "left").withColumn("__part", F.explode(F.coalesce("__chunks", whole)))
                .select("*", "__part.*").drop("__part", "__chunks"))
        parts.append("__chunk")
    out = _with_trailing(base, pairs, Window.partitionBy(*parts).orderBy(*order))
    if before_bucket:
        # Nothing of the bucket precedes its first row, so what that row sees holds for the others.
        inside = Window.partitionBy(*parts, bucket).orderBy(*order[1:])
        out = out.withColumns({f.out: F.first(f.out).over(inside) for f in features})
    if chunks is not None:
        out = out.where(~F.col("__ctx")).drop("__chunk", "__ctx")
    return out.drop("__g", *values)


# --- feature banks ---------------------------------------------------------

def baseline_groups() -> list[tuple[list[str], list[Trailing]]]:
    """The eleven always-built delay-rate features, by grouping."""
    def rate(prefix: str, windows: Sequence[int]) -> list[Trailing]:
        return [Trailing(f"{prefix}_w{w}", "delayed", w, default_min_count(w)) for w in windows]

    return [
        (["AIRLINE"], rate("te_airline", (7, 30))),
        (["ORIGIN_AIRPORT"], rate("te_origin", (7, 30))),
        (["DESTINATION_AIRPORT"], rate("te_dest", (7, 30))),
        (["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"], rate("te_route", (7, 30))),
        (["ORIGIN_AIRPORT", "sched_dep_hour"], rate("te_origin_hour", (7, 30))),
        (["ORIGIN_AIRPORT", "DAY_OF_WEEK"], rate("te_origin_dow", (30,))),
    ]


def _mean(prefix: str, value: str, windows: Sequence[int], min_count: int | None = None) -> list[Trailing]:
    return [Trailing(f"{prefix}_w{w}", value, w, default_min_count(w, min_count)) for w in windows]


def aircraft_features() -> list[Trailing]:
    return (_mean("tail_dep_delay_mean", "__dep_delay", (3, 5, 10), 10)
            + _mean("tail_delayed_rate", "delayed", (5, 10), 10))


def origin_features() -> list[Trailing]:
    return (_mean("origin_dep_delay_mean", "__dep_delay", (30, 90))
            + _mean("origin_weather_rate", "__weather", (90, 180))
            + _mean("origin_system_rate", "__system", (90, 180))
            + _mean("origin_late_aircraft_rate", "__late_aircraft", (90, 180)))


def origin_hour_features() -> list[Trailing]:
    return _mean("origin_hour_dep_delay_mean", "__dep_delay", (30,))


def route_features() -> list[Trailing]:
    return (_mean("route_dep_delay_mean", "__dep_delay", (30,))
            + _mean("route_delayed_rate", "delayed", (30,)))


def operational_groups() -> list[tuple[list[str], list[Trailing]]]:
    """Aircraft, origin, origin-hour and route history (the operational toggle)."""
    return [
        (["TAIL_NUMBER"], aircraft_features()),
        (["ORIGIN_AIRPORT"], origin_features()),
        (["ORIGIN_AIRPORT", "sched_dep_hour"], origin_hour_features()),
        (["ROUTE"], route_features()),
    ]


def merge_groups(groups: Sequence[tuple[list[str], list[Trailing]]]) -> list[tuple[list[str], list[Trailing]]]:
    """Combine feature lists that share a grouping, so each grouping is windowed once."""
    merged: dict[tuple[str, ...], list[Trailing]] = {}
    for keys, feats in groups:
        merged.setdefault(tuple(keys), []).extend(feats)
    return [(list(k), v) for k, v in merged.items()]


def _each_grouping(stored: DataFrame, groups: Sequence[tuple[list[str], list[Trailing]]], method: str, chunk_rows: int,
                   key: str, order_cols: Sequence[str], before_bucket: bool = False) -> Iterator[tuple[list[str], list[str], DataFrame]]:
    """Keys, feature names and trailing features of each grouping, from a narrow projection of ``stored``."""
    merged = merge_groups(groups)
    derived = sorted({f.value for _, feats in merged for f in feats if f.value in DERIVED_VALUES})
    valued = stored.withColumns({name: DERIVED_VALUES[name]() for name in derived})
    for keys, feats in merged:
        needed = list(dict.fromkeys([key, *order_cols, *keys, *[f.value for f in feats]]))
        yield keys, [f.out for f in feats], trailing_means(valued.select(*needed), keys, feats, method=method, chunk_rows=chunk_rows,
                                                               before_bucket=before_bucket)


def add_history(df: DataFrame, groups: Sequence[tuple[list[str], list[Trailing]]],
                method: str = "chunked", chunk_rows: int = CHUNK_ROWS, key: str = "flight_id",
                order_cols: Sequence[str] = ("flight_date", "SCHEDULED_DEPARTURE")) -> DataFrame:
    """Add every grouping's trailing features to ``df`` (one row per ``key``).

    ``df`` is stored once; each grouping then runs on a narrow
    projection of it (key, group columns, order, values) and its features are
    joined back on ``key``.  Every grouping reads the same stored rows, so the
    plan grows linearly with the number of groupings.
    """
    out = stored = store(df, "history_base")
    for _, names, part in _each_grouping(stored, groups, method, chunk_rows, key, order_cols):
        # Stored flights compress so well that Spark takes them for a small table; the hint keeps them from being broadcast.
        out = out.join(part.select(key, *names).hint("merge"), key, "left")
    return out


def cutoff_history(df: DataFrame, groups: Sequence[tuple[list[str], list[Trailing]]], chunk_rows: int = CHUNK_ROWS,
                   key: str = "flight_id", order_cols: Sequence[str] = ("flight_date", "SCHEDULED_DEPARTURE"),
                   cutoffs: Sequence[str] = ("day", "month")) -> DataFrame:
    """Trailing features that see only flights before the flight's own day, or month.

    Returns ``key``, ``cutoff`` (``day`` or ``month``) and the features, one
    row per flight and cutoff.  What a group knew before a month is what it
    knew before its first day with flights in that month, so a small table of
    these days gives the month's features.
    """
    stored = store(df, "history_base")
    out, features = stored.select(key), []
    month = F.trunc("flight_date", "month")
    for number, (keys, names, part) in enumerate(_each_grouping(stored, groups, "chunked", chunk_rows, key, order_cols, before_bucket=True)):
        by_day = store(part.select(key, F.struct(*keys).alias("__g"), "flight_date", F.struct(*names).alias("day")), "history_by_day")
        known = by_day.select(key, "__g", month.alias("__month"), "day")
        if "month" in cutoffs:
            by_month = store(by_day.groupBy("__g", month.alias("__month")).agg(F.min_by("day", "flight_date").alias("month")), "history_by_month")
            known = known.join(by_month, ["__g", "__month"], "left")
        known = known.select(F.col(key).alias("__key"), F.struct(*cutoffs).alias(f"__known{number}"))
        out = out.join(known.hint("merge"), F.col(key).eqNullSafe(F.col("__key")), "left").drop("__key")
        features.append((f"__known{number}", names))
    each = [F.struct(F.lit(c).alias("cutoff"), *[F.col(f"{known}.{c}.{n}").alias(n) for known, names in features for n in names]) for c in cutoffs]
    return out.select(key, F.explode(F.array(*each)).alias("__row")).select(key, "__row.*")


# --- congestion ------------------------------------------------------------

def congestion(df: DataFrame) -> DataFrame:
    """Scheduled departures in the flight's (date, origin, departure hour) and
    arrivals in its (date, destination, arrival hour), own row included, plus
    ``log1p`` of each.  Null keys form their own groups.

    An hour of one airport is a small group, so both counts are windows.  Rows
    are dealt out by day, which serves both, so they move once.
    """
    dep_hour, _ = C.clock_hour_minute("SCHEDULED_DEPARTURE")
    arr_hour, _ = C.clock_hour_minute("SCHEDULED_ARRIVAL")
    out = df.repartition("flight_date").withColumns({
        "origin_day_hour_volume": F.count(F.lit(1)).over(Window.partitionBy("flight_date", "ORIGIN_AIRPORT", dep_hour)),
        "dest_day_hour_volume": F.count(F.lit(1)).over(Window.partitionBy("flight_date", "DESTINATION_AIRPORT", arr_hour))})
    return (out.withColumns({"origin_logvol": F.log1p("origin_day_hour_volume"),
                             "dest_logvol": F.log1p("dest_day_hour_volume")}))
