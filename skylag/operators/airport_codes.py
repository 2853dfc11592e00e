"""Finds which airport codes stand behind the numeric ids of some deliveries.

An airport keeps its distances to the others whatever it is called, so an id
and a code with nearly the same set of flown distances are one airport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.session import store

AIRPORT_COLUMNS = ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]
LEAST_SHARED = 3


def _is_id(airport: str):
    return F.col(airport).rlike(r"\A[0-9]{5}\z")


def flown_distances(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``airport``, ``known`` (whether ``airports`` lists it) and each distinct distance of its flights.

    Its size depends on the number of airports, not on that of flights.
    Values that are neither a listed code nor a five-digit id are left out.
    """
    ends = (flights.select(F.explode(F.array(*AIRPORT_COLUMNS)).alias("airport"), F.col("DISTANCE").cast("double").alias("distance"))
            .filter(F.col("airport").isNotNull() & F.col("distance").isNotNull() & ~F.isnan("distance")).distinct())
    codes = airports.select(F.col("IATA_CODE").alias("airport"), F.lit(True).alias("known")).distinct()
    return ends.join(codes, "airport", "left").fillna(False, ["known"]).filter(F.col("known") | _is_id("airport"))


def match_ids(distances: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """``id``, ``code``, ``shared`` and ``likeness`` of every id that stands for a code.

    Likeness is the share of common distances among all that either has.  Both
    must be each other's single best match; a tie leaves an id without a code.
    """
    sized = distances.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("airport")))
    ids = sized.filter(~F.col("known")).select(F.col("airport").alias("id"), "distance", F.col("n").alias("n_id"))
    codes = sized.filter("known").select(F.col("airport").alias("code"), "distance", F.col("n").alias("n_code"))
    pairs = ids.join(codes, "distance").groupBy("id", "code", "n_id", "n_code").agg(F.count(F.lit(1)).alias("shared"))
    pairs = pairs.withColumn("likeness", F.col("shared") / (F.col("n_id") + F.col("n_code") - F.col("shared")))
    # Rows at least as like as this one, itself included; equal ones are peers in the default frame.
    rivals = {side: F.count(F.lit(1)).over(Window.partitionBy(side).orderBy(F.desc("likeness"))) for side in ("id", "code")}
    return (pairs.withColumns({f"rivals_{side}": n for side, n in rivals.items()})
            .filter((F.col("rivals_id") == 1) & (F.col("rivals_code") == 1) & (F.col("shared") >= least_shared))
            .select("id", "code", "shared", "likeness"))


def replace_ids(flights: DataFrame, matches: DataFrame) -> DataFrame:
    """``flights`` with every matched id replaced by its code; all other values stay."""
    out = flights
    for column in AIRPORT_COLUMNS:
        renamed = matches.select(F.col("id").alias(column), F.col("code").alias("__code"))
        out = out.join(renamed, column, "left").withColumn(column, F.coalesce("__code", column)).drop("__code")
    return out.select(*flights.columns)


def unmatched_ids(flights: DataFrame) -> DataFrame:
    """Ids that are still in ``flights``, with the number of flights from or to them."""
    ends = flights.select(F.explode(F.array_distinct(F.array(*AIRPORT_COLUMNS))).alias("id"))
    return ends.filter(_is_id("id")).groupBy("id").agg(F.count(F.lit(1)).alias("flights"))


def stored_matches(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """The matches of ``flights``, worked out once."""
    return store(match_ids(store(flown_distances(flights, airports), "airport_distances")), "airport_matches")
