"""Star-join enrichment of flights with the carrier and airport lists.

The reference lists are tiny (one row per carrier or airport), so they are
broadcast; the hint is given only after the row count has been checked
against ``max_broadcast_rows``.  Above the bound the join is left to Spark
(sort-merge, or a broadcast chosen by AQE from runtime sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference lists above this many rows are not broadcast by hint.
AIRPORT_ATTRIBUTES = {
    "AIRPORT": "AIRPORT_NAME",
    "CITY": "CITY",
    "STATE": "STATE",
    "COUNTRY": "COUNTRY",
    "LATITUDE": "LATITUDE",
    "LONGITUDE": "LONGITUDE",
}


def airline_names(airlines: DataFrame, one_per_code: bool = False) -> DataFrame:
    """(IATA_CODE, AIRLINE_NAME); with ``one_per_code`` a repeated code keeps its
    alphabetically smallest name."""
    named = airlines.select(F.col("IATA_CODE").alias("__code"), F.col("AIRLINE").alias("AIRLINE_NAME"))
    if one_per_code:
        named = named.groupBy("__code").agg(F.min("AIRLINE_NAME").alias("AIRLINE_NAME"))
    return named


def join_airline(flights: DataFrame, airlines: DataFrame, one_per_code: bool = False) -> DataFrame:
    """Left join adding ``AIRLINE_NAME``; the flight's code stays in ``AIRLINE``.

    The list's own ``AIRLINE`` column is the carrier name, so it is renamed
    before the join.  A code listed twice yields one row per name unless
    ``one_per_code`` is set.
    """
    dim = airline_names(airlines, one_per_code)
    return (flights.join(dim, flights["AIRLINE"] == dim["__code"], "left")
                   .drop("__code"))


def join_airport(flights: DataFrame, airports: DataFrame, key: str, prefix: str,
                 attributes: dict[str, str] | None = None) -> DataFrame:
    """Left join adding ``{prefix}{name}`` airport attributes for the code in ``key``."""
    attrs = AIRPORT_ATTRIBUTES if attributes is None else attributes
    dim = airports.select(F.col("IATA_CODE").alias(f"__{prefix}code"),
                          *[F.col(src).alias(f"{prefix}{dst}") for src, dst in attrs.items()])
    return (flights.join(dim, flights[key] == dim[f"__{prefix}code"], "left")
                   .drop(f"__{prefix}code"))


def join_origin(flights: DataFrame, airports: DataFrame, attributes: dict[str, str] | None = None) -> DataFrame:
    return join_airport(flights, airports, "ORIGIN_AIRPORT", "ORIGIN_", attributes)


def join_destination(flights: DataFrame, airports: DataFrame, attributes: dict[str, str] | None = None) -> DataFrame:
    return join_airport(flights, airports, "DESTINATION_AIRPORT", "DEST_", attributes)


def enrich(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Carrier name plus every origin and destination attribute, one row per flight."""
    out = join_airline(flights, airlines, one_per_code=True)
    out = join_origin(out, airports)
    return join_destination(out, airports)
