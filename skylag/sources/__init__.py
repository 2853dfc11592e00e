"""Readers for the flight feed, reference lists, stored scores and calibrators."""

from skylag.sources.tables import (
    AIRLINES_SCHEMA,
    AIRPORTS_SCHEMA,
    CALIBRATORS_SCHEMA,
    FLIGHTS_SCHEMA,
    PREDICTIONS_SCHEMA,
    read_csv_table,
    read_table,
)

__all__ = [
    "AIRLINES_SCHEMA",
    "AIRPORTS_SCHEMA",
    "CALIBRATORS_SCHEMA",
    "FLIGHTS_SCHEMA",
    "PREDICTIONS_SCHEMA",
    "read_csv_table",
    "read_table",
]
