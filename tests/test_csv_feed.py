"""Loading the feed from CSV text: values, missing spellings and flight ids."""

from __future__ import annotations

import os
import uuid
from skylag.sources.tables import read_csv_table

# Invented records; the tail numbers hold all that CSV text must quote.
HEADER = "MONTH,YEAR,DAY,AIRLINE,TAIL_NUMBER,DISTANCE,CANCELLED,DIVERTED,ARRIVAL_DELAY\n"
LINES = ['1,2015,2,AA," N1, ""x""\r\ny ",100.25,0,0,15.0\n', "1,2015,2,AA,007,inf,0,0,3.0\n", "1.0,2015,2,NA,None,NaN,0,0,\n",
         "1,2015,2,,,,0,0,\n", "1,2015,2,na,é,x,0,1,-1e3\n", "1,2015,2,AA,007,inf,0,0,3.0\n"]


def _write(scratch: str, lines: list[str]) -> str:
    path = os.path.join(scratch, f"{uuid.uuid4().hex}.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(HEADER + "".join(lines))
    return path


def test_only_named_columns(spark, scratch):
    rows = read_csv_table(spark, _write(scratch, LINES), "flights", ["DISTANCE", "MONTH"])
    assert rows.dtypes == [("MONTH", "smallint"), ("DISTANCE", "double")]
