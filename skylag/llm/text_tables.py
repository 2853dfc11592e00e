"""Reader for the text tables and names for helper columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of ``documents``, ``benchmark``, ``labels``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def text_key(df: DataFrame, id_column: str = "doc_id") -> Column:
    """Key of a row by id and text; it tells apart different texts that share an id."""
    return F.xxhash64(df[id_column], df["text"])
