"""Writes documents into shards that all have the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked.  A row's
fractional rank is the part of its source that lies before it.  Sorted by
fractional rank, all sources are spread evenly over the whole order, so every
cut of it into equal parts gives shards with the mixture of the whole.

Ranks are counted within ranges of the hash and shifted by the size of the
ranges before, so a source that holds most rows is no burden.  A row's place
in the order follows from its rank and the sizes of the sources by arithmetic,
which saves a second sort: texts are moved once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.llm.text_tables import read_text_table
from skylag.session import new_run_dir

SHARDS = 24
SEED = 7
ROWS_PER_RANGE = 4096
_LEAST_RANGES = 256


def _div(a: Column, b: Column) -> Column:
    """Whole part of the exact quotient."""
    return F.call_function("div", a, b)


def _place(rank: Column, source: Column, sizes: dict[str, int]) -> Column:
    """Rows before the ``rank``-th (from 1) of its source when all are sorted by (rank - 1/2) / size, then source."""
    own = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), source).cast("decimal(18,0)")

    def ahead(name: str, size: int) -> Column:
        # Rows of the source ``name`` up to the same fractional rank; at a tie the smaller name comes first.
        later = F.when(source < name, 1).otherwise(0)
        return _div((2 * rank - 1).cast("decimal(19,0)") * F.lit(size).cast("decimal(18,0)") + own - later, 2 * own)

    return reduce(lambda a, b: a + b, [ahead(*pair) for pair in sizes.items()]) - 1


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write all rows of ``docs`` as Parquet under ``path``, a folder ``shard=N`` for each shard.

    ``docs`` has ``doc_id``, ``text`` and ``source``; all its columns are
    written, and ``slot`` numbers the rows of a shard from 0.  The sizes of two
    shards differ by one row at most, and so do, within one row for each cut,
    their shares of every source.  A null source is a source of its own; null
    and empty texts are rows like others.  The order depends only on ids,
    texts and seed; rows that are equal in both may change places.  Columns
    named ``shard`` or ``slot`` are replaced.  An empty table gives an empty
    folder.  One number per source reaches the driver.
    """
    docs = docs.drop("shard", "slot")
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), source.alias("source"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("hash"))
    sizes = {r["source"]: r["count"] for r in docs.select(source.alias("source")).groupBy("source").count().orderBy("source").collect()}
    rows = sum(sizes.values())
    if not rows:
        docs.withColumns({"slot": F.lit(0).cast("bigint"), "shard": F.lit(0)}).write.partitionBy("shard").parquet(path)
        return
    bits = max(_LEAST_RANGES, rows // ROWS_PER_RANGE).bit_length()
    keyed = keyed.withColumn("range", F.shiftrightunsigned("hash", 64 - bits))
    # One row ahead of each source's part of a range carries how many rows of the source come before it.
    counts = keyed.groupBy("source", "range").count()
    before = F.sum("count").over(Window.partitionBy("source").orderBy("range")) - F.col("count")
    heads = counts.select(F.lit(None).cast(keyed.schema["doc"].dataType).alias("doc"), "source", F.lit(None).cast("bigint").alias("hash"),
                          "range", before.alias("before"))
    spread = keyed.withColumn("before", F.lit(None).cast("bigint")).unionByName(heads).repartitionByRange("range")
    in_range = Window.partitionBy("range", "source").orderBy(F.col("before").asc_nulls_last(), "hash")
    rank = F.row_number().over(in_range) - 1 + F.first("before").over(in_range)
    placed = spread.withColumn("rank", rank).where("before is null").withColumn("place", _place(F.col("rank"), F.col("source"), sizes))
    shard = _div(F.col("place") * shards, F.lit(rows)).cast("int")
    first = _div(F.col("shard") * F.lit(rows) + shards - 1, F.lit(shards))
    (placed.withColumn("shard", shard).select("doc.*", (F.col("place") - first).alias("slot"), "shard")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all ``documents`` into shards and reports, from the files, where each is and what it holds."""
    docs, path = read_text_table(spark, tables_dir, "documents"), new_run_dir(spark, "shards")
    write_shards(docs, path)
    text = F.coalesce("text", F.lit(""))
    kind = docs.drop("shard", "slot").schema.add("slot", "long").add("shard", "integer")
    return spark.read.schema(kind).parquet(path).select(
        "doc_id", (F.octet_length(text).cast("bigint") + 8).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
