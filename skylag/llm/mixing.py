"""Mixes sources of text to target weights in fixed-length blocks.

The words of each source are laid end to end and packed into blocks.  A
source fills as many slots as its target needs; every slot draws its output
shard, so the counts of a source over the shards are multinomial.  A slot's
number within its pass over the source goes through a seeded pseudorandom
permutation of the block numbers, and blocks join slots by that number.  A
target above the source's size takes whole passes first, so no block is used
more often than the target asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.llm.native_text import word_count
from skylag.llm.text_tables import read_text_table
from skylag.session import store

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2.0
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
SEED = 20
_LANES = 4096
_ROUNDS = 16


def source_targets(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """One row per ``source``: ``source_no``, ``source_size`` and ``target`` in words.

    ``documents`` has ``source`` and ``size``.  Sources by code point, null
    last, get the ``weights`` in turn.  Together they get ``share`` times all
    words by weight, none more than ``most_repeats`` times its size; what a
    source cannot take goes to the others by weight.
    """
    totals = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * most_repeats
    # In the order in which sources reach their limit, the level each would set if all before it were full;
    # the highest is the level at which the targets add up.
    by_level = Window.orderBy(cap / F.col("weight"), "source_no")
    before = F.coalesce(F.sum(cap).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (totals.withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights)))
            .withColumn("level", (F.sum("source_size").over(everything) * share - before) / rest)
            .withColumn("target", F.least(cap, F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_no", "source_size", "target"))


def permuted(number: Column, size: Column, *key: Column | str) -> Column:
    """Pseudorandom permutation of ``0 .. size - 1`` that ``key`` selects.

    Each round pairs the numbers up and swaps a pair or leaves it, as a hash of
    the pair says; so it maps the range onto itself for any size.
    """
    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(r, *key), size) - x, size)
        return F.when(F.xxhash64(r, F.greatest(x, other), *key).bitwiseAND(F.lit(1)) == 1, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), number.cast("long"), swap)


def placed_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``source``, ``size`` and ``start``, the first word's place within the source.

    Documents are dealt over lanes by a hash and only summed within a lane, so
    no task holds a whole source.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"))
    lanes = store(sized.withColumn("lane", F.pmod("order", F.lit(_LANES))), "document_sizes")
    totals = lanes.groupBy("source", "lane").agg(F.sum("size").alias("total"))
    ahead = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("source").alias("s"), F.col("lane").alias("l"),
                           F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("source", "lane").orderBy("order", "doc_id", "size")
    return (lanes.withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .join(totals, F.col("source").eqNullSafe(F.col("s")) & (F.col("lane") == F.col("l")))
            .select("doc_id", "source", "size", (F.col("ahead") + F.col("upto") - F.col("size")).alias("start")))


def _slots(targets: DataFrame, block_words: int, seed: int) -> DataFrame:
    """``source_no``, ``shard``, ``block`` and ``take``, the words used of the block, for every slot."""
    size, block = F.col("source_size"), F.lit(block_words)
    wanted = F.round("target").cast("long")
    plan = (targets.where("source_size > 0 and target >= 0.5").select(
        "source_no", size.alias("size"), F.floor(size / block).alias("full"), F.ceil(size / block).alias("blocks"),
        F.floor(wanted / size).alias("passes"), F.pmod(wanted, size).alias("rest"), wanted.alias("wanted"))
        .withColumn("n", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block)))
    shards = F.ceil(F.sum("wanted").over(Window.partitionBy()) / F.lit(block_words * SHARD_BLOCKS))
    runs = plan.withColumn("shards", shards).withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / _LANES))))
    slots = (runs.repartition("source_no", "run").withColumn("slot", F.explode(F.sequence(
        F.col("run") * _LANES, F.least(F.col("n"), (F.col("run") + 1) * _LANES) - 1)))
        .withColumn("pass", F.floor(F.col("slot") / F.col("blocks"))).withColumn("number", F.pmod("slot", "blocks")))
    last = F.col("pass") == F.col("passes")  # the pass that takes only the rest
    # The short block at the end of a source stays out of the last pass until all full ones are used.
    range_size = F.when(last, F.col("full")).otherwise(F.col("blocks"))
    number = F.when(F.col("number") < range_size, permuted(F.col("number"), range_size, F.lit(seed), "source_no", "pass")) \
        .otherwise(F.col("number"))
    take = F.when(last, F.least(block, F.col("rest") - F.col("number") * block)).otherwise(block)
    drawn = F.pmod(F.xxhash64(F.lit(seed + 1), "source_no", "slot"), F.col("shards"))
    return slots.select("source_no", drawn.alias("shard"), "slot", number.alias("block"), take.cast("long").alias("take"))


def mixture(placed: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """The mix as pieces of documents.

    Returns ``shard``, ``source``, ``slot``, ``block``, ``doc_id``, ``start``
    (the document's place in its source), ``first_word`` of the piece within
    the document and ``n_words``.
    """
    pieces = (placed.where("size > 0").join(targets.select(F.col("source").alias("s"), "source_no"), F.col("source").eqNullSafe(F.col("s")))
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                                        F.floor((F.col("start") + F.col("size") - 1) / block_words))))
              .withColumn("low", F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0)))
              .withColumn("high", F.least(F.col("start") + F.col("size") - F.col("block") * block_words, F.lit(block_words))))
    used = F.least("high", "take") - F.col("low")
    return (pieces.join(_slots(targets, block_words, seed), ["source_no", "block"]).where(used > 0)
            .select("shard", "source", "source_no", "slot", "block", "doc_id", "start",
                    (F.col("block") * block_words + F.col("low") - F.col("start")).alias("first_word"), used.alias("n_words")))


def mix_report(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
               most_repeats: float = MOST_REPEATS, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  Returns a row per input row: ``doc_id``, ``size`` in words, its
    source's ``source_size`` and ``target``, and ``taken``, the words that the
    mix takes of it, repeats counted.  Null, empty and blank texts have size 0
    and are not taken.  A null ``source`` is a source of its own.  Equal input
    gives equal results; rows that repeat both id and text may swap theirs.
    """
    placed = store(placed_documents(docs, seed), "placed_documents")
    targets = store(source_targets(placed, weights, share, most_repeats), "source_targets")
    taken = mixture(placed, targets, block_words, seed).groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"))
    known = targets.withColumnRenamed("source", "s")
    return (placed.join(known, F.col("source").eqNullSafe(F.col("s"))).join(taken, ["source_no", "start"], "left")
            .select("doc_id", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"), "source"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the standard mix takes of all ``documents``."""
    return mix_report(read_text_table(spark, tables_dir, "documents"))
