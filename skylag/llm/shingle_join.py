"""Exact near-duplicate join of documents by the Jaccard similarity of word shingles.

The join works on a token-group matrix: similar documents are first put into
groups, the matrix holds which shingles occur in which groups, and documents
of different groups are compared only if the matrix leaves them enough common
shingles.  The bound never rules out a link, so the result is exact:

* A document linked to another shares at least ``threshold`` of its own
  shingles with it.  A first pass over a fixed share of all shingles drops
  the documents that have too few shingles in common with any other one.
* The others are compared with hubs: of all documents with the same smallest
  shingle (under several orders) the one with the most frequent shingles.
  Documents that verified links to hubs connect form a group, so a large
  family of copies costs a few comparisons a member, not one a pair.
* Rows of the matrix whose shingle lies in one group only are dropped.  Each
  document's rarest shingles among the rest are its probes, and it is compared
  with a few documents that have the most common shingles at these, which
  draws in the outer members of a family.
* Two documents that are still in different groups are verified on their full
  sets if the rarest shingle that they share leaves both enough others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.llm.components import connected_components
from skylag.llm.key_filter import build_filter, perhaps_present
from skylag.llm.text_arrays import list_array, mix, shingle_sets, slices
from skylag.llm.text_tables import free_name, read_text_table, text_key
from skylag.session import store

WORDS = 5
THRESHOLD_PERCENT = 80
#: Share of all shingles that the first pass counts, in 1/256; must exceed 1 - threshold.
_COUNTED = 77
_ORDERS = 8
#: Orders under which a document and a hub must have the same smallest shingle to be compared in full.
_AGREEING_ORDERS = 3
#: Sets of other groups that each set is compared with before the groups are.
_CENTRAL_SETS = 8


def _set_key(shingles: np.ndarray) -> int:
    """64-bit fingerprint of a shingle set."""
    return int(mix(np.array([np.add.reduce(shingles), len(shingles)], np.uint64)).sum(dtype=np.uint64).view(np.int64))


def shingle_counts(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id``, ``set_key`` and ``n_shingles`` of each document; equal sets have equal keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array([_set_key(s) for s in sets], pa.int64()),
                     pa.array([len(s) for s in sets], pa.int64())], ["doc_id", "set_key", "n_shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, set_key long, n_shingles long")


def _counted_shingles(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [s for s in shingle_sets(part.column("text"), words) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_key(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     list_array([s[(s & np.uint64(255)) < _COUNTED] for s in sets])], ["set_key", "n", "tokens"])

    return docs.select("text").mapInArrow(run, "set_key long, n long, tokens array<long>")


def _sets(docs: DataFrame, words: int, keys: np.ndarray) -> DataFrame:
    """Shingle sets whose key the filter lets through, with their smallest shingle under each order."""
    seeds = mix(np.arange(1, _ORDERS + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [s for s in shingle_sets(part.column("text"), words) if len(s)]
                ids = np.array([_set_key(s) for s in sets], np.int64)
                keep = np.flatnonzero(perhaps_present(keys, ids.view(np.uint64)))
                sets = [sets[i] for i in keep]
                least = [np.array([mix(s ^ seed).min() for seed in seeds], np.uint64) for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), list_array(sets), list_array(least)],
                                                 ["set_key", "tokens", "least"])

    return docs.select("text").mapInArrow(run, "set_key long, tokens array<long>, least array<long>")


def _missing(n: Column, percent: int) -> Column:
    """How many of its ``n`` shingles a document may lack in a linked one."""
    return F.floor(n * (100 - percent) / 100)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of set keys whose sets are similar enough."""
    left = sets.select(F.col("set_key").alias("a"), F.col("tokens").alias("ta"))
    right = sets.select(F.col("set_key").alias("b"), F.col("tokens").alias("tb"))
    common = F.size(F.array_intersect("ta", "tb"))
    return (pairs.join(left, "a").join(right, "b")
            .where(F.least(F.size("ta"), F.size("tb")) * 100 >= F.greatest(F.size("ta"), F.size("tb")) * percent)
            .where(common * 100 >= (F.size("ta") + F.size("tb") - common) * percent).select("a", "b"))


def _enough(percent: int) -> Column:
    """Whether two sets of ``n`` and ``m`` shingles have enough of them ``left`` and ``rest`` to be similar.

    Similar sets share percent / (100 + percent) of the sum of their sizes.
    """
    return F.least("left", "rest") * (100 + percent) >= (F.col("n") + F.col("m")) * percent


def _central_pairs(probes: DataFrame, percent: int) -> DataFrame:
    """For each set the sets of other groups that most of its probes name as having the most common shingles."""
    central = probes.groupBy("token").agg(F.max(F.struct("left", "set_key", "n", "group")).alias("hub"))
    votes = (probes.join(central, "token").select("set_key", "n", "group", "left", F.col("hub.set_key").alias("b"), F.col("hub.n").alias("m"),
                                                  F.col("hub.group").alias("g"), F.col("hub.left").alias("rest"))
             .where((F.col("group") != F.col("g")) & _enough(percent)).groupBy("set_key", "b").agg(F.count("*").alias("votes")))
    place = F.row_number().over(Window.partitionBy("set_key").orderBy(F.desc("votes"), "b"))
    return votes.withColumn("place", place).where(F.col("place") <= _CENTRAL_SETS).select(F.col("set_key").alias("a"), "b")


def _probe_pairs(larger: DataFrame, smaller: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups with a probe in common that leaves both enough further shingles for a link."""
    other = smaller.select(F.col("set_key").alias("b"), F.col("n").alias("m"), F.col("group").alias("g"), "token", F.col("left").alias("rest"))
    # The smaller set needs a partner of its own size at least, so few of its shingles will do.
    return (larger.withColumnRenamed("set_key", "a").join(other.where(F.col("rest") * (100 + percent) >= F.col("m") * 2 * percent), "token")
            .where((F.struct("m", "b") < F.struct("n", "a")) & (F.col("group") != F.col("g")) & _enough(percent)).select("a", "b"))


def similar_sets(docs: DataFrame, words: int = WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Links (``a``, ``b``) between set keys that connect all similar documents.

    Not every similar pair is listed: the members of a group are linked to its
    hubs, and pairs of different groups are listed in full, so the links have
    the same connected components as all similar pairs.
    """
    if (100 - percent) * 256 >= _COUNTED * 100:
        raise ValueError("the counted share of shingles must exceed 1 - threshold")
    # One row per distinct set, so that exact copies make no shingle look shared.
    distinct = _counted_shingles(docs, words).dropDuplicates(["set_key"])
    counted = distinct.select("set_key", "n", F.size("tokens").alias("z"), F.explode_outer("tokens").alias("token"))
    spread = counted.withColumn("df", F.count("*").over(Window.partitionBy("token")))
    possible = store(spread.groupBy("set_key", "n", "z").agg(
        F.count_if((F.col("df") > 1) & F.col("token").isNotNull()).alias("shared"), F.avg("df").alias("weight"), F.sum("df").cast("double").alias("mass"))
        .where(F.col("shared") >= F.col("z") - _missing(F.col("n"), percent)).select("set_key", "n", "weight", "mass"), "possible")
    found = _sets(docs, words, build_filter(possible, "set_key")).dropDuplicates(["set_key"])
    sets = store(found.join(possible, "set_key"), "sets")

    # Groups: verified neighbours of hubs.
    # Half of the orders look for the hub with the most frequent shingles on average, half for the largest sum.
    # Ties are broken anew for each order, so that a family gets several hubs.
    keyed = sets.select("set_key", "weight", "mass", "least", F.posexplode("least").alias("order", "key")) \
        .withColumn("pull", F.when(F.col("order") % 2 == 0, F.col("weight")).otherwise(F.col("mass"))) \
        .withColumn("tie", F.xxhash64("order", "set_key"))
    hubs = keyed.groupBy("order", "key").agg(F.max(F.struct("pull", "tie", "set_key", "least")).alias("hub"), F.count("*").alias("c"))
    agreeing = F.size(F.filter(F.zip_with("least", "hub.least", lambda x, y: x == y), lambda same: same))
    near_hub = (keyed.join(hubs.where("c > 1"), ["order", "key"]).where(agreeing >= _AGREEING_ORDERS)
                .select(F.col("set_key").alias("a"), F.col("hub.set_key").alias("b")).where("a <> b").distinct())
    stars = store(_verified(near_hub, sets, percent), "stars")
    groups = connected_components(stars).select(F.col("node").alias("set_key"), F.col("component").alias("group"))
    grouped = sets.select("set_key", "n", "tokens").join(groups, "set_key", "left") \
        .withColumn("group", F.coalesce("group", "set_key"))

    # The matrix, without shingles that lie in one group only.
    everywhere = Window.partitionBy("token")
    matrix = (grouped.select("set_key", "n", "group", F.explode("tokens").alias("token"))
              .withColumn("low", F.min("group").over(everywhere)).withColumn("high", F.max("group").over(everywhere))
              .withColumn("df", F.count("*").over(everywhere)).where("low <> high").drop("low", "high"))
    crossing = store(matrix, "matrix")
    outside = Window.partitionBy("set_key")
    # Shingles from the rarest on; ``left`` counts those from here to the commonest, the most that two documents can
    # share if this is the rarest that they share.  Partners have at least ``percent`` of the document's size.
    ranked = (crossing.withColumn("left", F.count("*").over(outside) - F.row_number().over(outside.orderBy("df", "token")) + 1)
              .where(F.col("left") * 100 >= F.col("n") * percent))
    probes = store(ranked.select("set_key", "n", "group", "token", "left"), "probes")
    # Before groups are compared member by member, each set meets those with the most common shingles at its probes.
    more = store(_verified(_central_pairs(probes, percent), sets, percent), "more_links")
    joined = connected_components(stars.union(more)).select(F.col("node").alias("set_key"), F.col("component").alias("wider"))
    wide = probes.join(joined, "set_key", "left").withColumn("group", F.coalesce("wider", "set_key")).drop("wider")
    apart = store(wide.withColumn("low", F.min("group").over(everywhere)).withColumn("high", F.max("group").over(everywhere))
                  .withColumn("main", F.col("group") == F.mode("group", True).over(everywhere)).where("low <> high").drop("low", "high"), "probes_apart")
    # The largest group at a shingle is never compared with itself.
    across = store(_probe_pairs(apart.where("not main"), apart, percent)
                   .union(_probe_pairs(apart.where("main"), apart.where("not main"), percent)).distinct(), "across")
    return stars.union(more).union(_verified(across, sets, percent))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Near-duplicate class of every document.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    A document's set holds its distinct shingles of ``words`` words, split at
    ASCII white space with A-Z in lower case; a shorter text is one shingle.
    Two documents link when their sets' Jaccard similarity is at least
    ``percent`` / 100.  Returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links
    reach.  Null, empty and blank texts have no shingles and form classes of
    their own.  Repeated rows stay and share a class.  Null ids are never a
    ``component_id`` unless the whole class has none.
    """
    counts = store(shingle_counts(docs, words), "shingle_counts")
    links = store(similar_sets(docs, words, percent), "set_links")
    classes = connected_components(links).select(F.col("node").alias("set_key"), "component")
    smallest = (counts.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("c"))
                .join(classes, "set_key", "left").withColumn("component", F.coalesce("component", "set_key")))
    whole = smallest.groupBy("component").agg(F.min("first").alias("component_id"))
    known = (smallest.where("c > 1 or component <> set_key").select("set_key", "component")
             .union(classes).distinct().join(whole, "component").select("set_key", "component_id"))
    return (counts.join(known, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``."""
    return near_duplicates(read_text_table(spark, tables_dir, "documents"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, and all its columns.

    Which row stays depends on a hash of id and text, so it is the same on each
    run.  Texts without words are no duplicates unless the whole row repeats.
    """
    key = free_name(docs, "doc_key")
    keyed = docs.withColumn(key, text_key(docs))
    classes = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    others = classes.where("component_id <> doc_id").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(others, key, "left_anti").dropDuplicates([key]).select(*docs.columns)
