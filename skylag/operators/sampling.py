"""Exact, seeded, partition-independent splits, samples and class weights.

A row's random order is a seeded 64-bit hash of its id.  Taking "the first
q rows of a class" needs a rank inside the class, and a window over a whole
class would put half the table in one task.  Instead rows are spread over
``HASH_BUCKETS`` hash buckets per group: a small (group, bucket) count table
gives each bucket's offset, and rows are ranked only inside their bucket.
Every task holds about ``rows / HASH_BUCKETS`` rows of one group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKETS = 1 << 12


def seeded_hash(id_col: str, seed: int, salt: str) -> Column:
    """A reproducible pseudo-random 64-bit value per id."""
    return F.xxhash64(F.lit(seed), F.lit(salt), F.col(id_col))


def exact_rank(df: DataFrame, groups: Sequence[str], id_col: str = "flight_id", seed: int = 42,
               salt: str = "rank", buckets: int = HASH_BUCKETS) -> DataFrame:
    """Add ``__rank`` (1-based): the row's place within its group in seeded random order."""
    keys = list(groups)
    h = seeded_hash(id_col, seed, salt)
    hashed = df.withColumns({"__h": h}).withColumn("__b", F.pmod(F.col("__h"), F.lit(buckets)))
    local = Window.partitionBy(*keys, "__b").orderBy("__h", id_col)
    ranked = hashed.withColumn("__r", F.row_number().over(local))
    counts = hashed.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    out = ranked.join(offsets, [*keys, "__b"], "inner")
    return out.withColumn("__rank", F.col("__off") + F.col("__r")).drop("__h", "__b", "__r", "__off")


def _null_safe_groups(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Wrap group columns in one struct so that null values form a group in joins."""
    return df.withColumn("__grp", F.struct(*[F.col(g) for g in groups])), ["__grp"]


def quota_sample(df: DataFrame, quotas: DataFrame, groups: Sequence[str], id_col: str = "flight_id",
                 seed: int = 42, salt: str = "sample") -> DataFrame:
    """Keep the first ``__quota`` rows (seeded random order) of each group.

    ``quotas`` has the group columns and ``__quota``; groups without a quota
    keep nothing.
    """
    wrapped, keys = _null_safe_groups(df, groups)
    q, _ = _null_safe_groups(quotas, groups)
    ranked = exact_rank(wrapped, keys, id_col, seed, salt)
    # A few rows: without the hint, all rows of a group would meet in one task.
    kept = ranked.join(F.broadcast(q.select("__grp", "__quota")), "__grp", "inner").filter(F.col("__rank") <= F.col("__quota"))
    return kept.drop("__grp", "__quota", "__rank")


def stratified_split(df: DataFrame, label: str = "delayed", test_size: float = 0.2, seed: int = 42,
                     id_col: str = "flight_id") -> DataFrame:
    """Add ``split`` = train / test with round(test_size * n_c) test rows per class.

    The choice depends only on the seed and the ids, not on row order or
    partitioning.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    quotas = counts.select(label, F.round(F.col("__n") * F.lit(test_size)).cast("long").alias("__quota"))
    ranked = exact_rank(df, [label], id_col, seed, "split")
    out = ranked.join(F.broadcast(quotas), label, "left")
    return (out.withColumn("split", F.when(F.col("__rank") <= F.col("__quota"), "test").otherwise("train"))
               .drop("__rank", "__quota"))


def stratified_sample(df: DataFrame, n: int | None, label: str = "delayed", seed: int = 42,
                      id_col: str = "flight_id") -> DataFrame:
    """Exactly ``n`` rows with floor(n * positive share) positives; all rows when there are at most n."""
    if n is None:
        return df
    counts = {r[label]: r["__n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("__n")).collect()}
    total = sum(counts.values())
    if total <= n:
        return df
    pos = math.floor(n * counts.get(1, 0) / total)
    quotas = df.sparkSession.createDataFrame([(1, pos), (0, n - pos)], f"{label} int, __quota long")
    return quota_sample(df, quotas, [label], id_col, seed, "stratified")


def period_capped_sample(df: DataFrame, period: str, cap: int | None, label: str = "delayed",
                         seed: int = 42, id_col: str = "flight_id") -> DataFrame:
    """Within each period (null is one), keep all rows up to ``cap``, else exactly
    ``cap`` rows with floor(cap * period positive share) positives."""
    if period not in df.columns:
        raise ValueError(f"period column {period!r} is absent")
    if cap is None:
        return df
    per = df.groupBy(period).agg(F.count(F.lit(1)).alias("__rows"),
                                 F.sum(F.col(label).cast("long")).alias("__pos"))
    pos_q = F.when(F.col("__rows") <= cap, F.col("__pos")).otherwise(
        F.floor(F.lit(cap) * F.col("__pos") / F.col("__rows")))
    neg_q = F.when(F.col("__rows") <= cap, F.col("__rows") - F.col("__pos")).otherwise(F.lit(cap) - pos_q)
    quotas = per.select(period, F.inline(F.array(
        F.struct(F.lit(1).alias(label), pos_q.cast("long").alias("__quota")),
        F.struct(F.lit(0).alias(label), neg_q.cast("long").alias("__quota")))))
    return quota_sample(df, quotas, [period, label], id_col, seed, "period")


def balanced_weights(df: DataFrame, label: str = "delayed", out: str = "weight") -> DataFrame:
    """Row weight n / (2 * n_class): each class's weights sum to n / 2."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__nc"))
    total = counts.agg(F.sum("__nc")).first()[0]
    w = counts.select(label, (F.lit(float(total)) / (2.0 * F.col("__nc"))).alias(out))
    return df.join(F.broadcast(w), label, "left")


def class_balance(df: DataFrame, label: str = "delayed", multiplier: float = 0.85) -> DataFrame:
    """One row: negatives, positives and multiplier * negatives / max(positives, 1)."""
    agg = df.agg(F.count_if(F.col(label) == 0).alias("negatives"),
                 F.count_if(F.col(label) == 1).alias("positives"))
    return agg.withColumn("pos_weight", F.lit(multiplier) * F.col("negatives")
                          / F.greatest(F.col("positives"), F.lit(1)).cast("double"))


def positive_weight_column(df: DataFrame, label: str, multiplier: float, out: str = "weight") -> DataFrame:
    """Weight multiplier * neg / max(pos, 1) on positives and 1 on negatives."""
    bal = class_balance(df, label, multiplier).first()
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(float(bal["pos_weight"]))).otherwise(F.lit(1.0)))
