"""How far features have moved from the training months in later months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions import columns as C
from skylag.operators.evaluation import cumulative_below
from skylag.session import store

_VALUE = "struct<feature: string, text: string, number: double>"


def feature_drift(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], training: Sequence[int] = range(1, 9),
                  later: Sequence[int] = range(9, 13), month: str = "MONTH") -> DataFrame:
    """One row per feature and later month with rows: its ``drift`` from the training months.

    A categorical feature drifts by half the summed differences of its values'
    shares, a numeric one by the largest difference between the cumulative
    distributions of its known values; both lie between 0 and 1, and are null
    if a side has nothing to compare.  ``missing_share`` and ``unseen_share``
    are shares of the month's rows with a missing value, and with a category
    that no training row has (null for numbers).  All features are counted in
    one pass over ``df``; what follows works on their distinct values.
    """
    periods = {"training": list(training)} | {str(m): [m] for m in later}
    period = F.coalesce(*[F.when(F.col(month).isin(months), name) for name, months in periods.items()])
    values = [F.struct(F.lit(c), C.sanitize_category(c), F.lit(None)).cast(_VALUE) for c in categorical]
    values += [F.struct(F.lit(c), F.lit(None), C.finite_double(c)).cast(_VALUE) for c in numeric]
    counts = store(df.select(period.alias("period"), F.explode(F.array(*values)).alias("v")).where("period is not null")
                   .select("period", "v.*").groupBy("feature", "text", "number").pivot("period", list(periods)).count().na.fill(0, list(periods)), "value_counts")
    # Each row has one value per feature, so any feature's counts add up to the rows of a period.
    some = [*categorical, *numeric][0]
    rows = counts.where(F.col("feature") == some).agg(*[F.coalesce(F.sum(p), F.lit(0)).alias(p) for p in periods]).first().asDict()
    months = [F.struct(F.lit(m).alias("month"), F.col(str(m)).alias("now"), F.lit(rows[str(m)]).cast("bigint").alias("flights")) for m in later if rows[str(m)]]
    if not months:
        return df.sparkSession.createDataFrame([], f"feature string, {month} smallint, flights bigint, drift double, missing_share double, unseen_share double")
    by_month = counts.select("feature", "text", "number", F.col("training").alias("before"), F.explode(F.array(*months)).alias("m")).select("*", "m.*").drop("m")

    group = ["feature", "month", "flights"]
    change = F.abs(F.col("now") / F.col("flights") - F.col("before") / F.lit(rows["training"] or None).cast("double"))
    texts = by_month.where("text is not null").groupBy(*group).agg(
        (F.sum(change) / 2).alias("drift"), (F.sum(F.when(F.col("text") == C.MISSING_TOKEN, F.col("now")).otherwise(0)) / F.col("flights")).alias("missing_share"),
        (F.sum(F.when(F.col("before") == 0, F.col("now")).otherwise(0)) / F.col("flights")).alias("unseen_share"))

    numbers = by_month.where(F.col("feature").isin(list(numeric)))
    known = numbers.where("number is not null").select(*group, F.col("number").alias("__s"), F.col("now").alias("__pos"), F.col("before").alias("__neg"))
    sides = numbers.groupBy(*group).agg(*[F.coalesce(F.sum(F.when(F.col("number").isNotNull(), F.col(c))), F.lit(0)).alias(f"known_{c}") for c in ("now", "before")])
    gap = F.abs((F.col("__pos_below") + F.col("__pos")) / F.nullif("known_now", F.lit(0)) - (F.col("__neg_below") + F.col("__neg")) / F.nullif("known_before", F.lit(0)))
    largest = cumulative_below(known, group).join(sides, group).groupBy(*group).agg(F.max(gap).alias("drift"))
    spread = sides.join(largest, group, "left").select(*group, "drift", ((F.col("flights") - F.col("known_now")) / F.col("flights")).alias("missing_share"),
                                                       F.lit(None).cast("double").alias("unseen_share"))
    return texts.unionByName(spread).select("feature", F.col("month").cast("smallint").alias(month), "flights", "drift", "missing_share", "unseen_share")
