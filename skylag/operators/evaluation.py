"""Evaluation of binary delay scores: ROC, AUC, confusion counts, threshold
sweeps and threshold choice.

Every operator takes a table with a 0/1 label column and a score column and
returns a small DataFrame.  Nothing is collected: cumulative sums over the
score order are computed in two levels (coarse score bins, then scores
within a bin) so that no single task has to hold all scores of a model,
and threshold sweeps are one histogram pass instead of one pass per
threshold.  The small per-bin tables are joined back without a hint;
AQE turns those joins into broadcasts from their measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.session import store

# Coarse score bins used to split cumulative sums over the score order.
ORDER_BINS = 4096


ALL = "__all"


def _by(by: Sequence[str] | None) -> list[str]:
    """Group columns; an empty grouping becomes one constant group column."""
    return list(by) if by else [ALL]


def _with_group(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.withColumn(ALL, F.lit(0)) if keys == [ALL] else df


def _without_group(df: DataFrame) -> DataFrame:
    return df.drop(ALL)


def score_counts(df: DataFrame, label: str, score: str, by: Sequence[str] | None = None) -> DataFrame:
    """Positives and negatives per (group, distinct score); null scores and labels are skipped."""
    keys = _by(by)
    return (_with_group(df, keys).filter(F.col(score).isNotNull() & F.col(label).isNotNull())
              .groupBy(*keys, F.col(score).alias("__s"))
              .agg(F.sum(F.col(label).cast("long")).alias("__pos"),
                   F.sum((1 - F.col(label)).cast("long")).alias("__neg")))


def cumulative_below(counts: DataFrame, by: Sequence[str] | None = None, bins: int = ORDER_BINS) -> DataFrame:
    """Add ``__pos_below`` and ``__neg_below``: counts at strictly lower scores in the group.

    Level one sums each coarse score bin and takes running sums over the
    bins of a group (a small table); level two takes running sums within a
    bin.  Both windows are bounded by the bin, not by the group size.
    """
    keys = _by(by)
    with_bin = counts.withColumn("__bin", F.floor(F.col("__s") * F.lit(bins)))
    totals = with_bin.groupBy(*keys, "__bin").agg(F.sum("__pos").alias("__bpos"),
                                                  F.sum("__neg").alias("__bneg"))
    wb = Window.partitionBy(*keys).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "__bin",
                            F.coalesce(F.sum("__bpos").over(wb), F.lit(0)).alias("__opos"),
                            F.coalesce(F.sum("__bneg").over(wb), F.lit(0)).alias("__oneg"))
    joined = with_bin.join(offsets, [*keys, "__bin"], "inner")
    wi = Window.partitionBy(*keys, "__bin").orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    return (joined.withColumn("__pos_below", F.col("__opos") + F.coalesce(F.sum("__pos").over(wi), F.lit(0)))
                  .withColumn("__neg_below", F.col("__oneg") + F.coalesce(F.sum("__neg").over(wi), F.lit(0)))
                  .drop("__opos", "__oneg", "__bin"))


def roc_auc(df: DataFrame, label: str = "delayed", score: str = "score",
            by: Sequence[str] | None = None) -> DataFrame:
    """Exact ROC AUC per group; a tied (positive, negative) pair earns half credit.

    Returns the group columns, ``positives``, ``negatives`` and ``auc`` (null
    when a class is absent).
    """
    keys = _by(by)
    # The per-score counts feed two branches; storing them once keeps the
    # scored rows from being read twice.
    cum = cumulative_below(store(score_counts(df, label, score, keys), "score_counts"), keys)
    agg = cum.groupBy(*keys).agg(
        F.sum("__pos").alias("positives"),
        F.sum("__neg").alias("negatives"),
        F.sum(F.col("__pos") * (F.col("__neg_below") + F.col("__neg") / 2.0)).alias("__credit"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__credit") / (F.col("positives").cast("double") * F.col("negatives")))
    return _without_group(agg.select(*keys, "positives", "negatives", auc.alias("auc")))


def _with_placement(rows: DataFrame, label: str, score: str, by: list[str], out: str) -> DataFrame:
    """Add ``out``: the share of the other class that the score ranks on the right side of the row, equal scores counting half."""
    counts = store(score_counts(rows, label, score, by), "score_counts")
    totals = counts.groupBy(*by).agg(F.sum("__pos").alias("__P"), F.sum("__neg").alias("__N"))
    right = F.when(F.col(label) == 1, F.try_divide(F.col("__neg_below") + F.col("__neg") / 2, F.col("__N"))) \
        .otherwise(F.try_divide(F.col("__P") - F.col("__pos_below") - F.col("__pos") / 2, F.col("__P")))
    placed = rows.join(cumulative_below(counts, by).join(totals, by).withColumnRenamed("__s", score), [*by, score])
    return placed.withColumn(out, right).select(*rows.columns, out)


def auc_difference(df: DataFrame, label: str = "delayed", score: str = "score", model: str = "model", key: str = "flight_id") -> DataFrame:
    """Difference in ROC AUC of every two models over the rows that both scored, with its standard error.

    The error is that of paired scores: a row's placements under both models
    are subtracted before their variance is taken, so what makes a row hard
    for both does not count.  ``df`` has one row per key and model.
    """
    pair = ["model_a", "model_b"]
    first = df.select(key, label, F.col(model).alias("model_a"), F.col(score).alias("__a"))
    second = df.select(key, F.col(model).alias("model_b"), F.col(score).alias("__b"))
    both = store(first.join(second, key).filter(F.col("model_a") < F.col("model_b")), "paired_scores")
    placed = _with_placement(_with_placement(both, label, "__a", pair, "__pa"), label, "__b", pair, "__pb")
    positive, apart = F.col(label) == 1, F.col("__pa") - F.col("__pb")
    sums = placed.groupBy(*pair).agg(
        F.count_if(positive).alias("positives"), F.count_if(~positive).alias("negatives"),
        F.avg(F.when(positive, F.col("__pa"))).alias("auc_a"), F.avg(F.when(positive, F.col("__pb"))).alias("auc_b"),
        F.var_samp(F.when(positive, apart)).alias("__v1"), F.var_samp(F.when(~positive, apart)).alias("__v0"))
    error = F.sqrt(F.try_divide(F.col("__v1"), F.col("positives")) + F.try_divide(F.col("__v0"), F.col("negatives")))
    return sums.select(*pair, "positives", "negatives", "auc_a", "auc_b", (F.col("auc_a") - F.col("auc_b")).alias("difference"), error.alias("standard_error"))


def roc_curve(df: DataFrame, label: str = "delayed", score: str = "score",
              by: Sequence[str] | None = None) -> DataFrame:
    """One ROC point per distinct score s: tpr and fpr of predicting 1 at score >= s."""
    keys = _by(by)
    counts = store(score_counts(df, label, score, keys), "score_counts")
    cum = cumulative_below(counts, keys)
    totals = counts.groupBy(*keys).agg(F.sum("__pos").alias("__P"), F.sum("__neg").alias("__N"))
    out = (cum.join(totals, keys, "inner")
              .select(*keys, F.col("__s").alias("threshold"),
                      ((F.col("__N") - F.col("__neg_below")) / F.col("__N")).alias("fpr"),
                      ((F.col("__P") - F.col("__pos_below")) / F.col("__P")).alias("tpr")))
    return _without_group(out)


def approx_roc_auc(df: DataFrame, label: str = "delayed", score: str = "score",
                   by: Sequence[str] | None = None, bins: int = 1 << 16) -> DataFrame:
    """ROC AUC from a fixed-size histogram of scores in [0, 1].

    The summary has ``bins + 1`` cells per group whatever the row count; only
    pairs that share a cell are treated as ties, which bounds the error by
    half the share of such pairs.
    """
    keys = _by(by)
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins))
    hist = (_with_group(df, keys).filter(F.col(score).isNotNull() & F.col(label).isNotNull())
              .groupBy(*keys, b.alias("__s"))
              .agg(F.sum(F.col(label).cast("long")).alias("__pos"),
                   F.sum((1 - F.col(label)).cast("long")).alias("__neg")))
    w = Window.partitionBy(*keys).orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.withColumn("__neg_below", F.coalesce(F.sum("__neg").over(w), F.lit(0)))
    agg = cum.groupBy(*keys).agg(
        F.sum("__pos").alias("positives"), F.sum("__neg").alias("negatives"),
        F.sum(F.col("__pos") * (F.col("__neg_below") + F.col("__neg") / 2.0)).alias("__credit"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__credit") / (F.col("positives").cast("double") * F.col("negatives")))
    return _without_group(agg.select(*keys, "positives", "negatives", auc.alias("auc")))


def confusion_counts(df: DataFrame, label: str, predicted: str, by: Sequence[str] | None = None) -> DataFrame:
    """tp, fp, fn, tn per group (zero when a cell is empty)."""
    keys = list(by or [])
    y, p = F.col(label), F.col(predicted)
    return df.groupBy(*keys).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"))


def confusion_matrix(df: DataFrame, label: str, predicted: str, by: Sequence[str] | None = None) -> DataFrame:
    """One row per (group, actual, predicted) with its count; all four cells appear."""
    keys = list(by or [])
    counts = confusion_counts(df, label, predicted, keys)
    cells = F.expr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual, predicted, count)")
    return counts.select(*keys, cells).select(
        *keys, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("long"))


def safe_ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 of the positive class (0 on a zero denominator)."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    out = counts.withColumns({
        "precision": safe_ratio(tp.cast("double"), tp + fp),
        "recall": safe_ratio(tp.cast("double"), tp + fn),
    })
    return out.withColumn("f1", safe_ratio(2.0 * F.col("precision") * F.col("recall"),
                                           F.col("precision") + F.col("recall")))


def binary_metrics(df: DataFrame, label: str, predicted: str, by: Sequence[str] | None = None) -> DataFrame:
    return with_binary_metrics(confusion_counts(df, label, predicted, by))


def classification_report(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    c = confusion_counts(df, label, predicted)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = safe_ratio(tp.cast("double"), tp + fp), safe_ratio(tp.cast("double"), tp + fn)
    p0, r0 = safe_ratio(tn.cast("double"), tn + fn), safe_ratio(tn.cast("double"), tn + fp)
    base = c.select(p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                    (tn + fp).alias("s0"), (tp + fn).alias("s1"),
                    safe_ratio((tp + tn).cast("double"), tp + tn + fp + fn).alias("acc"))
    base = base.withColumns({"f0": safe_ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")),
                             "f1_": safe_ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))})
    n = F.col("s0") + F.col("s1")

    def wmean(a, b):
        return safe_ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n)

    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), support.alias("support"))

    c_ = F.col
    rows = F.array(
        row("0", c_("p0"), c_("r0"), c_("f0"), c_("s0")),
        row("1", c_("p1"), c_("r1"), c_("f1_"), c_("s1")),
        row("accuracy", c_("acc"), c_("acc"), c_("acc"), n),
        row("macro avg", (c_("p0") + c_("p1")) / 2, (c_("r0") + c_("r1")) / 2, (c_("f0") + c_("f1_")) / 2, n),
        row("weighted avg", wmean("p0", "p1"), wmean("r0", "r1"), wmean("f0", "f1_"), n),
    )
    return base.select(F.inline(rows)).select(
        "row", "precision", "recall", "f1", F.col("support").cast("long"))


def grid_index(score: str, denominator: int, lo: int, hi: int):
    """Index k of the highest grid value k / denominator that is <= score.

    Grid values are built as ``k / denominator`` in double, the nearest double
    to the decimal value; ``floor(score * denominator)`` is corrected by
    comparing against the neighbouring grid values.  Scores below the grid
    give ``lo - 1``; above it ``hi``.
    """
    s = F.col(score)
    k0 = F.floor(s * denominator)
    k1 = (F.when(((k0 + 1) / F.lit(float(denominator))) <= s, k0 + 1)
           .when((k0 / F.lit(float(denominator))) > s, k0 - 1)
           .otherwise(k0))
    return F.least(F.greatest(k1, F.lit(lo - 1)), F.lit(hi)).cast("int")


def threshold_sweep(df: DataFrame, label: str = "delayed", score: str = "score",
                    by: Sequence[str] | None = None, denominator: int = 100,
                    lo: int = 5, hi: int = 95) -> DataFrame:
    """Precision, recall and F1 at each grid threshold k / denominator, lo <= k <= hi.

    One pass bins every score on the grid; running sums over the grid (from
    the top) give tp and fp at each threshold, and empty grid points are kept.
    """
    keys = _by(by)
    scored = _with_group(df, keys).filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    hist = (scored.groupBy(*keys, grid_index(score, denominator, lo, hi).alias("k"))
                  .agg(F.sum(F.col(label).cast("long")).alias("__pos"),
                       F.sum((1 - F.col(label)).cast("long")).alias("__neg")))
    totals = hist.groupBy(*keys).agg(F.sum("__pos").alias("__P"))
    grid = totals.select(*keys, "__P", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("k"))
    on = [*keys, "k"]
    filled = grid.join(hist.filter(F.col("k") >= lo), on, "left").fillna(0, ["__pos", "__neg"])
    w = Window.partitionBy(*keys).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    swept = filled.select(*keys, "k", "__P",
                          F.sum("__pos").over(w).alias("tp"), F.sum("__neg").over(w).alias("fp"))
    swept = swept.withColumn("fn", F.col("__P") - F.col("tp"))
    metrics = with_binary_metrics(swept)
    return _without_group(metrics.select(*keys, (F.col("k") / F.lit(float(denominator))).alias("threshold"),
                                         "precision", "recall", "f1"))


def best_f1_threshold(sweep: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Per group, the grid point with the highest F1; the lowest threshold wins a tie."""
    keys = _by(by)
    w = Window.partitionBy(*keys).orderBy(F.col("f1").desc(), F.col("threshold").asc())
    picked = _with_group(sweep, keys).withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
    return _without_group(picked.drop("__rn"))


def precision_floor_threshold(sweep: DataFrame, floor: float, by: Sequence[str] | None = None) -> DataFrame:
    """Threshold with the best recall among points meeting the precision floor.

    Ties go to higher precision, then higher F1, then the lower threshold;
    mode ``constraint_satisfied``.  When no point meets the floor: highest
    precision, then recall, then the lower threshold; mode
    ``fallback_best_precision``.
    """
    keys = _by(by)
    ok = F.col("precision") >= floor
    any_ok = F.max(ok.cast("int")).over(Window.partitionBy(*keys)) == 1
    marked = _with_group(sweep, keys).withColumn("__any", any_ok)
    order = [F.when(F.col("__any"), ok.cast("int")).otherwise(F.lit(0)).desc(),
             F.when(F.col("__any"), F.col("recall")).otherwise(F.col("precision")).desc(),
             F.when(F.col("__any"), F.col("precision")).otherwise(F.col("recall")).desc(),
             F.when(F.col("__any"), F.col("f1")).otherwise(F.lit(0.0)).desc(),
             F.col("threshold").asc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    picked = marked.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
    mode = F.when(F.col("__any"), "constraint_satisfied").otherwise("fallback_best_precision")
    return _without_group(picked.select(*keys, "threshold", "precision", "recall", "f1", mode.alias("mode")))


def equal_bins(value: str, bins: int):
    """floor(bins * value) for values in [0, 1), with 1.0 in the last bin."""
    v = F.col(value)
    return F.when(v >= 1.0, F.lit(bins - 1)).otherwise(F.floor(v * bins)).cast("int")
