"""Training-set preparation: target encodings, median and constant filling,
one-hot positions and design rows, class weights, splits and samples.

The training rows are the labelled flights of months 1-8 unless a report
says otherwise.  ``*_SQL`` constants state the exact results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions import columns as C
from skylag.operators import cleaning, enrich
from skylag.operators import encoding as E
from skylag.operators import ordered_rates as O
from skylag.operators import sampling as S
from skylag.plans import base
from skylag.session import new_run_dir, store
from skylag.sources.tables import read_table

LAB = base.LABELLED_FLIGHTS_SQL
HIST = base.HISTORY_BASE_SQL
TRAIN_MONTHS = list(range(1, 9))


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.labelled_flights(spark, tables_dir)


def training_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("MONTH").isin(TRAIN_MONTHS))


# Smoothed origin delay rate fitted on training flights.
TARGET_ENCODING_FIT_SQL = f"""
WITH t AS (SELECT * FROM ({LAB}) WHERE MONTH BETWEEN 1 AND 8),
p AS (SELECT avg(delayed) AS prior FROM t)
SELECT ORIGIN_AIRPORT, count(*) AS n, sum(delayed) AS positives,
       (sum(delayed) + 50 * any_value(p.prior)) / (count(*) + 50) AS te_origin
FROM t, p WHERE ORIGIN_AIRPORT IS NOT NULL GROUP BY ORIGIN_AIRPORT
"""


def origin_encoding_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = training_rows(labelled(spark, tables_dir))
    prior = E.label_prior(train)
    return E.target_encoding_fit(train, ["ORIGIN_AIRPORT"], "te_origin", prior)


# The fitted origin encoding on every labelled flight.
TARGET_ENCODING_APPLY_SQL = f"""
WITH f AS ({TARGET_ENCODING_FIT_SQL}),
p AS (SELECT avg(delayed) AS prior FROM ({LAB}) WHERE MONTH BETWEEN 1 AND 8)
SELECT l.flight_id, l.ORIGIN_AIRPORT, coalesce(f.te_origin, p.prior) AS te_origin
FROM ({LAB}) l LEFT JOIN f ON l.ORIGIN_AIRPORT = f.ORIGIN_AIRPORT, p
"""


def origin_encoded_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    lab = labelled(spark, tables_dir)
    train = training_rows(lab)
    prior = E.label_prior(train)
    lookup = E.target_encoding_fit(train, ["ORIGIN_AIRPORT"], "te_origin", prior)
    out = E.target_encoding_apply(lab, lookup, ["ORIGIN_AIRPORT"], "te_origin", prior)
    return out.select("flight_id", "ORIGIN_AIRPORT", "te_origin")


def _bank_sql() -> str:
    dep_hour = ("CASE WHEN SCHEDULED_DEPARTURE >= 0 AND SCHEDULED_DEPARTURE < 2400 AND "
                "CAST(floor(SCHEDULED_DEPARTURE) AS BIGINT) % 100 <= 59 "
                "THEN CAST(floor(floor(SCHEDULED_DEPARTURE) / 100) AS INTEGER) END")
    ctes = [f"l AS (SELECT *, {dep_hour} AS sched_dep_hour FROM ({LAB}))",
            "t AS (SELECT * FROM l WHERE MONTH BETWEEN 1 AND 8)",
            "p AS (SELECT avg(delayed) AS prior FROM t)"]
    selects, joins = [], []
    for i, (name, keys) in enumerate(E.ENCODING_BANK):
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        ctes.append(f"e{i} AS (SELECT {', '.join(keys)}, (sum(delayed) + 50 * any_value(p.prior)) / (count(*) + 50) "
                    f"AS v FROM t, p WHERE {not_null} GROUP BY {', '.join(keys)})")
        joins.append(f"LEFT JOIN e{i} ON " + " AND ".join(f"l.{k} = e{i}.{k}" for k in keys))
        selects.append(f"coalesce(e{i}.v, p.prior) AS {name}")
    return (f"WITH {', '.join(ctes)} SELECT l.flight_id, CASE WHEN l.MONTH BETWEEN 1 AND 8 THEN 'train' "
            f"ELSE 'test' END AS split, {', '.join(selects)} FROM l {' '.join(joins)}, p")


# Six smoothed encodings fitted on training months, on every labelled flight.
TARGET_ENCODING_BANK_SQL = _bank_sql()


def encoding_bank(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the six encodings on training months, save lookups and prior, and
    attach them to every labelled flight (raw codes dropped)."""
    lab = labelled(spark, tables_dir)
    hour, _ = C.clock_hour_minute("SCHEDULED_DEPARTURE")
    lab = store(lab.withColumn("sched_dep_hour", hour), "labelled_flights")
    train = training_rows(lab)
    prior, lookups = E.fit_encoding_bank(train)
    path = out_dir or new_run_dir(spark, "target_encodings")
    saved = {}
    for name, lookup in lookups.items():
        lookup.write.mode("errorifexists").parquet(f"{path}/{name}")
        saved[name] = spark.read.parquet(f"{path}/{name}")
    spark.createDataFrame([(prior,)], "prior double").write.mode("errorifexists").json(f"{path}/prior")
    out = E.apply_encoding_bank(lab, prior, saved)
    out = out.withColumn("split", F.when(F.col("MONTH").isin(TRAIN_MONTHS), "train").otherwise("test"))
    return out.select("flight_id", "split", *[n for n, _ in E.ENCODING_BANK])


MEDIAN_COLUMNS = ["DAY_OF_WEEK", "SCHEDULED_DEPARTURE", "SCHEDULED_TIME", "DISTANCE"]

# Numeric schedule columns with nulls filled by exact training medians.
MEDIAN_FILLED_SQL = f"""
WITH m AS (SELECT {', '.join(f'median(CAST({c} AS DOUBLE)) AS m_{c}' for c in MEDIAN_COLUMNS)}
           FROM ({LAB}) WHERE MONTH BETWEEN 1 AND 8)
SELECT flight_id, {', '.join(f'coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}' for c in MEDIAN_COLUMNS)}
FROM ({LAB}), m
"""


def median_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    lab = labelled(spark, tables_dir)
    medians = E.exact_medians(training_rows(lab), MEDIAN_COLUMNS)
    return E.fill_numeric(lab, medians).select("flight_id", *MEDIAN_COLUMNS)


def approx_median_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As median_filled with sketch medians of rank error at most 1e-4 * count."""
    lab = labelled(spark, tables_dir)
    medians = E.approx_medians(training_rows(lab), MEDIAN_COLUMNS, 1e-4)
    return E.fill_numeric(lab, medians).select("flight_id", *MEDIAN_COLUMNS)


ONE_HOT_COLUMNS = ["AIRLINE", "ORIGIN_STATE", "distance_bucket"]


def one_hot_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled flights with carrier, origin state and distance bucket; nulls MISSING."""
    lab = labelled(spark, tables_dir)
    lab = enrich.join_origin(lab, read_table(spark, tables_dir, "airports"), {"STATE": "STATE"})
    lab = lab.withColumn("distance_bucket", C.distance_bucket("DISTANCE"))
    return cleaning.impute_constant(lab, ONE_HOT_COLUMNS)


_ONE_HOT_BASE_SQL = f"""
l AS (SELECT x.flight_id, x.MONTH, coalesce(x.AIRLINE, 'MISSING') AS AIRLINE,
        coalesce(a.STATE, 'MISSING') AS ORIGIN_STATE,
        coalesce(CASE WHEN x.DISTANCE IS NULL OR isnan(x.DISTANCE) THEN NULL WHEN x.DISTANCE < 500 THEN 'short'
                      WHEN x.DISTANCE < 1500 THEN 'medium' ELSE 'long' END, 'MISSING') AS distance_bucket
      FROM ({LAB}) x LEFT JOIN airports a ON x.ORIGIN_AIRPORT = a.IATA_CODE),
long AS (SELECT flight_id, MONTH, 'AIRLINE' AS "column", AIRLINE AS value FROM l
         UNION ALL SELECT flight_id, MONTH, 'ORIGIN_STATE', ORIGIN_STATE FROM l
         UNION ALL SELECT flight_id, MONTH, 'distance_bucket', distance_bucket FROM l),
vocab AS (SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY CAST(value AS BLOB)) - 1 AS INTEGER)
            AS position, CAST(count(*) OVER (PARTITION BY "column") AS INTEGER) AS size
          FROM (SELECT DISTINCT "column", value FROM long WHERE MONTH BETWEEN 1 AND 8))
"""

# Training-vocabulary position of each categorical value of every labelled flight.
ONE_HOT_SQL = f"""
WITH {_ONE_HOT_BASE_SQL}
SELECT g.flight_id, g."column", g.value, v.position, s.size
FROM long g LEFT JOIN vocab v ON g."column" = v."column" AND g.value = v.value
LEFT JOIN (SELECT DISTINCT "column", size FROM vocab) s ON g."column" = s."column"
"""


def one_hot_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = one_hot_inputs(spark, tables_dir)
    vocab = E.fit_vocabulary(training_rows(df), ONE_HOT_COLUMNS)
    return E.one_hot_positions(df, vocab, ONE_HOT_COLUMNS)


# Sparse design rows: four median-filled numbers, then the one-hot blocks.
ASSEMBLED_SQL = f"""
WITH {_ONE_HOT_BASE_SQL},
med AS ({MEDIAN_FILLED_SQL}),
sizes AS (SELECT "column", any_value(size) AS size FROM vocab GROUP BY 1),
off AS (SELECT "column", 4 + coalesce(sum(size) OVER (ORDER BY CASE "column" WHEN 'AIRLINE' THEN 0
          WHEN 'ORIGIN_STATE' THEN 1 ELSE 2 END ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o FROM sizes),
num AS (SELECT flight_id, 0 AS position, DAY_OF_WEEK AS value FROM med
        UNION ALL SELECT flight_id, 1, SCHEDULED_DEPARTURE FROM med
        UNION ALL SELECT flight_id, 2, SCHEDULED_TIME FROM med
        UNION ALL SELECT flight_id, 3, DISTANCE FROM med),
cat AS (SELECT g.flight_id, CAST(off.o + v.position AS INTEGER) AS position, 1.0 AS value
        FROM long g JOIN vocab v ON g."column" = v."column" AND g.value = v.value JOIN off ON off."column" = g."column")
SELECT flight_id, CAST(position AS INTEGER) AS position, CAST(value AS DOUBLE) AS value FROM num
WHERE value IS NOT NULL AND value <> 0
UNION ALL SELECT flight_id, position, value FROM cat
"""


def design_layout(spark: SparkSession, tables_dir: str):
    """Inputs, medians, vocabulary and block offsets of the linear design."""
    df = one_hot_inputs(spark, tables_dir)
    train = training_rows(df)
    medians = E.exact_medians(train, MEDIAN_COLUMNS)
    vocab = E.fit_vocabulary(train, ONE_HOT_COLUMNS)
    sizes = {r["column"]: r["size"] for r in vocab.select("column", "size").distinct().collect()}
    offsets, at = {}, len(MEDIAN_COLUMNS)
    for c in ONE_HOT_COLUMNS:
        offsets[c] = at
        at += sizes.get(c, 0)
    return df, medians, vocab, offsets, at


def sparse_design_rows(df: DataFrame, medians, vocab: DataFrame, offsets: dict[str, int]) -> DataFrame:
    """(flight_id, position, value) for every non-zero design entry."""
    filled = E.fill_numeric(df, medians)
    num = filled.select("flight_id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(c).alias("value")) for i, c in enumerate(MEDIAN_COLUMNS)])).alias("x"))
    num = num.select("flight_id", "x.position", "x.value").filter(F.col("value").isNotNull() & (F.col("value") != 0))
    pos = E.one_hot_positions(df, vocab, ONE_HOT_COLUMNS).filter(F.col("position").isNotNull())
    off = df.sparkSession.createDataFrame(list(offsets.items()), "column string, offset int")
    cat = pos.join(F.broadcast(off), "column").select(
        "flight_id", (F.col("offset") + F.col("position")).cast("int").alias("position"), F.lit(1.0).alias("value"))
    return num.select("flight_id", F.col("position").cast("int"), F.col("value").cast("double")).unionByName(cat)


def assembled_design(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, medians, vocab, offsets, _ = design_layout(spark, tables_dir)
    return sparse_design_rows(df, medians, vocab, offsets)


# Class-balanced weight of each training flight.
BALANCED_WEIGHTS_SQL = f"""
WITH t AS (SELECT * FROM ({LAB}) WHERE MONTH BETWEEN 1 AND 8)
SELECT flight_id, delayed, count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY delayed)) AS weight FROM t
"""


def training_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = training_rows(labelled(spark, tables_dir))
    return S.balanced_weights(train).select("flight_id", "delayed", "weight")


# Class counts and positive weight of the training months.
CLASS_BALANCE_SQL = f"""
SELECT count(*) FILTER (WHERE delayed = 0) AS negatives, count(*) FILTER (WHERE delayed = 1) AS positives,
       0.85 * count(*) FILTER (WHERE delayed = 0) / greatest(count(*) FILTER (WHERE delayed = 1), 1) AS pos_weight
FROM ({LAB}) WHERE MONTH BETWEEN 1 AND 8
"""


def training_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.class_balance(training_rows(labelled(spark, tables_dir)), multiplier=0.85)


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of labelled flights keeping the delay rate of each side."""
    return S.stratified_split(labelled(spark, tables_dir), "delayed", 0.2, 42).select("flight_id", "delayed", "split")


SAMPLE_ROWS = 1_500_000
MONTH_CAP = 200_000


def down_sample(spark: SparkSession, tables_dir: str, n: int = SAMPLE_ROWS) -> DataFrame:
    return S.stratified_sample(labelled(spark, tables_dir), n).select("flight_id", "delayed")


def month_capped_sample(spark: SparkSession, tables_dir: str, cap: int = MONTH_CAP) -> DataFrame:
    train = training_rows(base.history_base(spark, tables_dir))
    return S.period_capped_sample(train, "MONTH", cap).select("flight_id", "MONTH", "delayed")


# Keys of the ordered delay rates, by output column.
ORDERED_KEYS = {"te_origin": ["ORIGIN_AIRPORT"], "te_dest": ["DESTINATION_AIRPORT"], "te_route": ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"],
                "te_tail": ["TAIL_NUMBER"], "te_airline_origin": ["AIRLINE", "ORIGIN_AIRPORT"], "te_airline_dest": ["AIRLINE", "DESTINATION_AIRPORT"]}


def ordered_category_rates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay rates by category that never hold the flight's own outcome.

    Training flights (months 1-8) see the training flights before them in a
    random order, all others see every training flight.  The final counts,
    which hold the overall delay rate too, are saved for scoring new flights.
    """
    rows = store(labelled(spark, tables_dir).select("flight_id", "MONTH", "delayed", *dict.fromkeys(c for keys in ORDERED_KEYS.values() for c in keys)), "labelled_flights")
    in_training = F.coalesce(F.col("MONTH").isin(TRAIN_MONTHS), F.lit(False))
    train, test = rows.filter(in_training), rows.filter(~in_training)
    path = out_dir or new_run_dir(spark, "ordered_category_rates")
    O.final_counts(train, ORDERED_KEYS).write.parquet(f"{path}/category_counts")
    counts = spark.read.parquet(f"{path}/category_counts")
    of_train = O.training_rates(train, ORDERED_KEYS).withColumn("split", F.lit("train"))
    of_test = O.apply_rates(test, counts, ORDERED_KEYS).withColumns({"split": F.lit("test"), "position": F.lit(None).cast("bigint")})
    return of_train.unionByName(of_test).select("flight_id", "split", "position", *ORDERED_KEYS)
