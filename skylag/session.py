"""Spark session helpers and the job work area.

Jobs that write artifacts (models, thresholds, clean tables, streaming
checkpoints) need a folder every executor can reach.  The folder is taken,
in order, from the ``spark.skylag.work.dir`` setting, from the session's
checkpoint directory (``spark.checkpoint.dir``), or from the SQL
warehouse directory.  Each run gets its own fresh sub-folder, so a job
never overwrites or removes what another run wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.skylag.work.dir"


def build_session(master: str | None = None, app_name: str = "skylag",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs are tuned for.

    AQE stays on so that shuffle partitions are coalesced and skewed joins are
    split at run time; the session time zone is UTC because ``loaded_at`` and
    ``scored_at`` are UTC instants.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs create their run folders."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/skylag"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/skylag"


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A folder path, unique to this run, for the artifacts of ``job``."""
    root = (base or work_root(spark)).rstrip("/")
    return f"{root}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the cluster's checkpoint folder, or ``fallback`` when none is set."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh run folder and read it back.

    This cuts the lineage: the copy lies in shared storage, so it survives
    lost executors, and later steps read only the columns they need.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
