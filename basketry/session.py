"""Spark session settings and the shared locations jobs write to.

Jobs never pick a machine-local folder. Stored tables go under the session's
warehouse (``basketry.warehouse.dir`` if set, else ``spark.sql.warehouse.dir``)
and lineage cuts and stream checkpoints under ``spark.checkpoint.dir``, the
shared folder a cluster names for that purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "basketry.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job relies on. AQE re-plans joins from measured shuffle sizes
# (small sides become broadcasts, skewed partitions are split, tiny ones
# coalesced); the session time zone is pinned so dates never shift.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # let Spark remove the checkpoint files it wrote once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "basketry",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") and len(path) > 1 else path


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of stored tables: ``basketry.warehouse.dir`` or Spark's warehouse."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return _strip_slash(configured)
    return _strip_slash(spark.conf.get("spark.sql.warehouse.dir"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Falls back to the folder given to ``SparkContext.setCheckpointDir`` (whose
    last path element is a per-application id, dropped here so that stream
    checkpoints stay stable across restarts). When neither is set, uses
    ``<warehouse>/_checkpoints`` and sets it as the session's checkpoint folder,
    unless that is a machine-local folder on a cluster, which raises an error.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return _strip_slash(configured)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return _strip_slash(current).rsplit("/", 1)[0]
    # unset: keep checkpoints beside the stored tables, which are shared too
    fallback = f"{warehouse_root(spark)}/_checkpoints"
    if fallback.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{fallback} is local to one machine: set {CHECKPOINT_CONF} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and cut its lineage.

    Used where a small intermediate result must be identical for every
    later use in one plan (approximate boundaries, id offsets).
    """
    checkpoint_root(df.sparkSession)  # fail early with a clear message
    return df.checkpoint(eager=True)
