"""Spark session settings for the reporting jobs.

On a cluster the session comes from the platform; :func:`tune` only fills
in settings the jobs rely on when they are unset. :func:`local_session`
builds a single-machine session for development and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins
# from runtime sizes (broadcasting small sides, splitting skewed partitions,
# coalescing small shuffle partitions).
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Set job settings that the session leaves unset; never override a cluster's choice."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "eyeledger") -> SparkSession:
    """A local session for development: no web UI, UTC session time zone."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder for intermediate tables that every executor can reach.

    It lives under the checkpoint directory the cluster names. Only a local
    session without one gets a fresh temporary folder, registered as its
    checkpoint directory so later calls agree.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        import tempfile

        root = tempfile.mkdtemp(prefix="eyeledger-")
        spark.sparkContext.setCheckpointDir(root)
        root = checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under :func:`shared_folder` for one run."""
    import uuid

    return shared_folder(spark, f"{name}/{uuid.uuid4().hex}")
