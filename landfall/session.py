"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write (landed pages, manifests, ledger snapshots, stream state) put
their output under the cluster's shared checkpoint folder, which the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a fresh private folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: How manifests write instants, so that no microsecond is lost.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: How many bytes of rows a Python worker gets at a time.
BATCH_BYTES = "4m"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "landfall") -> SparkSession:
    """A session tuned for these jobs: UTC clock, AQE on, UI off, no speculation.

    Speculation stays off because landing jobs write files; task retries are
    safe because every write goes through Spark's commit protocol.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.speculation", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def prepare(spark: SparkSession) -> None:
    """Pin the session clock to UTC, as every instant in the tables is UTC, and hand rows to Python in small batches.

    A Python worker holds a batch several times over, as bytes, text and result. Bodies reach 180 KB, so the batch
    is limited by its bytes: its memory then depends neither on their length nor on the size of the table.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job output, taken from the session.

    Reads the checkpoint folder the cluster configured. When none is set and
    the session is local, a fresh private folder is made and registered as the
    checkpoint folder, so local runs behave like a cluster run.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    local = tempfile.mkdtemp(prefix="landfall-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_output(spark: SparkSession, job: str) -> str:
    """A new, never-used folder for one run of ``job`` under the work folder."""
    return os.path.join(work_dir(spark), job, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that a job reads more than once into the work folder, and read it back from there."""
    at = fresh_output(df.sparkSession, name)
    df.write.parquet(at)
    return df.sparkSession.read.schema(df.schema).parquet(at)
