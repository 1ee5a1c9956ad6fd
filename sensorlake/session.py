"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Event times are wall-clock minutes held as timestamps of a UTC session, so
# that truncation to days and text formatting never shift them.
SESSION_ZONE = "UTC"

# Tables whose row count is at most this are broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def ensure_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes: UTC session time and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # A busy sensor's rows are split even if the grouping after the join then needs a shuffle.
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="sensorlake-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    Larger tables are left to a shuffle join, where adaptive execution splits
    skewed keys.  Call it on tables read from files or already materialised,
    so the count does not repeat an expensive computation.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Compute a derived table once, cut its lineage, and broadcast it if small.

    The table is written to the checkpoint folder, so losing an executor
    afterwards does not recompute it from the large input.
    """
    spark = df.sparkSession
    work_dir(spark)
    return small_side(df.checkpoint(eager=True), max_rows)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and return it read back.

    Later stages read the written table instead of recomputing it, with
    column pruning and filter pushdown, and a lost executor cannot send
    them back to the raw input.  Each call writes a new folder.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
