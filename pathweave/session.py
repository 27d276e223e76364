"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName("pathweave")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables, which the driver and all executors share.

    It is the session's ``spark.checkpoint.dir``.  Only a local session may
    leave that unset: its intermediate tables then go to a temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pathweave-"))
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as an intermediate table in the shared folder and read it back.

    Loops and results that are read several times then start from stored rows,
    with their real size known to the optimizer, and outlive lost executors.
    The table is deleted when the session's JVM ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Computes a narrow table once and marks it for broadcast if it has at most ``max_rows`` rows.

    A larger table comes back unchanged, for Spark to join by a shuffle.
    """
    rows = table.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return table
    return F.broadcast(table.sparkSession.createDataFrame(rows, table.schema))
