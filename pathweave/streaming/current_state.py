"""Current state of versioned OSM entities, kept up to date from landed batches.

New version rows land as Parquet files in a folder.  A Structured Streaming
aggregation keeps the greatest version of every id in its state store, so a
new batch is applied without reading earlier batches again.  The query's
checkpoint commits the files read and the state together: a run that is
stopped at any point resumes without losing or repeating rows, and the result
depends neither on the order of versions nor on how they are batched.  Deleted
entities stay in the state (``visible`` false), so that older versions
arriving later cannot bring them back; :func:`current_view` hides them.

Each batch writes the state as a table in one of two folders in turn.  Readers
take the newest complete one, so the table of the batch before stays readable
while the next is written, and a half-written one is never read.

The state is split by id over ``spark.sql.shuffle.partitions`` partitions as
set when the checkpoint is first used.  At scale, use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps the state on
disk instead of in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

WRITTEN = "written_at"


def latest_per_key(rows: DataFrame, key: str = "id", version: str = "version") -> DataFrame:
    """The row with the greatest ``version`` per ``key`` (equal versions are identical rows)."""
    cols = [c for c in rows.columns if c != key]
    best = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def _folders(table: str) -> list[str]:
    return [f"{table.rstrip('/')}/even", f"{table.rstrip('/')}/odd"]


def _is_complete(spark: SparkSession, path: str) -> bool:
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def write_state(state: DataFrame, batch: int, table: str) -> None:
    """Write the whole state after ``batch``, leaving the table of the batch before in place."""
    state.withColumn(WRITTEN, F.current_timestamp()).write.mode("overwrite").parquet(_folders(table)[batch % 2])


def run_upserts(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    table: str,
    checkpoint: str,
    key: str = "id",
    version: str = "version",
    files_per_batch: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Apply every not yet applied file in ``landing`` to the state table.

    Runs with an ``availableNow`` trigger: it processes what has landed and
    stops; run it again (or on a schedule) for later files.  ``table`` and
    ``checkpoint`` belong together and must be shared storage that survives
    the job.  Without ``files_per_batch``, all new files form one batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        latest_per_key(reader.parquet(landing), key, version)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda state, batch: write_state(state, batch, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def current_view(spark: SparkSession, table: str, schema: T.StructType, columns: list[str], deleted: str | None = "visible") -> DataFrame:
    """The newest complete state without deleted entities, in the given columns; empty before the first batch."""
    stored = T.StructType([*schema.fields, T.StructField(WRITTEN, T.TimestampType())])
    tables = [spark.read.schema(stored).parquet(path) for path in _folders(table) if _is_complete(spark, path)]
    dated = [(t.agg(F.max(WRITTEN)).first()[0], t) for t in tables]
    dated = [pair for pair in dated if pair[0] is not None]
    state = max(dated, key=lambda pair: pair[0])[1] if dated else spark.createDataFrame([], stored)
    if deleted is not None:
        state = state.filter(F.col(deleted))
    return state.select(*columns)
