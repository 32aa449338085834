"""An append-only changelog sink for ``foreachBatch``, its reader, and compaction.

Each micro-batch lands in ``<path>/batch_id=<n>``. The current state is, per key, the row with
the greatest ordering (by default the batch id). A compaction writes that state as a snapshot
to ``<path>/_snapshots/through=<n>`` (a hidden folder, which readers of the batches skip); later
reads start from the newest complete snapshot and add only the batches after it, so reading
stays proportional to the state plus recent changes however long the stream runs. Nothing
is deleted: batches a snapshot covers stay in place for an operator to remove.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators.relational import latest_per_key

BATCH = "batch_id"
SNAPSHOTS = "_snapshots"


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Writes one micro-batch to ``<path>/batch_id=<n>``, replacing an earlier attempt at it.

    Spark commits the folder's files only when the write job succeeds, so readers never see
    half a batch, and writing the same batch again gives the same content.
    """
    batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def read_changes(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written so far, with their ``batch_id``; empty before the first batch."""
    full = _with_batch(schema)
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        return spark.createDataFrame([], full)


def latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Batch id covered by the newest complete snapshot of ``path`` (older than ``before``), or None."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{path}/{SNAPSHOTS}")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    covered = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("through=") and fs.exists(done):
            covered.append(int(name.split("=", 1)[1]))
    if before is not None:
        covered = [batch_id for batch_id in covered if batch_id < before]
    return max(covered) if covered else None


def _state(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    order: Sequence[str],
    through: int | None,
) -> DataFrame:
    changes = read_changes(spark, path, schema)
    if through is not None:
        changes = changes.where(F.col(BATCH) <= through)
    snapshot_id = latest_snapshot(spark, path)
    if snapshot_id is not None and (through is None or snapshot_id <= through):
        snapshot = spark.read.schema(schema).parquet(f"{path}/{SNAPSHOTS}/through={snapshot_id}")
        changes = changes.where(F.col(BATCH) > snapshot_id).unionByName(
            snapshot.withColumn(BATCH, F.lit(snapshot_id).cast("long"))
        )
    fields = [c for c in schema.fieldNames() if c not in keys]
    return latest_per_key(changes, keys, list(order), fields).select(*schema.fieldNames())


def read_current(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    order: Sequence[str] = (BATCH,),
) -> DataFrame:
    """Per key, the row with the greatest ``order`` (by default the latest batch).

    Reads the newest complete snapshot, if any, and only the batches after it.
    """
    return _state(spark, path, schema, keys, order, None)


def compact(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    order: Sequence[str] = (BATCH,),
    through: int | None = None,
) -> int | None:
    """Writes the state through batch ``through`` (default: the last one) as a snapshot.

    Returns the batch id the snapshot covers, or None when there is nothing to compact. A
    snapshot that already exists is left as it is, so compacting twice is harmless.
    """
    if through is None:
        through = read_changes(spark, path, schema).agg(F.max(BATCH)).first()[0]
        if through is None:
            return None
    latest = latest_snapshot(spark, path)
    if latest is not None and latest >= through:
        return latest
    state = _state(spark, path, schema, keys, order, through)
    # What an interrupted compaction left at this place is incomplete, so it is written anew.
    state.write.mode("overwrite").parquet(f"{path}/{SNAPSHOTS}/through={through}")
    return through
