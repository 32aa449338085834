"""Merging weather answers into stored daily weather continuously as they arrive.

Every micro-batch of new answers is split in two: ragged answers go to a quarantine changelog,
and the usable ones are unpacked into daily rows, kept with the ``fetched_at`` and
``response_id`` they came from. Neither step shuffles, so a micro-batch costs one pass over
its own answers. The current table is the stored one with every key that has a new row
replaced by the newest of them, chosen by (fetched_at, response_id) across all batches in one
aggregate that combines map-side. So a late-arriving older answer never overrides a newer
one, and the result does not depend on arrival order or on how answers were batched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from daybook.plans import monthly
from daybook.plans.loads import merge_daily_rows
from daybook.plans.responses import PROVENANCE, ragged_responses, unpack_daily
from daybook.schemas import DAILY_WEATHER, DAILY_WEATHER_KEY, MEASURES, WEATHER_RESPONSES
from daybook.streaming import changelog

CHANGES = T.StructType(
    [
        *DAILY_WEATHER.fields,
        T.StructField("fetched_at", T.LongType()),
        T.StructField("response_id", T.LongType()),
    ]
)


def read_response_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New answer files in ``landing``: all that wait, or so many at a time, oldest first."""
    reader = spark.readStream.schema(WEATHER_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def apply_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Quarantines the ragged answers of one micro-batch and records its daily rows."""
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changelog.write_batch(ragged_responses(batch), batch_id, f"{root}/quarantine")
        rows = unpack_daily(batch, carry=("fetched_at",)).select(*CHANGES.fieldNames())
        changelog.write_batch(rows, batch_id, f"{root}/changes")
    finally:
        batch.unpersist()


def start_merge(
    spark: SparkSession,
    landing: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int | None = None,
    stored: DataFrame | None = None,
    table: str | None = None,
) -> StreamingQuery:
    """Starts merging answers landing in ``landing``; checkpoint and changelogs go below ``root``.

    ``compact_every`` snapshots the merged rows every that many batches, keeping reads bounded.
    With ``table``, every batch ends by merging its months into that table, which begins as
    ``stored``; other months keep their files, and a repeated batch gives the same content.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, root)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            changelog.compact(
                batch.sparkSession,
                f"{root}/changes",
                CHANGES,
                DAILY_WEATHER_KEY,
                PROVENANCE,
                through=batch_id,
            )
        if table:
            changed = changelog.read_changes(stored.sparkSession, f"{root}/changes", CHANGES).where(F.col(changelog.BATCH) == batch_id)
            save_current(stored.sparkSession, stored, root, table, f"{root}/table", monthly.months_in(changed))

    writer = (
        read_response_stream(spark, landing, max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(merge)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def merged_rows(spark: SparkSession, root: str) -> DataFrame:
    """The newest answer's row of every key merged so far."""
    newest = changelog.read_current(spark, f"{root}/changes", CHANGES, DAILY_WEATHER_KEY, PROVENANCE)
    return newest.select(*DAILY_WEATHER_KEY, *MEASURES)


def current_table(spark: SparkSession, stored: DataFrame, root: str) -> DataFrame:
    """Stored daily weather with every merged answer applied, newest answer winning per key."""
    return merge_daily_rows(stored, merged_rows(spark, root))


def compact(spark: SparkSession, root: str) -> int | None:
    """Snapshots the newest row per key merged so far; later reads start from the snapshot."""
    return changelog.compact(spark, f"{root}/changes", CHANGES, DAILY_WEATHER_KEY, PROVENANCE)


def save_current(
    spark: SparkSession, stored: DataFrame, root: str, table: str, table_root: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Brings the monthly table ``table`` up to date with the merged answers and returns it.

    With ``months`` only these are rewritten. A new table begins as ``stored``. The changelog stays
    the source of truth: it knows which answer each row came from.
    """
    rows = merged_rows(spark, root)
    if months is not None and monthly.stored_months(spark, table):
        rows = rows.where(monthly.month_of(F.col("date")).isin(*months))
    return monthly.merge_months(spark, rows, table, table_root, seed=stored)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Every ragged answer the merge has set aside so far."""
    schema = T.StructType(
        [
            T.StructField("response_id", T.LongType()),
            T.StructField("request_id", T.LongType()),
            T.StructField("axis_length", T.LongType()),
            T.StructField("names", T.IntegerType()),
            T.StructField("arrays", T.IntegerType()),
            T.StructField("min_length", T.IntegerType()),
            T.StructField("max_length", T.IntegerType()),
        ]
    )
    return changelog.read_changes(spark, f"{root}/quarantine", schema).drop(changelog.BATCH)


def run_until_caught_up(
    spark: SparkSession,
    stored: DataFrame,
    landing: str,
    root: str,
    max_files_per_trigger: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """Merges every answer in ``landing`` not yet merged, then returns the current table.

    With ``table``, that table is brought up to date after every batch, and is what is returned.
    """
    query = start_merge(spark, landing, root, max_files_per_trigger, stored=stored, table=table)
    query.awaitTermination()
    return spark.table(table).drop(monthly.MONTH) if table else current_table(spark, stored, root)
