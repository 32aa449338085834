"""Campaign reports kept current as ad statistics arrive.

The stream reads new ``ad_stats`` files from a landing folder, oldest first. The same grouping
as the batch reports runs as a stateful streaming aggregation in update mode: every
micro-batch emits the new absolute totals of the groups it touched, and the changelog keeps
them. There is no watermark, because a row counts however late it arrives; the state holds one
row per group, which the RocksDB state store keeps on local disk when the session selects it.

Reading a report takes, per group, its latest emitted totals. The monthly totals stream also keeps
a stored table of each month's leaders, ranked again after every batch for the months it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from daybook.plans import campaigns
from daybook.schemas import AD_STATS
from daybook.streaming import changelog, leaders

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DAILY_TOTALS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("total_clicks", T.LongType()),
        T.StructField("total_cost", T.DecimalType(28, 2)),
    ]
)
DEVICE_CLICKS = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("total_clicks", T.LongType()),
    ]
)
MONTHLY_TOTALS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("total_clicks", T.LongType()),
        T.StructField("total_cost", T.DecimalType(28, 2)),
    ]
)

REPORTS = {
    "daily_totals": (
        lambda ads: campaigns.campaign_daily_totals(ads, ordered=False),
        DAILY_TOTALS,
        ["date", "campaign_id"],
    ),
    "device_clicks": (
        lambda ads: campaigns.campaign_device_clicks(ads, ordered=False),
        DEVICE_CLICKS,
        ["campaign_id", "device"],
    ),
    "monthly_totals": (
        campaigns.monthly_campaign_totals,
        MONTHLY_TOTALS,
        ["year", "month", "campaign_id"],
    ),
}


def read_ad_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New ad statistics files in ``landing``: all that wait, or so many at a time, oldest first."""
    reader = spark.readStream.schema(AD_STATS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_report(
    spark: SparkSession,
    report: str,
    landing: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Starts the stream of ``report`` ('daily_totals', 'device_clicks' or 'monthly_totals').

    State and source offsets live in ``<root>/checkpoint``, emitted totals in
    ``<root>/changes``. With ``available_now`` the query processes what has landed and stops;
    otherwise it triggers every ``processing_time``.

    ``state_partitions`` fixes how many partitions the aggregation state is split into when
    the checkpoint is created (a restart keeps the checkpoint's count). Every partition is a
    state store committed per micro-batch, so size it to the state, not to a shuffle default.
    ``compact_every`` snapshots the emitted totals every that many batches, which keeps
    reading the report bounded on a stream that runs for a long time.
    """
    build, schema, keys = REPORTS[report]
    updates = build(read_ad_stream(spark, landing, max_files_per_trigger))
    changes = f"{root}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, batch_id, changes)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            changelog.compact(batch.sparkSession, changes, schema, keys, through=batch_id)
        if report == "monthly_totals":
            stored = batch.sparkSession.read.schema(schema).parquet(f"{changes}/{changelog.BATCH}={batch_id}")
            leaders.update_leaders(current_report(batch.sparkSession, report, root), stored, batch_id, root)

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def current_report(spark: SparkSession, report: str, root: str) -> DataFrame:
    """The report as of the last completed micro-batch."""
    _, schema, keys = REPORTS[report]
    return changelog.read_current(spark, f"{root}/changes", schema, keys)


def compact_report(spark: SparkSession, report: str, root: str) -> int | None:
    """Snapshots the report's current totals; later reads start from the snapshot."""
    _, schema, keys = REPORTS[report]
    return changelog.compact(spark, f"{root}/changes", schema, keys)


def current_top_by_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Monthly most-clicked campaigns as of the last completed micro-batch, ties kept."""
    stored = leaders.read_leaders(spark, root)
    return stored.where("measure = 'clicks'").select(*campaigns.MONTH_KEYS, "campaign_id", "total_clicks")


def current_top_by_cost(spark: SparkSession, root: str) -> DataFrame:
    """Monthly highest-spending campaigns as of the last completed micro-batch, ties kept."""
    stored = leaders.read_leaders(spark, root)
    return stored.where("measure = 'cost'").select(*campaigns.MONTH_KEYS, "campaign_id", "total_cost")


def run_until_caught_up(
    spark: SparkSession,
    report: str,
    landing: str,
    root: str,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Processes every file in ``landing`` not yet processed, then returns the current report."""
    query = start_report(
        spark,
        report,
        landing,
        root,
        max_files_per_trigger,
        available_now=True,
        state_partitions=state_partitions,
    )
    query.awaitTermination()
    return current_report(spark, report, root)
