"""A stored table of each month's leading campaigns, kept current by the monthly totals stream.

After each micro-batch only the months it touched are ranked again, from their current totals; the
leaders of all other months are taken over. Every version of the table is complete, so reading it
costs no ranking, and it stays as small as the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators.ranges import same_group
from daybook.plans import campaigns
from daybook.streaming import changelog

LEADERS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("measure", T.StringType()),
        T.StructField("total_clicks", T.LongType()),
        T.StructField("total_cost", T.DecimalType(28, 2)),
    ]
)


def read_leaders(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest complete table of leaders, or the newest older than the batch ``before``."""
    version = changelog.latest_snapshot(spark, f"{root}/leaders", before)
    if version is None:
        return spark.createDataFrame([], LEADERS)
    return spark.read.schema(LEADERS).parquet(f"{root}/leaders/{changelog.SNAPSHOTS}/through={version}")


def update_leaders(totals: DataFrame, batch: DataFrame, batch_id: int, root: str) -> None:
    """Stores the leaders after a micro-batch, given the current totals of all months.

    A repeated batch starts again from the version before it.
    """
    keys = campaigns.MONTH_KEYS
    touched = batch.select(*keys).distinct()
    current = totals.join(touched, same_group(totals, touched, keys), "left_semi")

    def named(leaders: DataFrame, measure: str, other: str) -> DataFrame:
        absent = F.lit(None).cast(LEADERS[other].dataType)
        return leaders.withColumn("measure", F.lit(measure)).withColumn(other, absent).select(*LEADERS.fieldNames())

    new = named(campaigns.top_by_clicks(current), "clicks", "total_cost").unionByName(
        named(campaigns.top_by_cost(current), "cost", "total_clicks")
    )
    earlier = read_leaders(batch.sparkSession, root, before=batch_id)
    kept = earlier.join(touched, same_group(earlier, touched, keys), "left_anti")
    kept.unionByName(new).coalesce(1).write.mode("overwrite").parquet(f"{root}/leaders/{changelog.SNAPSHOTS}/through={batch_id}")
