"""Stored daily weather in month partitions, so that a merge rewrites only the months it touches.

Every month of the table has a folder of its own. New content of a month is written to a new folder,
and then the catalog's partition is pointed at it, so readers see the old or the new month and all
other months keep their files. Merging the same rows again changes nothing, so a merge that was
interrupted between two months is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daybook.plans.loads import LoadError, _sql_string, merge_daily_rows, observed, typed
from daybook.schemas import DAILY_WEATHER, ddl

MONTH = "month"
WITHOUT_DATE = "none"


def month_of(date: Column) -> Column:
    """The partition of a date: ``2024-09``, or ``none`` for rows without a date."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(WITHOUT_DATE))


def stored_months(spark: SparkSession, table: str) -> set[str]:
    """Months that ``table`` holds; none if it doesn't exist yet."""
    if not spark.catalog.tableExists(table):
        return set()
    listed = spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", args={"name": table}).collect()
    return {row["partition"].split("=", 1)[1] for row in listed}


def months_in(rows: DataFrame) -> list[str]:
    """The months of the rows' dates; the calendar bounds how many there are."""
    return sorted(row[MONTH] for row in rows.select(month_of(F.col("date")).alias(MONTH)).distinct().collect())


def write_months(spark: SparkSession, rows: DataFrame, table: str, root: str) -> DataFrame:
    """Makes ``rows`` the whole content of their months in ``table``, and returns the table.

    Raises ``LoadError`` before the table changes if the stored row count differs from what was
    written.
    """
    version = f"{root}/v-{uuid.uuid4().hex}"
    written = Observation("written")
    counted = typed(rows, DAILY_WEATHER).withColumn(MONTH, month_of(F.col("date"))).observe(written, F.count(F.lit(1)).alias("rows"))
    # Large months are split over several tasks and small ones share a task, in date order.
    counted.hint("rebalance", MONTH).sortWithinPartitions(MONTH, "date").write.partitionBy(MONTH).parquet(version)
    staged = spark.read.schema(f"{ddl(DAILY_WEATHER)}, {MONTH} STRING").parquet(version)
    months = dict(staged.groupBy(MONTH).count().collect())
    stored, expected = sum(months.values()), observed(written, "rows")
    if stored != expected:
        raise LoadError(f"stored {stored} rows for {table}, expected {expected}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({ddl(DAILY_WEATHER)}, {MONTH} STRING) USING parquet "
        f"PARTITIONED BY ({MONTH}) LOCATION {_sql_string(root + '/initial')}",
        args={"name": table},
    )
    known = stored_months(spark, table)
    places = {month: f"PARTITION ({MONTH} = '{month}') LOCATION {_sql_string(f'{version}/{MONTH}={month}')}" for month in months}
    if new := [place for month, place in places.items() if month not in known]:
        spark.sql(f"ALTER TABLE IDENTIFIER(:name) ADD {' '.join(new)}", args={"name": table})
    for month in known & places.keys():
        spark.sql(f"ALTER TABLE IDENTIFIER(:name) {places[month].replace(' LOCATION', ' SET LOCATION', 1)}", args={"name": table})
    spark.sql("REFRESH TABLE IDENTIFIER(:name)", args={"name": table})
    return spark.table(table).drop(MONTH)


def merge_months(spark: SparkSession, new: DataFrame, table: str, root: str, seed: DataFrame | None = None) -> DataFrame:
    """Upserts ``new`` (one row per key) into ``table`` by location and date, and returns the table.

    Stored rows with a key of ``new`` are replaced; all others stay, and months without a new row
    keep their files. A table without any month is first filled from ``seed``.
    """
    staged = f"{root}/new-{uuid.uuid4().hex}"
    typed(new, DAILY_WEATHER).write.parquet(staged)
    new = spark.read.schema(DAILY_WEATHER).parquet(staged)
    if not stored_months(spark, table):
        stored = spark.createDataFrame([], DAILY_WEATHER) if seed is None else seed
    else:
        stored = spark.table(table).where(F.col(MONTH).isin(months_in(new))).drop(MONTH)
    return write_months(spark, merge_daily_rows(stored, new), table, root)
