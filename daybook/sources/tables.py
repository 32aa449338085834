"""Reading the stored Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The whole table ``name`` stored as ``<folder>/<name>.parquet``.

    Nothing is read until an action runs, so later projections and filters reach the scan.
    """
    return spark.read.parquet(table_path(folder, name))
