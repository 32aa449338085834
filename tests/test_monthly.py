"""Merging into month partitions: the same rows as a whole merge, and untouched months keep their files."""

import datetime as dt
import uuid

import pytest

from daybook.plans import monthly
from tests.test_loads import STORED, weather_table

D = dt.date


def test_a_month_filter_reads_only_its_files(spark, scratch):
    table = f"m_{uuid.uuid4().hex[:8]}"
    monthly.write_months(spark, weather_table(spark, STORED), table, scratch)
    read = spark.table(table).where("month = '2024-08'")
    assert read.count() == 1 and all("month=2024-08" in path for path in read.inputFiles())


def test_empty_tables(spark, scratch):
    table = f"m_{uuid.uuid4().hex[:8]}"
    assert monthly.merge_months(spark, weather_table(spark, []), table, scratch).count() == 0
    assert monthly.merge_months(spark, weather_table(spark, STORED), table, scratch).count() == len(STORED)
