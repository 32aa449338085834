"""Typed loads: replace, key checks, merge, JDBC round trip, and the whole ingest."""

import datetime as dt
import math
import uuid

import pytest
from daybook.schemas import DAILY_WEATHER

D = dt.date
NAN = math.nan


def rows_of(df):
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()), key=repr)


def weather_table(spark, rows):
    return spark.createDataFrame(rows, DAILY_WEATHER)


# Made-up stored daily weather, with a repeated row, NaN and a NULL key.
STORED = [
    (1, D(2024, 9, 3), 3, 10.0, 5.0, 9.0, 4.0, 2.0),
    (1, D(2024, 9, 3), 3, 10.0, 5.0, 9.0, 4.0, 2.0),
    (1, D(2024, 9, 4), None, NAN, None, None, None, 1.0),
    (1, D(2024, 8, 1), 0, 21.0, 11.0, 20.0, 10.0, 3.0),
    (None, D(2024, 9, 5), 1, 1.0, 1.0, 1.0, 1.0, 1.0),
]


def test_key_violations_count_repeats_and_nulls(spark):
    from daybook.operators.relational import key_violations

    rows = rows_of(key_violations(weather_table(spark, STORED), ["location_id", "date"]))
    assert rows == sorted([(1, D(2024, 9, 3), 2), (None, D(2024, 9, 5), 1)], key=repr)


def test_clean_keys_have_no_violations_until_broken(spark):
    from daybook.operators.relational import key_violations

    clean = [r for r in STORED if r[0] is not None][1:]
    assert key_violations(weather_table(spark, clean), ["location_id", "date"]).count() == 0
    broken = clean + [clean[0], (1, None, 0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    rows = {(r.location_id, r.date): r.row_count for r in key_violations(weather_table(spark, broken), ["location_id", "date"]).collect()}
    assert rows == {(clean[0][0], clean[0][1]): 2, (1, None): 1}
