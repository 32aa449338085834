"""Filled weather: real values stay, every day is there, and estimates beat straight lines."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.plans import filling
from daybook.plans.filling import ESTIMATED, every_day, filled_weather
from daybook.sources.tables import read_table
from tests.test_loads import weather_table

D = dt.date
NAN = float("nan")


def filled(frame):
    return {(r.location_id, r.date): tuple(r)[2:] for r in filled_weather(frame).collect()}


def test_days_and_values(spark):
    rows = [
        (1, D(2024, 5, 1), 3, 10.0, 5.0, 9.0, 4.0, 2.0),
        (1, D(2024, 5, 1), 1, 12.0, None, NAN, 3.0, 2.0),
        (1, D(2024, 5, 4), None, 18.0, 8.0, 15.0, 7.0, 5.0),
        (2, D(2024, 5, 1), 0, None, NAN, None, None, None),
    ]
    found = filled(weather_table(spark, rows))
    assert len(found) == 5
    assert found[1, D(2024, 5, 1)] == (1, 12.0, 5.0, 9.0, 4.0, 2.0, [])
    assert found[1, D(2024, 5, 4)] == (None, 18.0, 8.0, 15.0, 7.0, 5.0, [])
    for key in [(1, D(2024, 5, 2)), (1, D(2024, 5, 3)), (2, D(2024, 5, 1))]:
        code, high, low, felt_high, felt_low, wind, estimated = found[key]
        assert estimated == ESTIMATED and low <= high and felt_low <= felt_high and wind >= 0
        assert code == (0 if key[0] == 2 else None) and np.isfinite([high, low, felt_high, felt_low, wind]).all()


def test_measures_without_any_value_stay_null(spark):
    found = filled(weather_table(spark, [(1, D(2024, 5, 1), 3, 10.0, None, None, None, NAN), (1, D(2024, 5, 3), 3, 12.0, None, None, None, None)]))
    assert found[1, D(2024, 5, 2)] == (None, pytest.approx(11.0), None, None, None, None, ["temperature_2m_max"])
    assert filled(weather_table(spark, [(1, D(2024, 5, 1), 3, *[None] * 5)])) == {(1, D(2024, 5, 1)): (3, *[None] * 5, [])}
    assert filled(weather_table(spark, [])) == {}


def test_estimates_stay_within_their_bounds(spark):
    # The minimum is above the usual maximum, so the estimated maximum must rise to it.
    rows = [(1, D(2024, 5, d), 0, 10.0 + d % 3, 2.0, 9.0, 1.0, 0.1 * (d % 2)) for d in range(1, 20)]
    found = filled(weather_table(spark, [*rows, (1, D(2024, 5, 20), 0, None, 30.0, 9.0, None, None)]))
    _, high, low, felt_high, felt_low, wind, estimated = found[1, D(2024, 5, 20)]
    assert low == 30.0 and high >= 30.0 and felt_low <= felt_high == 9.0 and wind >= 0
    assert estimated == ["temperature_2m_max", "apparent_temperature_min", "wind_speed_10m_max"]


@pytest.mark.parametrize("measure", ESTIMATED)
def test_hidden_values_are_estimated_well(spark, data_root, measure):
    days = read_table(spark, f"{data_root}/sf0.1", "daily_weather")
    hidden = F.pmod(F.xxhash64("location_id", "date"), F.lit(20)) == 0
    blanked = days.withColumn(measure, F.when(~hidden, F.col(measure)))
    truth = days.where(hidden & ~F.isnan(measure)).groupBy("location_id", "date").agg(F.max(measure).alias("truth"))
    judged = filled_weather(blanked).join(truth.dropna(), ["location_id", "date"], "left").orderBy("location_id", "date").toPandas()
    known = judged[measure].where(~judged.estimated.map(lambda names: measure in names))
    line = known.groupby(judged.location_id).transform(lambda v: v.interpolate(limit_direction="both"))
    tested = judged.truth.notna() & line.notna()
    ours, straight = ((x - judged.truth)[tested].abs().mean() for x in (judged[measure], line))
    assert tested.sum() > 100 and ours <= straight * (1 if measure.startswith("wind") else 0.5)


def test_more_days_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(filling, "TASK_DAYS", 100)
    rows = [(place, D(2024, month, 1), 0, 10.0, 2.0, 9.0, 1.0, 3.0) for place in range(40) for month in (1, 12)]
    days = every_day(weather_table(spark, rows))
    assert days.count() == 40 * 336
    assert days.rdd.getNumPartitions() >= 40 * 336 // 100
