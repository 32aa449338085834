"""Forecast spending: only known rows count, odd rows are defined, and it beats carrying last month on."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daybook.plans.forecasts import campaign_cost_forecast
from daybook.schemas import AD_STATS
from daybook.sources.tables import read_table

D = dt.date
MONTH = D(2024, 12, 1)


def ads(spark, rows):
    """Rows of (date, campaign, cost, day it arrived)."""
    full = [(d, c, "d", 1, None if cost is None else Decimal(cost), dt.datetime(*arrived.timetuple()[:3], tzinfo=dt.timezone.utc)) for d, c, cost, arrived in rows]
    return spark.createDataFrame(full, AD_STATS)


def forecast(frame):
    return {r.campaign_id: (r.last_month_cost, r.expected_cost) for r in campaign_cost_forecast(frame, MONTH).collect()}


def test_known_rows_only(spark):
    steady = [(D(2024, 11, day), 1, "10.00", D(2024, 11, day)) for day in range(1, 31)]
    odd = [
        (D(2024, 1, 5), 2, "7.00", D(2024, 1, 6)),  # ended long ago
        (D(2024, 11, 5), 3, None, D(2024, 11, 6)),
        (D(2024, 12, 1), 4, "5.00", D(2024, 11, 30)),  # only dated after the month began
        (D(2024, 11, 5), None, "5.00", D(2024, 11, 6)),
        (None, 5, "5.00", D(2024, 11, 6)),
        (D(2024, 11, 5), 6, "-3.00", D(2024, 11, 6)),
    ]
    found = forecast(ads(spark, steady + odd))
    assert found == {1: (Decimal("300.00"), 310.0), 2: (Decimal("0.00"), 0.0), 3: (Decimal("0.00"), 0.0), 6: (Decimal("-3.00"), 0.0)}
    late = [(D(2024, 11, 9), 1, "900.00", D(2024, 12, 1)), (D(2024, 11, 9), 7, "900.00", D(2024, 12, 3))]
    assert forecast(ads(spark, steady + odd + late)) == found
    assert forecast(ads(spark, [])) == {}


def test_past_months_tell_how_spending_goes_on(spark):
    # Every campaign spends for one month, then half as much for another, then nothing.
    rows = []
    for campaign, first in enumerate([6, 7, 8, 9, 10, 11]):
        for month, cost in ((first, "10.00"), (first + 1, "5.00")):
            rows += [(D(2024, month, day), campaign, cost, D(2024, month, day)) for day in range(1, 31) if month < 12]
    # Most of the money went on as 30 days at half the rate, where 31 at the full rate would be usual.
    assert forecast(ads(spark, rows))[5][1] == pytest.approx(310 * round(150 / 310, 2))


def test_beats_last_months_cost(spark, data_root):
    for size in ("sf0.01", "sf0.1"):
        frame = read_table(spark, f"{data_root}/{size}", "ad_stats")
        truth = frame.where(F.trunc("date", "month") == F.lit(MONTH)).groupBy("campaign_id").agg(F.sum("cost").alias("truth"))
        judged = campaign_cost_forecast(frame, MONTH).join(truth, "campaign_id", "left").fillna(0, "truth")
        truth = F.coalesce("truth", F.lit(0)).cast("double")
        ours, last, rows = judged.agg(F.sum(F.abs(F.col("expected_cost") - truth)), F.sum(F.abs(F.col("last_month_cost") - truth)), F.count("expected_cost")).first()
        assert rows > 300 and ours <= 0.9 * last
