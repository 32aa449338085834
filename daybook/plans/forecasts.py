"""Forecasts of campaign spending from what is known on the first day of a month."""

from __future__ import annotations

import datetime as dt

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days before the month whose spending gives a campaign's usual daily cost.
RECENT_DAYS = 28
# Past months from which it is learned how spending goes on.
PAST_MONTHS = 6
# Last days of spending, counted back from the month's start, that campaigns are told apart by.
IDLE_DAYS = [2, 3, 7, 14]
# A past month counts as at most so many times the usual cost, which bounds the median's state.
LARGEST_RATIO = 10.0


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def _outlook(start: dt.date) -> list[Column]:
    """A campaign's recent cost, first and last day as known when ``start`` began, and its cost in the month after."""
    end = start + relativedelta(months=1)
    known = (F.col("ingested_at") < F.lit(_midnight(start))) & (F.col("date") < F.lit(start))
    recent = known & (F.col("date") >= F.lit(start - dt.timedelta(days=RECENT_DAYS)))
    follows = (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))
    return [
        F.sum(F.when(recent, F.col("cost"))).alias(f"recent_{start}"),
        F.min(F.when(known, F.col("date"))).alias(f"first_{start}"),
        F.max(F.when(known, F.col("date"))).alias(f"last_{start}"),
        F.sum(F.when(follows, F.col("cost"))).alias(f"after_{start}"),
    ]


def _usual(start: dt.date) -> list[Column]:
    """The month's cost at the recent daily rate, and how recently the campaign was active."""
    days = (start + relativedelta(months=1) - start).days
    age = F.datediff(F.lit(start), F.col(f"first_{start}"))
    rate = F.coalesce(F.col(f"recent_{start}").cast("double"), F.lit(0.0)) / F.least(age, F.lit(RECENT_DAYS))
    idle = F.datediff(F.lit(start), F.col(f"last_{start}"))
    activity = sum(((idle > days_ago).cast("int") for days_ago in IDLE_DAYS), F.lit(0))
    return [F.greatest(rate * days, F.lit(0.0)).alias("usual"), activity.alias("activity")]


def campaign_cost_forecast(ads: DataFrame, month: dt.date) -> DataFrame:
    """What each campaign will probably spend in the month that starts on ``month``.

    A campaign's recent daily cost is carried on, times the share that campaigns last active as
    recently went on to spend in earlier months: the median over the money spent, as forecasts are
    judged by their absolute error. Only rows ingested before the month count, in UTC. Campaigns
    without a known row dated before the month are left out, as are rows without date or campaign.

    The raw rows are aggregated once, by campaign, with the figures of all past months side by side.
    """
    past = [month - relativedelta(months=i) for i in range(1, PAST_MONTHS + 1)]
    known = ads.where((F.col("ingested_at") < F.lit(_midnight(month))) & (F.col("date") < F.lit(month)) & F.col("campaign_id").isNotNull())
    campaigns = (
        known.withColumn("cost", F.col("cost").cast("decimal(18,2)"))
        .groupBy("campaign_id")
        .agg(*[figure for start in [month, *past] for figure in _outlook(start)])
    )
    months = [F.struct(*_usual(start), F.col(f"after_{start}").cast("double").alias("after")) for start in past]
    ratio = F.coalesce(F.col("after"), F.lit(0.0)) / F.col("usual")
    went_on = (
        campaigns.select(F.inline(F.array(*months)))
        .where("usual > 0")
        .withColumn("ratio", F.round(F.least(ratio, F.lit(LARGEST_RATIO)), 2))
        .groupBy("activity")
        .agg(F.percentile("ratio", F.lit(0.5), F.ceil("usual")).alias("share"))
    )
    last_month = F.coalesce(F.col(f"after_{past[0]}"), F.lit(0)).cast("decimal(28,2)")
    now = campaigns.select("campaign_id", last_month.alias("last_month_cost"), *_usual(month))
    # One row for each of the few degrees of activity.
    expected = F.greatest(F.col("usual") * F.coalesce("share", F.lit(1.0)), F.lit(0.0))
    return now.join(F.broadcast(went_on), "activity", "left").select("campaign_id", "last_month_cost", expected.alias("expected_cost"))
