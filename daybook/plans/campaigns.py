"""Campaign reports over raw ad statistics.

The input is ``ad_stats`` as delivered: one row per report line, no key. Every row counts,
including exact repeats and restatements; sums skip NULL measures and NULL grouping values form
their own group. Cost is summed as ``decimal(18,2)`` so equal totals tie exactly and the result
does not depend on how the rows were partitioned.

Scale notes: every report is a hash aggregate that combines map-side, so a campaign holding a
large share of the rows is reduced to one row per input partition before the shuffle. The
monthly leaders rank the per-month totals, never the raw rows; the ``rank = 1`` filter becomes a
partial group limit ahead of the window's exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import local_day
from daybook.operators.ranges import fewest_reaching, ranked_by_range
from daybook.operators.relational import leaders, rank_within, sort_nulls_last

MONTH_KEYS = ["year", "month"]


def _clicks(ads: DataFrame):
    return F.sum(F.col("clicks").cast("bigint")).alias("total_clicks")


def _cost(ads: DataFrame):
    return F.sum(F.col("cost").cast("decimal(18,2)")).alias("total_cost")


def campaign_daily_totals(ads: DataFrame, ordered: bool = True) -> DataFrame:
    """Clicks and cost per (date, campaign_id), whatever the device."""
    out = ads.groupBy("date", "campaign_id").agg(_clicks(ads), _cost(ads))
    return sort_nulls_last(out, ["date", "campaign_id"]) if ordered else out


def campaign_device_clicks(ads: DataFrame, ordered: bool = True) -> DataFrame:
    """Clicks per (campaign_id, device) in long form; device is compared exactly as stored."""
    out = ads.groupBy("campaign_id", "device").agg(_clicks(ads))
    return sort_nulls_last(out, ["campaign_id", "device"]) if ordered else out


def monthly_campaign_totals(ads: DataFrame) -> DataFrame:
    """Clicks and cost per (calendar year, month, campaign_id); NULL date gives NULL year and month."""
    return ads.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month"), "campaign_id"
    ).agg(_clicks(ads), _cost(ads))


def monthly_campaign_click_rank(ads: DataFrame, nulls_first: bool = True) -> DataFrame:
    """Every campaign's rank within its month by clicks; ties share a rank and the next skips.

    Ranked in value ranges (``ranked_by_range``) so that a month with very many campaigns
    is spread over many tasks. ``nulls_first=False`` ranks NULL totals last with a window.
    """
    totals = monthly_campaign_totals(ads).drop("total_cost")
    if not nulls_first:
        return rank_within(totals, MONTH_KEYS, "total_clicks", "click_rank", nulls_first=False)
    return ranked_by_range(totals, MONTH_KEYS, "total_clicks", "click_rank")


def monthly_campaign_cost_dense_rank(ads: DataFrame, nulls_first: bool = True) -> DataFrame:
    """Every campaign's dense rank within its month by exact total cost, in value ranges."""
    totals = monthly_campaign_totals(ads).drop("total_clicks")
    if not nulls_first:
        return rank_within(
            totals, MONTH_KEYS, "total_cost", "cost_rank", dense=True, nulls_first=False
        )
    return ranked_by_range(totals, MONTH_KEYS, "total_cost", "cost_rank", dense=True)


def top_by_clicks(totals: DataFrame, nulls_first: bool = True) -> DataFrame:
    """Leaders of each month by ``total_clicks`` from monthly totals, ties kept (rank = 1)."""
    cols = totals.select(*MONTH_KEYS, "campaign_id", "total_clicks")
    return leaders(cols, MONTH_KEYS, "total_clicks", nulls_first=nulls_first)


def top_by_cost(totals: DataFrame, nulls_first: bool = True) -> DataFrame:
    """Leaders of each month by ``total_cost`` from monthly totals, ties kept (dense rank = 1)."""
    cols = totals.select(*MONTH_KEYS, "campaign_id", "total_cost")
    return leaders(cols, MONTH_KEYS, "total_cost", dense=True, nulls_first=nulls_first)


def monthly_top_campaign_by_clicks(
    ads: DataFrame, nulls_first: bool = True, ordered: bool = True
) -> DataFrame:
    """Most-clicked campaign(s) of each calendar month.

    A campaign whose clicks are all NULL has a NULL total, which leads its month when
    ``nulls_first`` (the default, matching PostgreSQL's descending order).
    """
    totals = monthly_campaign_totals(ads).drop("total_cost")
    out = top_by_clicks(totals, nulls_first)
    return sort_nulls_last(out, [*MONTH_KEYS, "campaign_id"]) if ordered else out


def monthly_top_campaign_by_cost(
    ads: DataFrame, nulls_first: bool = True, ordered: bool = True
) -> DataFrame:
    """Highest-spending campaign(s) of each calendar month, ties on the exact sum kept."""
    totals = monthly_campaign_totals(ads).drop("total_clicks")
    out = top_by_cost(totals, nulls_first)
    return sort_nulls_last(out, [*MONTH_KEYS, "campaign_id"]) if ordered else out


def monthly_campaign_cost_per_click(ads: DataFrame) -> DataFrame:
    """Monthly totals with the average cost of a click: total_cost / total_clicks.

    NULL when the month's clicks are 0 or NULL. The ratio is a double (a reporting figure, not
    money that must tie); the totals stay exact.
    """
    totals = monthly_campaign_totals(ads)
    clicks = F.col("total_clicks")
    ratio = F.col("total_cost").cast("double") / clicks.cast("double")
    return totals.withColumn("cost_per_click", F.when(clicks > 0, ratio))


REPORT_LINE = ["date", "campaign_id", "device"]


def ad_report_lines_latest(ads: DataFrame) -> DataFrame:
    """One row per report line (date, campaign_id, device): its latest delivered figures.

    Report lines are delivered again when figures are restated; this keeps the delivery with
    the greatest ``ingested_at`` (ties, such as exact repeats, go to the greater clicks, then
    cost) and counts how many deliveries the line had. It lets a reader see restatements,
    while the other reports count every delivered row. One aggregate per line, combining
    map-side, so a hot campaign is spread over its dates and devices.
    """
    return ads.groupBy(*REPORT_LINE).agg(
        F.max(F.struct("ingested_at", "clicks", "cost")).alias("_latest"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(
        *REPORT_LINE,
        F.col("_latest.clicks").alias("clicks"),
        F.col("_latest.cost").alias("cost"),
        F.col("_latest.ingested_at").alias("ingested_at"),
        "deliveries",
    )


def ad_arrival_lateness(ads: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per UTC day of arrival: rows that arrived, how many came more than ``late_after_days``
    after their date, and the largest delay in days. Rows without a date count as arrived but
    not as late. Shows how far back streamed reports still get revised.
    """
    arrival = local_day(F.unix_seconds("ingested_at"), F.lit(0))
    delay = F.datediff(arrival, F.col("date"))
    return ads.groupBy(arrival.alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(late_after_days)).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    )


def campaign_cost_spikes(
    ads: DataFrame, days: int = 28, least_known: int = 14, factor: int = 3
) -> DataFrame:
    """Days on which a campaign cost at least ``factor`` times its usual daily cost.

    Usual is the mean over those of the ``days`` calendar days before that have a cost, of which
    there must be ``least_known``. Totals are compared exactly, by products instead of a quotient.
    A campaign's window holds one row per calendar day.
    """
    daily = campaign_daily_totals(ads.where(F.col("date").isNotNull()), ordered=False)
    before = Window.partitionBy("campaign_id").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    cost = F.col("total_cost")
    return daily.select(
        "date",
        "campaign_id",
        "total_cost",
        F.count(cost).over(before).alias("days_before"),
        F.sum(cost).over(before).cast("decimal(28,2)").alias("cost_before"),
    ).where(
        (F.col("days_before") >= least_known)
        & (cost > 0)
        & (cost * F.col("days_before").cast("decimal(5,0)") >= F.col("cost_before") * F.lit(factor))
    )


def monthly_cost_concentration(ads: DataFrame, percent: int = 80) -> DataFrame:
    """How few campaigns make up ``percent`` of each month's ad spending.

    ``campaigns`` counts those with a known total, ``month_cost`` is their exact sum, and
    ``top_campaigns`` the smallest number of greatest totals that reach the share, NULL if none does.
    """
    totals = monthly_campaign_totals(ads).drop("total_clicks")
    return fewest_reaching(totals, MONTH_KEYS, "total_cost", percent, 100).select(
        *MONTH_KEYS,
        F.col("members").alias("campaigns"),
        F.col("total").alias("month_cost"),
        F.col("fewest").alias("top_campaigns"),
    )


# Reference SQL (DuckDB dialect, table ad_stats) stating what each report returns.

CAMPAIGN_DAILY_TOTALS_SQL = """
SELECT date, campaign_id,
       CAST(SUM(clicks) AS BIGINT) AS total_clicks,
       CAST(SUM(cost) AS DECIMAL(28,2)) AS total_cost
FROM ad_stats
GROUP BY date, campaign_id
ORDER BY date NULLS LAST, campaign_id NULLS LAST
"""

CAMPAIGN_DEVICE_CLICKS_SQL = """
SELECT campaign_id, device, CAST(SUM(clicks) AS BIGINT) AS total_clicks
FROM ad_stats
GROUP BY campaign_id, device
ORDER BY campaign_id NULLS LAST, device NULLS LAST
"""

MONTHLY_CAMPAIGN_TOTALS_SQL = """
SELECT CAST(EXTRACT(YEAR FROM date) AS INTEGER) AS year,
       CAST(EXTRACT(MONTH FROM date) AS INTEGER) AS month,
       campaign_id,
       CAST(SUM(clicks) AS BIGINT) AS total_clicks,
       CAST(SUM(cost) AS DECIMAL(28,2)) AS total_cost
FROM ad_stats
GROUP BY 1, 2, 3
"""

MONTHLY_CAMPAIGN_CLICK_RANK_SQL = f"""
SELECT year, month, campaign_id, total_clicks,
       CAST(RANK() OVER (PARTITION BY year, month ORDER BY total_clicks DESC NULLS FIRST)
            AS INTEGER) AS click_rank
FROM ({MONTHLY_CAMPAIGN_TOTALS_SQL}) AS t
"""

MONTHLY_CAMPAIGN_COST_DENSE_RANK_SQL = f"""
SELECT year, month, campaign_id, total_cost,
       CAST(DENSE_RANK() OVER (PARTITION BY year, month ORDER BY total_cost DESC NULLS FIRST)
            AS INTEGER) AS cost_rank
FROM ({MONTHLY_CAMPAIGN_TOTALS_SQL}) AS t
"""

MONTHLY_TOP_CAMPAIGN_BY_CLICKS_SQL = f"""
SELECT year, month, campaign_id, total_clicks
FROM ({MONTHLY_CAMPAIGN_CLICK_RANK_SQL}) AS r
WHERE click_rank = 1
ORDER BY year NULLS LAST, month NULLS LAST, campaign_id NULLS LAST
"""

MONTHLY_TOP_CAMPAIGN_BY_COST_SQL = f"""
SELECT year, month, campaign_id, total_cost
FROM ({MONTHLY_CAMPAIGN_COST_DENSE_RANK_SQL}) AS r
WHERE cost_rank = 1
ORDER BY year NULLS LAST, month NULLS LAST, campaign_id NULLS LAST
"""

AD_REPORT_LINES_LATEST_SQL = """
SELECT date, campaign_id, device, clicks, cost, ingested_at, deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY date, campaign_id, device
                               ORDER BY ingested_at DESC, clicks DESC NULLS LAST,
                                        cost DESC NULLS LAST) AS rn,
         CAST(count(*) OVER (PARTITION BY date, campaign_id, device) AS BIGINT) AS deliveries
  FROM ad_stats) AS r
WHERE rn = 1
"""

AD_ARRIVAL_LATENESS_SQL = """
SELECT arrival_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(arrival_date - date > 1) AS BIGINT) AS late_rows,
       CAST(max(arrival_date - date) AS INTEGER) AS max_delay_days
FROM (SELECT *, DATE '1970-01-01' + CAST(floor(epoch(ingested_at) / 86400) AS INTEGER) AS arrival_date
      FROM ad_stats) AS a
GROUP BY arrival_date
"""

MONTHLY_CAMPAIGN_COST_PER_CLICK_SQL = f"""
SELECT *, CASE WHEN total_clicks > 0
               THEN CAST(total_cost AS DOUBLE) / CAST(total_clicks AS DOUBLE) END AS cost_per_click
FROM ({MONTHLY_CAMPAIGN_TOTALS_SQL}) AS t
"""

CAMPAIGN_COST_SPIKES_SQL = f"""
SELECT date, campaign_id, total_cost, days_before, CAST(cost_before AS DECIMAL(28,2)) AS cost_before
FROM (SELECT date, campaign_id, total_cost, count(total_cost) OVER w AS days_before, sum(total_cost) OVER w AS cost_before
      FROM ({CAMPAIGN_DAILY_TOTALS_SQL}) AS t WHERE date IS NOT NULL
      WINDOW w AS (PARTITION BY campaign_id ORDER BY date
                   RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)) AS d
WHERE days_before >= 14 AND total_cost > 0 AND total_cost * days_before >= 3 * cost_before
"""

MONTHLY_COST_CONCENTRATION_SQL = f"""
WITH running AS (
  SELECT year, month, total_cost, row_number() OVER w AS n, sum(total_cost) OVER w AS so_far,
         sum(total_cost) OVER (PARTITION BY year, month) AS month_cost
  FROM ({MONTHLY_CAMPAIGN_TOTALS_SQL}) AS t
  WINDOW w AS (PARTITION BY year, month ORDER BY total_cost DESC NULLS LAST ROWS UNBOUNDED PRECEDING))
SELECT year, month, count(total_cost) AS campaigns, CAST(max(month_cost) AS DECIMAL(28,2)) AS month_cost,
       min(CASE WHEN total_cost IS NOT NULL AND so_far * 100 >= month_cost * 80 THEN n END) AS top_campaigns
FROM running GROUP BY year, month
"""
