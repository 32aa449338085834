"""One entry point per report or load: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the Parquet tables it needs from ``tables_dir`` (``<tables_dir>/<name>.parquet``)
and returns its result lazily, except loads, which write and then return what was stored.
Loads write below the session's shared checkpoint folder, in a fresh folder per run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.relational import key_violations
from daybook.plans import campaigns, filling, forecasts, loads, monthly, responses, runs, series, weather
from daybook.session import run_dir
from daybook.sources.tables import read_table

# As-of date and length of the trailing window the weather period reports cover.
AS_OF = dt.date(2024, 4, 30)
TRAILING_MONTHS = 2
FORECAST_MONTH = dt.date(2024, 12, 1)


def _ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_stats")


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_weather")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_requests")


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_responses")


# Campaign reports.


def campaign_cost_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a campaign cost at least three times its usual daily cost."""
    return campaigns.campaign_cost_spikes(_ads(spark, tables_dir))


def monthly_cost_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How few campaigns make up 80% of each month's ad spending."""
    return campaigns.monthly_cost_concentration(_ads(spark, tables_dir))


def campaign_cost_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each campaign will probably spend in December 2024, from what was known when it began."""
    return forecasts.campaign_cost_forecast(_ads(spark, tables_dir), FORECAST_MONTH)


def daily_weather_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place and day of the stored weather, with missing temperatures and wind estimated."""
    return filling.filled_weather(_weather(spark, tables_dir))


def ad_load_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleans and loads the raw ad deliveries, then reports each campaign's months from the table."""
    loaded = runs.load_ads(spark, _ads(spark, tables_dir), "ad_stats_loaded", run_dir(spark, "ad_load_and_report"))
    return runs.campaign_months(loaded)


def campaign_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and exact cost per (date, campaign_id), sorted by date then campaign."""
    return campaigns.campaign_daily_totals(_ads(spark, tables_dir))


def campaign_device_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per (campaign_id, device), devices exactly as stored."""
    return campaigns.campaign_device_clicks(_ads(spark, tables_dir))


def monthly_campaign_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and exact cost per (calendar year, month, campaign_id)."""
    return campaigns.monthly_campaign_totals(_ads(spark, tables_dir))


def monthly_campaign_click_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every campaign's rank within its month by clicks (NULL first, gaps after ties)."""
    return campaigns.monthly_campaign_click_rank(_ads(spark, tables_dir))


def monthly_campaign_cost_dense_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every campaign's dense rank within its month by exact cost (NULL first)."""
    return campaigns.monthly_campaign_cost_dense_rank(_ads(spark, tables_dir))


def monthly_top_campaign_by_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most-clicked campaign(s) of each month, every tie kept."""
    return campaigns.monthly_top_campaign_by_clicks(_ads(spark, tables_dir))


def monthly_top_campaign_by_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest-spending campaign(s) of each month, every tie kept."""
    return campaigns.monthly_top_campaign_by_cost(_ads(spark, tables_dir))


def monthly_campaign_cost_per_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly clicks, exact cost and cost per click per campaign (NULL without clicks)."""
    return campaigns.monthly_campaign_cost_per_click(_ads(spark, tables_dir))


def ad_report_lines_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivered figures and delivery count of each (date, campaign, device) line."""
    return campaigns.ad_report_lines_latest(_ads(spark, tables_dir))


def ad_arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival day: rows, rows more than a day late, largest delay."""
    return campaigns.ad_arrival_lateness(_ads(spark, tables_dir))


# Weather answers and requests.


def unpack_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily rows (local days, m/s, NaN as NULL) of every usable answer."""
    return responses.unpack_daily_series(_responses(spark, tables_dir))


def ragged_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers whose arrays disagree with their names or time axis."""
    return responses.ragged_responses(_responses(spark, tables_dir))


def latest_response_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest answer of every request."""
    return responses.latest_response_per_request(_responses(spark, tables_dir))


def location_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point, elevation and zone of each location's newest answer."""
    return responses.location_metadata(_responses(spark, tables_dir))


def requests_needing_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests no answer younger than an hour can serve."""
    return responses.requests_needing_refresh(
        _requests(spark, tables_dir), _responses(spark, tables_dir)
    )


def weather_request_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: days asked, answers stored and usable, requested days covered and missing."""
    return responses.weather_request_coverage(
        _requests(spark, tables_dir), _responses(spark, tables_dir)
    )


def build_trailing_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One request per location for the two months up to the as-of date."""
    return responses.build_trailing_requests(
        _requests(spark, tables_dir), AS_OF, TRAILING_MONTHS
    )


# Weather reports over the stored daily table.


def sunny_day_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sunny dates (code 0 or 1) per location."""
    return weather.sunny_day_count(_weather(spark, tables_dir))


def warm_day_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dates per location with a real maximum of at least 20 °C."""
    return weather.warm_day_count(_weather(spark, tables_dir))


def monthly_weather_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days, sunny days and warm days per location and month."""
    return weather.monthly_weather_day_counts(_weather(spark, tables_dir))


def extreme_day_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three hottest dates per location with Russian date labels."""
    return weather.extreme_day_labels(_weather(spark, tables_dir))


def extreme_day_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of the three hottest and three windiest dates per location."""
    return weather.extreme_day_candidates(_weather(spark, tables_dir))


def windiest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three windiest dates per location."""
    return weather.windiest_days(_weather(spark, tables_dir))


def hottest_days_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three hottest (location, date) days of the whole table, labelled."""
    return weather.hottest_days_overall(_weather(spark, tables_dir))


def daily_weather_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days missing from each location's stored series between its first and last date."""
    return weather.daily_weather_gaps(_weather(spark, tables_dir))


def trailing_months_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of the two months up to the as-of date."""
    return weather.trailing_months_weather(_weather(spark, tables_dir), AS_OF, TRAILING_MONTHS)


def weather_period_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sunny days, warm days and hottest-day labels per location over the trailing window."""
    return weather.weather_period_report(_weather(spark, tables_dir), AS_OF, TRAILING_MONTHS)


def warm_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of warm days per location."""
    return series.warm_spells(_weather(spark, tables_dir))


def weather_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-month weather report as of every stored day."""
    return series.report_history(_weather(spark, tables_dir), TRAILING_MONTHS)


def daily_weather_measure_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without a real maximum temperature in each location's stored series."""
    return series.measure_gaps(_weather(spark, tables_dir))


def daily_weather_gap_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that would refetch every incomplete stored day."""
    return series.gap_requests(_weather(spark, tables_dir), build_trailing_requests(spark, tables_dir))


def daily_weather_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the newest answers have moved from the stored table."""
    return series.revisions(_weather(spark, tables_dir), _responses(spark, tables_dir))


# Loads.


def daily_weather_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(location_id, date) keys that are repeated or NULL, with their row counts."""
    return key_violations(_weather(spark, tables_dir), ["location_id", "date"])


def daily_weather_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the stored daily weather into a typed table, replacing it, and reads it back."""
    root = run_dir(spark, "daily_weather_replace")
    return loads.replace_table(spark, _weather(spark, tables_dir), "daily_weather_replaced", root)


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def daily_weather_jdbc_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports daily weather to an embedded in-memory Derby database and reads it back.

    The in-memory database lives in one JVM, which holds only under a local master; on a
    cluster pass the URL of a shared database to ``loads.jdbc_round_trip`` instead.
    """
    url = f"jdbc:derby:memory:daybook_{uuid.uuid4().hex};create=true"
    return loads.jdbc_round_trip(
        _weather(spark, tables_dir),
        url,
        "DAILY_WEATHER",
        properties={"driver": DERBY_DRIVER},
    )


def weather_daily_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and loads the daily table from the stored answers to known requests.

    The stored answers stand for the service's. Requests that no answer younger than an hour
    serves are listed next to the load for fetching; pass a transport to
    ``loads.ingest_daily_weather`` to fetch them in the same run.
    """
    root = run_dir(spark, "weather_daily_ingest")
    return loads.ingest_daily_weather(
        spark,
        _requests(spark, tables_dir),
        _responses(spark, tables_dir),
        "daily_weather_ingested",
        root,
    )


def daily_weather_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts all stored answers into the stored daily weather and saves the merged table."""
    root = run_dir(spark, "daily_weather_merge")
    new = responses.newest_daily_rows(_responses(spark, tables_dir))
    # A table of its own per run, since a merge into an existing one keeps what that holds.
    table = f"daily_weather_merged_{uuid.uuid4().hex}"
    return monthly.merge_months(spark, new, table, root, seed=_weather(spark, tables_dir))


def daily_weather_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value the service has given for each day, with the time it held, stored as a table."""
    versions = series.weather_versions(_responses(spark, tables_dir))
    root = run_dir(spark, "daily_weather_versions")
    return loads.replace_table(spark, versions, "daily_weather_versions", root, series.VERSIONS)


def weather_run_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole weather run: ingest as ``weather_daily_ingest``, then report on what was loaded."""
    loaded = weather_daily_ingest(spark, tables_dir)
    return weather.weather_period_report(loaded, AS_OF, TRAILING_MONTHS)


# Reference SQL (DuckDB dialect) for the run, which reports over the freshly loaded rows.

WEATHER_RUN_AND_REPORT_SQL = weather.WEATHER_PERIOD_REPORT_SQL_TEMPLATE.format(
    days=weather._DAYS_SQL.format(
        source=(
            f"(SELECT * FROM ({loads.WEATHER_DAILY_INGEST_SQL}) AS loaded "
            "WHERE date BETWEEN DATE '2024-02-29' AND DATE '2024-04-30')"
        )
    ),
    label=weather._LABEL_SQL,
)
