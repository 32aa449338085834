"""Reports on each location's days as a series: spells, gaps, revisions and past reports.

All start from one row per (location_id, date), so a location's window holds at most one row per
calendar day, however many rows are stored.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.dates import format_date_label
from daybook.functions.measures import real
from daybook.plans.responses import newest_daily_rows, newest_daily_rows_sql, unpack_daily, unpacked_sql
from daybook.plans.weather import LABEL_SEPARATOR, TOP_K, WARM_THRESHOLD_C, day_summary
from daybook.schemas import DAILY_WEATHER_KEY, MEASURES


def unbroken_runs(days: DataFrame, *extra: Column) -> DataFrame:
    """Longest runs of consecutive dates per location, with ``extra`` aggregates over each run.

    ``days`` has one row per (location_id, date). Within a run, date minus position is constant.
    """
    position = F.row_number().over(Window.partitionBy("location_id").orderBy("date"))
    return (
        days.withColumn("_run", F.date_sub("date", position))
        .groupBy("location_id", "_run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), *extra)
        .drop("_run")
    )


def warm_spells(weather: DataFrame, threshold: float = WARM_THRESHOLD_C) -> DataFrame:
    """Every unbroken run of warm days per location, its length and its highest temperature."""
    warm = day_summary(weather, warm_threshold=threshold).where("warm")
    return unbroken_runs(
        warm,
        F.count(F.lit(1)).alias("days"),
        F.max("temperature_2m_max").alias("peak_temperature"),
    )


def report_history(weather: DataFrame, months: int = 2, k: int = TOP_K) -> DataFrame:
    """The period report as of every stored day of each location.

    A day's window is gathered from the calendar days before it (31 a month at most), then cut to
    whole calendar months.
    """
    span = Window.partitionBy("location_id").orderBy(F.unix_date("date")).rangeBetween(-31 * months, 0)
    day = F.struct((-F.col("temperature_2m_max")).alias("cold"), "date", "sunny", "warm")
    first = F.add_months("date", -months)
    gathered = day_summary(weather).select(
        "location_id", "date", F.collect_list(day).over(span).alias("_days")
    )
    seen = gathered.withColumn("_days", F.filter("_days", lambda d: d["date"] >= first))
    hottest = F.slice(F.array_sort(F.filter("_days", lambda d: d["cold"].isNotNull())), 1, k)
    return seen.select(
        "location_id",
        F.col("date").alias("as_of"),
        F.size(F.filter("_days", lambda d: d["sunny"])).cast("bigint").alias("sunny_days"),
        F.size(F.filter("_days", lambda d: d["warm"])).cast("bigint").alias("warm_days"),
        F.array_join(
            F.transform(hottest, lambda d: format_date_label(d["date"])), LABEL_SEPARATOR
        ).alias("extreme_days"),
    )


def _incomplete_days(weather: DataFrame, measures: list[str]) -> DataFrame:
    """Days in each location's stored span that lack a real value of some measure."""
    complete = reduce(and_, [F.count(real(F.col(m))) > 0 for m in measures])
    stored = (
        weather.where(F.col("location_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("location_id", "date")
        .agg(complete.alias("_complete"))
    )
    # The days up to the next stored one have no row, so the calendar is expanded only there.
    following = F.lead("date").over(Window.partitionBy("location_id").orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), "date")
    days = stored.withColumn("_until", until).where(~F.col("_complete") | (F.col("_until") > F.col("date")))
    return (
        days.select("location_id", F.col("date").alias("_stored"), "_complete", F.explode(F.sequence("date", "_until")).alias("date"))
        .withColumn("has_row", F.col("date") == F.col("_stored"))
        .where(~F.col("has_row") | ~F.col("_complete"))
        .select("location_id", "date", "has_row")
    )


def measure_gaps(weather: DataFrame, measure: str = "temperature_2m_max") -> DataFrame:
    """Days without a real value of ``measure``, and whether any row is stored for them."""
    return _incomplete_days(weather, [measure])


def gap_requests(weather: DataFrame, places: DataFrame) -> DataFrame:
    """One weather request per unbroken run of days that lack some measure.

    ``places`` has one request per location (as ``build_trailing_requests`` gives), whose dates are
    replaced; locations without one are left out, as their point is unknown.
    """
    runs = unbroken_runs(_incomplete_days(weather, MEASURES))
    return runs.join(places.drop("start_date", "end_date"), "location_id").select(places.columns)


def revisions(weather: DataFrame, responses: DataFrame) -> DataFrame:
    """How far the newest answers differ from the stored rows, per location and measure."""
    answers = newest_daily_rows(responses).select(
        *DAILY_WEATHER_KEY, *[F.col(m).alias(f"_new_{m}") for m in MEASURES]
    )
    values = [
        F.struct(
            F.lit(m).alias("measure"),
            real(F.col(m).cast("double")).alias("old"),
            real(F.col(f"_new_{m}").cast("double")).alias("new"),
        )
        for m in MEASURES
    ]
    pairs = weather.join(answers, DAILY_WEATHER_KEY).select("location_id", F.inline(F.array(*values)))
    change = F.when(F.col("measure") != "weather_code", F.abs(F.col("new") - F.col("old")))
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return pairs.groupBy("location_id", "measure").agg(
        F.count_if(old & new).alias("compared"),
        F.count_if(F.col("old") != F.col("new")).alias("changed"),
        F.count_if(old & ~new).alias("lost"),
        F.count_if(~old & new).alias("gained"),
        F.avg(change).alias("mean_change"),
        F.max(change).alias("largest_change"),
    )

VERSIONS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("measure", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("known_from", T.LongType()),
        T.StructField("known_to", T.LongType()),
    ]
)


def weather_versions(responses: DataFrame) -> DataFrame:
    """Every value the service has given for a day's measure, and from when until when it held.

    A value holds from its first answer until one with another value, so an old report can be
    rebuilt by the values known then. Answers without a real value change nothing. The window of a
    day's measure holds the answers that cover the day.
    """
    rows = unpack_daily(responses, carry=("fetched_at",))
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES]))
    given = rows.select(*DAILY_WEATHER_KEY, "fetched_at", "response_id", values.alias("_given"))
    key = [*DAILY_WEATHER_KEY, "measure"]
    real_values = given.select("*", "_given.*").where(F.col("value").isNotNull())
    last = real_values.groupBy(*key, "fetched_at").agg(F.max_by("value", "response_id").alias("value"))
    in_order = Window.partitionBy(*key).orderBy("fetched_at")
    before = F.lag("value").over(in_order)
    changes = last.withColumn("_new", before.isNull() | (before != F.col("value"))).where("_new")
    return changes.select(*key, "value", F.col("fetched_at").alias("known_from"), F.lead("fetched_at").over(in_order).alias("known_to"))


# Reference SQL (DuckDB dialect) stating what each report returns.

WARM_SPELLS_SQL = """
SELECT location_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days, max(peak) AS peak_temperature
FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY date) AS INTEGER) AS run
      FROM (SELECT location_id, date, max(temperature_2m_max) AS peak FROM daily_weather
            WHERE temperature_2m_max >= 20 AND NOT isnan(temperature_2m_max) GROUP BY ALL) AS d) AS r
GROUP BY location_id, run
"""

_MONTHS_SQL = (
    "['января','февраля','марта','апреля','мая','июня','июля','августа','сентября',"
    "'октября','ноября','декабря']"
)

REPORT_HISTORY_SQL = f"""
WITH d AS (SELECT location_id, date, bool_or(coalesce(weather_code IN (0, 1), false)) AS sunny,
                  max(CASE WHEN NOT isnan(temperature_2m_max) THEN temperature_2m_max END) AS tmax
           FROM daily_weather GROUP BY ALL),
p AS (SELECT a.location_id, a.date AS as_of, b.date, b.sunny, b.tmax,
             row_number() OVER (PARTITION BY a.location_id, a.date ORDER BY b.tmax DESC NULLS LAST, b.date) AS position
      FROM d AS a JOIN d AS b ON a.location_id = b.location_id
       AND b.date BETWEEN a.date - INTERVAL 2 MONTH AND a.date)
SELECT location_id, as_of, count_if(sunny)::BIGINT AS sunny_days, count(*) FILTER (tmax >= 20) AS warm_days,
       coalesce(string_agg(day(date) || ' ' || {_MONTHS_SQL}[month(date)] || ' ' || year(date), ', ' ORDER BY position)
                FILTER (position <= 3 AND tmax IS NOT NULL), '') AS extreme_days
FROM p GROUP BY location_id, as_of
"""

_CALENDAR_SQL = """
SELECT location_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
FROM daily_weather GROUP BY location_id
"""

MEASURE_GAPS_SQL = f"""
SELECT c.location_id, c.date, count(w.date) > 0 AS has_row
FROM ({_CALENDAR_SQL}) AS c LEFT JOIN daily_weather AS w ON w.location_id = c.location_id AND w.date = c.date
GROUP BY ALL HAVING count(*) FILTER (NOT isnan(w.temperature_2m_max)) = 0
"""

GAP_REQUESTS_SQL = f"""
WITH gaps AS (
  SELECT c.location_id, c.date
  FROM ({_CALENDAR_SQL}) AS c LEFT JOIN daily_weather AS w ON w.location_id = c.location_id AND w.date = c.date
  GROUP BY ALL HAVING least({", ".join(f"count(*) FILTER (NOT isnan(CAST(w.{m} AS DOUBLE)))" for m in MEASURES)}) = 0),
runs AS (SELECT location_id, min(date) AS start_date, max(date) AS end_date
         FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY date) AS INTEGER) AS run FROM gaps)
         GROUP BY location_id, run),
places AS (SELECT * FROM weather_requests
           QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT location_id, p.latitude, p.longitude, r.start_date, r.end_date,
       [{", ".join(f"'{m}'" for m in MEASURES)}] AS daily, 'ms' AS wind_speed_unit, p.timezone
FROM runs AS r JOIN places AS p USING (location_id)
"""

REVISIONS_SQL = f"""
WITH new AS ({newest_daily_rows_sql("weather_responses")}),
pairs AS ({" UNION ALL ".join(
    f"SELECT s.location_id, '{m}' AS measure, "
    f"CASE WHEN NOT isnan(s.{m}::DOUBLE) THEN s.{m}::DOUBLE END AS o, CASE WHEN NOT isnan(n.{m}::DOUBLE) THEN n.{m}::DOUBLE END AS n "
    "FROM daily_weather AS s JOIN new AS n ON s.location_id = n.location_id AND s.date = n.date"
    for m in MEASURES
)})
SELECT location_id, measure, count(o + n) AS compared, count(*) FILTER (o <> n) AS changed,
       count_if(o IS NOT NULL AND n IS NULL)::BIGINT AS lost, count_if(o IS NULL AND n IS NOT NULL)::BIGINT AS gained,
       avg(abs(n - o)) FILTER (measure <> 'weather_code') AS mean_change,
       max(abs(n - o)) FILTER (measure <> 'weather_code') AS largest_change
FROM pairs GROUP BY location_id, measure
"""

VERSIONS_SQL = f"""
WITH given AS (SELECT location_id, date, fetched_at, response_id, unnest({MEASURES}) AS measure,
                      unnest([{", ".join(f"CAST({m} AS DOUBLE)" for m in MEASURES)}]) AS value
               FROM ({unpacked_sql("weather_responses")}) AS u),
last AS (SELECT * FROM given WHERE value IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY location_id, date, measure, fetched_at ORDER BY response_id DESC) = 1),
changed AS (SELECT *, lag(value) OVER (PARTITION BY location_id, date, measure ORDER BY fetched_at) AS before FROM last)
SELECT location_id, date, measure, value, fetched_at AS known_from,
       lead(fetched_at) OVER (PARTITION BY location_id, date, measure ORDER BY fetched_at) AS known_to
FROM changed WHERE before IS NULL OR before <> value
"""
