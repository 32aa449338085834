"""Completing stored daily weather: every calendar day of every place, with missing measures estimated.

An estimate starts from the straight line between the place's nearest real values. How far the day's
other measures are from their own lines tells how far this one should be: maximum, minimum and
apparent temperatures move together. These relations are least-squares fits over the whole table.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.measures import real
from daybook.schemas import DAILY_WEATHER_KEY, MEASURES

ESTIMATED = [m for m in MEASURES if m != "weather_code"]
# Pairs of a measure's daily minimum and maximum.
RANGES = [("temperature_2m_min", "temperature_2m_max"), ("apparent_temperature_min", "apparent_temperature_max")]
# How many days without any relation between measures are added to the observed ones, so that a
# short table gives lines rather than chance relations.
CAUTION_DAYS = 1.0
# How many days one task fills, about: it sorts them several times, each with all its estimates.
TASK_DAYS = 100_000


def every_day(weather: DataFrame) -> DataFrame:
    """One row per location and calendar day of its stored span, with the day's greatest real measures.

    The weather code is the least one. Rows without location or date are left out. Places are dealt
    to as many tasks as their days need, so a longer table makes more tasks, not larger ones.
    """
    known = weather.where(F.col("location_id").isNotNull() & F.col("date").isNotNull())
    span = F.datediff(F.max("date"), F.min("date")) + 1
    spans = known.groupBy("location_id").agg(F.greatest(span, F.count(F.lit(1))).alias("days"))
    tasks = (spans.agg(F.sum("days")).first()[0] or 0) // TASK_DAYS + weather.sparkSession.sparkContext.defaultParallelism
    greatest = [F.max(real(F.col(m).cast("double"))).alias(m) for m in ESTIMATED]
    stored = (
        known.repartition(tasks, "location_id")
        .groupBy(*DAILY_WEATHER_KEY)
        .agg(F.min(real(F.col("weather_code"))).cast("int").alias("weather_code"), *greatest)
    )
    # Days without a row follow the stored day before them.
    following = F.lead("date").over(Window.partitionBy("location_id").orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), "date")
    own = [F.when(F.col("day") == F.col("date"), F.col(m)).alias(m) for m in MEASURES]
    days = stored.withColumn("until", until).withColumn("day", F.explode(F.sequence("date", "until")))
    return days.select("location_id", F.col("day").alias("date"), *own)


def _line(measure: str, overall: float) -> Column:
    """The straight line between the nearest real values before and after a day, without its own.

    At the ends of a place's days it is the nearest value, and ``overall`` where the place has none.
    """
    place = Window.partitionBy("location_id")
    point = F.when(F.col(measure).isNotNull(), F.struct(F.col("date").alias("day"), F.col(measure).alias("value")))
    nearest = F.last(point, ignorenulls=True)
    before = nearest.over(place.orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    # Read backwards too: a frame that reaches to the end would be gone through again for each day.
    after = nearest.over(place.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1))
    share = F.datediff("date", before["day"]) / F.datediff(after["day"], before["day"])
    between = before["value"] + (after["value"] - before["value"]) * share
    return F.coalesce(between, before["value"], after["value"], F.lit(overall))


def _relations(days: DataFrame, measures: list[str]) -> list[list[list[float]]]:
    """Per set of present measures (as bits) and per measure, the weights of all signs in its estimate.

    The signs are each measure's distance from its line, then each line's distance from the average.
    """
    signs = [*[f"off_{m}" for m in measures], *[f"level_{m}" for m in measures]]
    pairs = list(combinations_with_replacement(range(len(signs)), 2))
    whole = days.dropna(subset=measures)
    sums = whole.agg(F.count(F.lit(1)), *[F.sum(F.col(signs[i]) * F.col(signs[j])) for i, j in pairs]).first()
    together = np.zeros((len(signs), len(signs)))
    for (i, j), total in zip(pairs, sums[1:], strict=True):
        together[i, j] = together[j, i] = total or 0.0
    caution = np.diag(np.maximum(np.diag(together) / max(sums[0], 1), 1e-9) * CAUTION_DAYS)
    count, found = len(measures), []
    for present in range(2**count):
        used = [i for i in range(count) if present >> i & 1] + list(range(count, 2 * count))
        weights = np.zeros((count, len(signs)))
        weights[:, used] = np.linalg.solve((together + caution)[np.ix_(used, used)], together[used, :count]).T
        found.append(weights.tolist())
    return found


def filled_weather(weather: DataFrame) -> DataFrame:
    """Every place and day of the stored span with estimates for missing temperatures and wind.

    Real values and weather codes stay as they are. ``estimated`` names the estimated measures. A
    measure without any real value in the table stays NULL. No estimate puts a minimum above its
    maximum or wind below 0. A place's window holds one row per calendar day.
    """
    days = every_day(weather)
    averages = days.agg(*[F.avg(m).alias(m) for m in ESTIMATED]).first().asDict()
    measures = [m for m in ESTIMATED if averages[m] is not None]
    if not measures:
        return days.select(*DAILY_WEATHER_KEY, *MEASURES, F.array().cast("array<string>").alias("estimated"))
    lined = days.select("*", *[_line(m, averages[m]).alias(f"line_{m}") for m in measures])
    off = [(F.col(m) - F.col(f"line_{m}")).alias(f"off_{m}") for m in measures]
    level = [(F.col(f"line_{m}") - F.lit(averages[m])).alias(f"level_{m}") for m in measures]
    signed = lined.select("*", *off, *level)

    present = sum((F.when(F.col(m).isNotNull(), 2**i).otherwise(0) for i, m in enumerate(measures)), F.lit(0))
    # One row per set of present measures, 32 at most.
    relations = weather.sparkSession.createDataFrame(list(enumerate(_relations(signed, measures))), "present int, weights array<array<double>>")
    signs = F.array(*[F.coalesce(f"off_{m}", F.lit(0.0)) for m in measures], *[F.col(f"level_{m}") for m in measures])
    guesses = {}
    for i, m in enumerate(measures):
        change = F.aggregate(F.zip_with(F.col("weights")[i], "signs", lambda w, s: w * s), F.lit(0.0), lambda a, x: a + x)
        guesses[m] = F.coalesce(F.col(m), F.col(f"line_{m}") + change)
    guessed = signed.withColumns({"present": present, "signs": signs}).join(F.broadcast(relations), "present").select(
        *DAILY_WEATHER_KEY,
        "weather_code",
        *[guesses.get(m, F.col(m)).alias(m) for m in ESTIMATED],
        F.array_compact(F.array(*[F.when(F.col(m).isNull(), F.lit(m)) for m in measures])).alias("estimated"),
    )

    def bounded(rows: DataFrame, measure: str, bound: Column) -> DataFrame:
        return rows.withColumn(measure, F.when(F.array_contains("estimated", measure), bound).otherwise(F.col(measure)))

    for low, high in RANGES:
        guessed = bounded(guessed, low, F.least(low, high))
        guessed = bounded(guessed, high, F.greatest(low, high))
    guessed = bounded(guessed, "wind_speed_10m_max", F.greatest("wind_speed_10m_max", F.lit(0.0)))
    return guessed.select(*DAILY_WEATHER_KEY, *MEASURES, "estimated")
