"""Weather requests and the packed answers of the weather service.

An answer carries a half-open time axis ``[time_start, time_end)`` with a fixed step and one
float array per requested variable, in the order the request named them. Unpacking turns it
into one typed row per local calendar day. Everything here is built from Spark's array,
generator and higher-order functions, so no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import SECONDS_PER_DAY, local_day, months_before
from daybook.functions.measures import real
from daybook.operators.relational import latest_per_key
from daybook.schemas import DAILY_WEATHER_KEY, MEASURES, REQUEST_CONTENT

KMH_PER_MS = 3.6
RESPONSE_LIFETIME_SECONDS = 3600


def axis_length(time_start: Column, time_end: Column, step: Column) -> Column:
    """Number of instants ``time_start + i * step`` below ``time_end``; 0 for an empty axis.

    NULL when the step is not positive on a non-empty axis, which makes the answer unusable.
    """
    span = time_end - time_start
    return (
        F.when(span <= 0, F.lit(0).cast("long"))
        .when(step > 0, F.ceil(span / step).cast("long"))
    )


def _axis(df: DataFrame) -> Column:
    return axis_length(F.col("time_start"), F.col("time_end"), F.col("interval_seconds"))


def length(array: Column) -> Column:
    """Number of elements, NULL for a NULL array whatever the session's ANSI setting."""
    return F.when(array.isNotNull(), F.size(array))


def usable(axis: Column) -> Column:
    """An answer is usable when it has one array per name and each array spans the axis."""
    return F.coalesce(
        (length(F.col("variables")) == length(F.col("daily")))
        & F.forall("variables", lambda a: length(a) == axis),
        F.lit(False),
    )


def ragged_responses(responses: DataFrame) -> DataFrame:
    """Answers whose arrays disagree with their names or their time axis (empty ones agree)."""
    axis = _axis(responses)
    lengths = F.transform("variables", length)
    return responses.where(~usable(axis)).select(
        "response_id",
        "request_id",
        axis.alias("axis_length"),
        length(F.col("daily")).alias("names"),
        length(F.col("variables")).alias("arrays"),
        F.array_min(lengths).alias("min_length"),
        F.array_max(lengths).alias("max_length"),
    )


def _measure_array(name: str) -> Column:
    # 1-based position of the name in ``daily``; 0 when the request did not ask for it, in
    # which case ``get`` at index -1 yields NULL and so does every value of that measure.
    pos = F.array_position("daily", F.lit(name)).cast("int")
    return F.get(F.col("variables"), pos - 1)


def _typed(name: str, value: Column, unit: Column) -> Column:
    widened = real(value.cast("double"))
    if name == "weather_code":
        return widened.cast("int").alias(name)
    if name == "wind_speed_10m_max":
        return F.when(unit == "kmh", widened / F.lit(KMH_PER_MS)).otherwise(widened).alias(name)
    return widened.alias(name)


def unpack_daily(
    responses: DataFrame, carry: tuple[str, ...] = (), day: str = "local"
) -> DataFrame:
    """One row per usable answer and axis instant, with the measures typed and in m/s.

    ``date`` is the local day of the instant under the answer's UTC offset (``day='local'``),
    or its UTC day (``day='utc'``), which for zones east of UTC is the day before. A measure the
    request did not name is NULL, NaN becomes NULL, wind asked in km/h is divided by 3.6.
    ``carry`` names extra answer columns to keep (e.g. ``fetched_at``).

    Each usable answer picks its six arrays by name once, then ``posexplode`` walks the axis
    positions and every output row reads its values by position. The generator stays inside
    whole-stage code generation and the arrays are referenced, not copied, per output row.
    """
    axis = _axis(responses)
    picked = responses.where(usable(axis) & (axis > 0)).select(
        "response_id",
        "location_id",
        "wind_speed_unit",
        "time_start",
        "interval_seconds",
        "utc_offset_seconds",
        *carry,
        *[_measure_array(m).alias(f"_values_{m}") for m in MEASURES],
        F.posexplode(F.sequence(F.lit(0).cast("long"), axis - 1)).alias("_pos", "_step"),
    )
    instant = F.col("time_start") + F.col("_step") * F.col("interval_seconds")
    unit = F.col("wind_speed_unit")
    if day not in ("local", "utc"):
        raise ValueError(f"day must be 'local' or 'utc', not {day!r}")
    offset = F.col("utc_offset_seconds") if day == "local" else F.lit(0)
    return picked.select(
        "response_id",
        "location_id",
        local_day(instant, offset).alias("date"),
        *[_typed(m, F.get(F.col(f"_values_{m}"), F.col("_pos")), unit) for m in MEASURES],
        *carry,
    )


def unpack_daily_series(responses: DataFrame, day: str = "local") -> DataFrame:
    """The typed daily rows of every usable answer, keyed by (response_id, date)."""
    return unpack_daily(responses, day=day)


PROVENANCE = ["fetched_at", "response_id"]


def newest_daily_rows(responses: DataFrame, keep_provenance: bool = False) -> DataFrame:
    """One row per (location_id, date) covered by a usable answer.

    The row comes from the covering answer with the greatest ``fetched_at``, then the greatest
    ``response_id``. The choice is one aggregate that keeps, per key, the max of
    (fetched_at, response_id, measures...), so it combines map-side before the shuffle.
    ``keep_provenance`` keeps ``fetched_at`` and ``response_id`` of the chosen answer.
    """
    rows = unpack_daily(responses, carry=("fetched_at",))
    latest = latest_per_key(rows, DAILY_WEATHER_KEY, PROVENANCE, MEASURES)
    return latest.select(*DAILY_WEATHER_KEY, *MEASURES, *(PROVENANCE if keep_provenance else []))


def latest_response_per_request(responses: DataFrame) -> DataFrame:
    """The newest answer of every request: greatest fetched_at, then greatest response_id."""
    return latest_per_key(responses, ["request_id"], ["fetched_at", "response_id"], []).select(
        "request_id", "response_id", "fetched_at"
    )


LOCATION_METADATA_COLUMNS = [
    "response_latitude",
    "response_longitude",
    "elevation",
    "response_timezone",
    "timezone_abbreviation",
    "utc_offset_seconds",
]


def location_metadata(responses: DataFrame) -> DataFrame:
    """Per location, the point, elevation and zone of its newest answer."""
    latest = latest_per_key(
        responses, ["location_id"], ["fetched_at", "response_id"], LOCATION_METADATA_COLUMNS
    )
    return latest.select("location_id", *LOCATION_METADATA_COLUMNS, "fetched_at")


def requests_needing_refresh(
    requests: DataFrame,
    responses: DataFrame,
    lifetime_seconds: int = RESPONSE_LIFETIME_SECONDS,
) -> DataFrame:
    """Requests that no stored answer can serve, so they must be fetched.

    An answer serves a request when every content column (point, range, names in order, unit,
    zone) is equal, whatever the request id, and ``0 <= requested_at - fetched_at < lifetime``.

    Time is cut into ``lifetime``-long buckets. For a request in bucket b, an answer of bucket
    b serves it if fetched no later than the request, so the earliest such answer decides; an
    answer of bucket b-1 serves it if fetched less than ``lifetime`` before, so the latest one
    decides; older buckets never serve. The answers are therefore reduced to
    (earliest, latest) per content and bucket by an aggregate that combines map-side, and each
    request looks up its one summary row with an equi-join. Work is linear in requests plus
    answers, with no pairwise comparison however many answers share a content.
    """
    life = F.lit(lifetime_seconds)
    content_known = F.lit(True)
    for c in REQUEST_CONTENT:
        content_known = content_known & F.col(c).isNotNull()
    per_bucket = (
        responses.where(F.col("fetched_at").isNotNull() & content_known)
        .groupBy(*REQUEST_CONTENT, F.floor(F.col("fetched_at") / life).alias("_bucket"))
        .agg(F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last"))
    )
    none = F.lit(None).cast("long")
    summary = (
        per_bucket.select(*REQUEST_CONTENT, "_bucket", "_first", none.alias("_previous_last"))
        .unionByName(
            per_bucket.select(
                *REQUEST_CONTENT,
                (F.col("_bucket") + 1).alias("_bucket"),
                none.alias("_first"),
                F.col("_last").alias("_previous_last"),
            )
        )
        .groupBy(*REQUEST_CONTENT, "_bucket")
        .agg(F.min("_first").alias("_first"), F.max("_previous_last").alias("_previous_last"))
    )
    t = F.unix_seconds("requested_at")
    asked = requests.select(
        "request_id",
        "requested_at",
        *REQUEST_CONTENT,
        t.alias("_t"),
        F.floor(t / life).alias("_bucket"),
    )
    joined = asked.join(summary, [*REQUEST_CONTENT, "_bucket"], "left")
    served = (F.col("_first") <= F.col("_t")) | (F.col("_previous_last") > F.col("_t") - life)
    return joined.where(~F.coalesce(served, F.lit(False))).select("request_id", "requested_at")


def covered_runs(responses: DataFrame) -> DataFrame:
    """The distinct unbroken runs of local days, ``first`` to ``last``, that usable answers cover.

    With steps of a day or less an answer covers one run; with longer ones each instant is a run.
    """
    axis = _axis(responses)

    def day(step: Column) -> Column:
        return local_day(F.col("time_start") + step * F.col("interval_seconds"), F.col("utc_offset_seconds"))

    zero = F.lit(0).cast("long")
    whole = F.array(F.struct(day(zero).alias("first"), day(axis - 1).alias("last")))
    single = F.transform(F.sequence(zero, axis - 1), lambda i: F.struct(day(i).alias("first"), day(i).alias("last")))
    runs = F.when(F.col("interval_seconds") <= SECONDS_PER_DAY, whole).otherwise(single)
    usable_answers = responses.where(usable(axis) & (axis > 0))
    return usable_answers.select("request_id", F.inline(runs)).where("first IS NOT NULL").distinct()


def weather_request_coverage(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per request: days asked for, answers stored, usable answers, requested days covered.

    ``requested_days`` counts start_date..end_date (0 when reversed). ``usable_answers`` counts
    answers that unpack into rows. ``covered_days`` counts requested dates that some usable
    answer of the request covers, by local day; ``missing_days`` is the rest. Days are counted
    from the unbroken runs that answers cover, without a row for each day.
    """
    axis = _axis(responses)
    answers = responses.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_if(usable(axis) & (axis > 0)).alias("usable_answers"),
    )
    asked = requests.groupBy("request_id", "start_date", "end_date").agg(F.count(F.lit(1)).alias("_times"))
    first, last = F.greatest("first", "start_date"), F.least("last", "end_date")
    earlier = Window.partitionBy("request_id", "start_date", "end_date").orderBy("_first", "_last")
    # Of each run, only the days after all earlier runs are new.
    counted = F.max("_last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    new = F.datediff("_last", F.greatest("_first", F.date_add(counted, 1))) + 1
    days = (
        covered_runs(responses)
        .join(asked, "request_id")
        .where((F.col("first") <= F.col("end_date")) & (F.col("last") >= F.col("start_date")) & (F.col("start_date") <= F.col("end_date")))
        .select("request_id", "start_date", "end_date", "_times", first.alias("_first"), last.alias("_last"))
        .withColumn("_new", F.greatest(new, F.lit(0)))
        .groupBy("request_id")
        .agg(F.sum(F.col("_new") * F.col("_times")).alias("covered_days"))
    )
    requested = F.greatest(F.datediff("end_date", "start_date") + 1, F.lit(0))
    return (
        requests.select("request_id", "location_id", requested.alias("requested_days"))
        .join(answers, "request_id", "left")
        .join(days, "request_id", "left")
        .select(
            "request_id",
            "location_id",
            "requested_days",
            F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers"),
            F.coalesce("usable_answers", F.lit(0)).cast("bigint").alias("usable_answers"),
            F.coalesce("covered_days", F.lit(0)).cast("bigint").alias("covered_days"),
            (F.col("requested_days") - F.coalesce("covered_days", F.lit(0)))
            .cast("bigint")
            .alias("missing_days"),
        )
    )


TRAILING_MONTHS = 2


def build_trailing_requests(
    requests: DataFrame, as_of: dt.date, months: int = TRAILING_MONTHS, unit: str = "ms"
) -> DataFrame:
    """One request per known location for the ``months`` calendar months up to ``as_of``.

    The point and zone come from the location's newest request (greatest requested_at, then
    greatest request_id); the six measures are asked for in the stored table's order.
    """
    latest = latest_per_key(
        requests,
        ["location_id"],
        ["requested_at", "request_id"],
        ["latitude", "longitude", "timezone"],
    )
    return latest.select(
        "location_id",
        "latitude",
        "longitude",
        months_before(as_of, months).alias("start_date"),
        F.lit(as_of).alias("end_date"),
        F.array(*[F.lit(m) for m in MEASURES]).alias("daily"),
        F.lit(unit).alias("wind_speed_unit"),
        "timezone",
    )


# Reference SQL (DuckDB dialect) stating what each step returns.

_AXIS_SQL = (
    "CASE WHEN time_end <= time_start THEN 0 "
    "WHEN interval_seconds > 0 THEN CAST(ceil((time_end - time_start) / interval_seconds) AS BIGINT) END"
)

_USABLE_SQL = (
    f"coalesce(len(variables) = len(daily) AND "
    f"list_bool_and(list_transform(variables, lambda a: len(a) = {_AXIS_SQL})), false)"
)

RAGGED_RESPONSES_SQL = f"""
SELECT response_id, request_id, {_AXIS_SQL} AS axis_length,
       CAST(len(daily) AS INTEGER) AS names, CAST(len(variables) AS INTEGER) AS arrays,
       CAST(list_min(list_transform(variables, lambda a: len(a))) AS INTEGER) AS min_length,
       CAST(list_max(list_transform(variables, lambda a: len(a))) AS INTEGER) AS max_length
FROM weather_responses
WHERE NOT (CASE WHEN len(variables) = 0 THEN len(daily) = 0 ELSE {_USABLE_SQL} END)
"""


def _value_sql(name: str) -> str:
    v = f"CAST(variables[list_position(daily, '{name}')][i + 1] AS DOUBLE)"
    real_v = f"(CASE WHEN NOT isnan({v}) THEN {v} END)"
    if name == "weather_code":
        return f"CAST({real_v} AS INTEGER) AS {name}"
    if name == "wind_speed_10m_max":
        return f"(CASE WHEN wind_speed_unit = 'kmh' THEN {real_v} / 3.6 ELSE {real_v} END) AS {name}"
    return f"{real_v} AS {name}"


UNPACKED_WITH_FETCH_SQL_TEMPLATE = """
SELECT response_id, location_id,
       DATE '1970-01-01'
         + CAST(floor((time_start + i * interval_seconds + utc_offset_seconds) / 86400) AS INTEGER)
         AS date,
       {values}, fetched_at
FROM (SELECT *, unnest(range(CAST({axis} AS BIGINT))) AS i FROM {source}
      WHERE {usable} AND {axis} > 0) AS r
"""


def unpacked_sql(source: str) -> str:
    """DuckDB SQL unpacking the answers in ``source`` (a table name or parenthesised query)."""
    return UNPACKED_WITH_FETCH_SQL_TEMPLATE.format(
        values=", ".join(_value_sql(m) for m in MEASURES),
        axis=_AXIS_SQL,
        usable=_USABLE_SQL,
        source=source,
    )


UNPACK_DAILY_SERIES_SQL = f"""
SELECT response_id, location_id, date, {", ".join(MEASURES)}
FROM ({unpacked_sql("weather_responses")}) AS u
"""


def newest_daily_rows_sql(source: str) -> str:
    """DuckDB SQL for ``newest_daily_rows`` over the answers in ``source``."""
    return f"""
SELECT location_id, date, {", ".join(MEASURES)} FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id, date
                               ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM ({unpacked_sql(source)}) AS u) AS r
WHERE rn = 1
"""


LATEST_RESPONSE_PER_REQUEST_SQL = """
SELECT request_id, response_id, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM weather_responses) AS r
WHERE rn = 1
"""

LOCATION_METADATA_SQL = f"""
SELECT location_id, {", ".join(LOCATION_METADATA_COLUMNS)}, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM weather_responses) AS r
WHERE rn = 1
"""

REQUESTS_NEEDING_REFRESH_SQL = f"""
SELECT q.request_id, q.requested_at FROM weather_requests AS q
WHERE NOT EXISTS (
  SELECT 1 FROM weather_responses AS r
  WHERE {" AND ".join(f"r.{c} = q.{c}" for c in REQUEST_CONTENT)}
    AND CAST(floor(epoch(q.requested_at)) AS BIGINT) - r.fetched_at >= 0
    AND CAST(floor(epoch(q.requested_at)) AS BIGINT) - r.fetched_at < 3600)
"""

BUILD_TRAILING_REQUESTS_SQL = """
SELECT location_id, latitude, longitude, DATE '2024-02-29' AS start_date, DATE '2024-04-30' AS end_date,
       ['weather_code', 'temperature_2m_max', 'temperature_2m_min', 'apparent_temperature_max',
        'apparent_temperature_min', 'wind_speed_10m_max'] AS daily,
       'ms' AS wind_speed_unit, timezone
FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY requested_at DESC, request_id DESC) AS rn
      FROM weather_requests) AS r
WHERE rn = 1
"""

WEATHER_REQUEST_COVERAGE_SQL = f"""
WITH u AS ({unpacked_sql("weather_responses")}),
covered AS (SELECT DISTINCT r.request_id, u.date FROM u JOIN weather_responses AS r USING (response_id)),
asked AS (SELECT request_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date
          FROM weather_requests WHERE start_date <= end_date),
days AS (SELECT a.request_id, count(c.date) AS covered_days
         FROM asked AS a LEFT JOIN covered AS c ON a.request_id = c.request_id AND a.date = c.date
         GROUP BY a.request_id),
answers AS (SELECT request_id, count(*) AS answers,
                   count_if({_USABLE_SQL} AND {_AXIS_SQL} > 0) AS usable_answers
            FROM weather_responses GROUP BY request_id)
SELECT q.request_id, q.location_id,
       CAST(greatest(q.end_date - q.start_date + 1, 0) AS INTEGER) AS requested_days,
       CAST(coalesce(a.answers, 0) AS BIGINT) AS answers,
       CAST(coalesce(a.usable_answers, 0) AS BIGINT) AS usable_answers,
       CAST(coalesce(d.covered_days, 0) AS BIGINT) AS covered_days,
       CAST(greatest(q.end_date - q.start_date + 1, 0) - coalesce(d.covered_days, 0) AS BIGINT)
         AS missing_days
FROM weather_requests AS q
LEFT JOIN answers AS a USING (request_id)
LEFT JOIN days AS d USING (request_id)
"""
