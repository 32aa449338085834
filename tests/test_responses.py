"""Unpacking packed answers, spotting ragged ones, and deciding which requests to fetch."""

import datetime as dt
import math

import numpy as np

from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.plans import responses
from daybook.schemas import MEASURES, WEATHER_REQUESTS, WEATHER_RESPONSES

D = dt.date
START = 1725310800  # 2024-09-02 21:00 UTC, local midnight at UTC+3
DAY = 86400


# Made-up weather-service answers for the tests; some are deliberately ragged.
def answer(response_id=1, request_id=10, daily=MEASURES, variables=None, start=START, days=3,
           unit="ms", fetched_at=1_000_000, offset=10800, location_id=5):
    if variables is None:
        variables = [[float(i + k) for i in range(days)] for k in range(len(daily))]
    return (
        response_id, request_id, location_id, 59.9, 30.3, D(2024, 9, 3), D(2024, 9, 5), list(daily),
        unit, "Europe/Moscow", 59.94, 30.31, 5.0, "Europe/Moscow", "MSK", offset,
        start, start + days * DAY, DAY, variables, fetched_at,
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, WEATHER_RESPONSES)


def test_local_days_and_values(spark):
    rows = responses.unpack_daily_series(frame(spark, [answer()])).orderBy("date").collect()
    assert [r.date for r in rows] == [D(2024, 9, 3), D(2024, 9, 4), D(2024, 9, 5)]
    assert [r.weather_code for r in rows] == [0, 1, 2]
    assert rows[0].wind_speed_10m_max == 5.0


def test_utc_day_mode_gives_the_day_before_east_of_utc(spark):
    rows = responses.unpack_daily_series(frame(spark, [answer()]), day="utc").orderBy("date").collect()
    assert [r.date for r in rows] == [D(2024, 9, 2), D(2024, 9, 3), D(2024, 9, 4)]
    same = responses.unpack_daily_series(frame(spark, [answer(offset=0)])).orderBy("date").collect()
    assert [r.date for r in same] == [D(2024, 9, 2), D(2024, 9, 3), D(2024, 9, 4)]


def test_nan_becomes_null_and_float_widens(spark):
    vals = [[0.0, math.nan, 1.0]] + [[20.1, math.nan, 3.0]] * 5
    rows = responses.unpack_daily_series(frame(spark, [answer(variables=vals)])).orderBy("date").collect()
    assert rows[1].weather_code is None and rows[1].temperature_2m_max is None
    assert rows[0].temperature_2m_max == 20.100000381469727


def test_kmh_wind_and_missing_and_reordered_names(spark):
    names = ["wind_speed_10m_max", "temperature_2m_max"]
    vals = [[36.0, 18.0, 9.0], [1.0, 2.0, 3.0]]
    rows = responses.unpack_daily_series(frame(spark, [answer(daily=names, variables=vals, unit="kmh")])).orderBy("date").collect()
    assert [r.wind_speed_10m_max for r in rows] == [10.0, 5.0, 2.5]
    assert [r.temperature_2m_max for r in rows] == [1.0, 2.0, 3.0]
    assert all(r.weather_code is None and r.temperature_2m_min is None for r in rows)


def test_ragged_and_empty_answers(spark):
    short = [[1.0, 2.0, 3.0]] * 5 + [[1.0, 2.0]]
    rows = [
        answer(response_id=1),
        answer(response_id=2, variables=short),
        answer(response_id=3, variables=[[1.0, 2.0, 3.0]] * 5),
        answer(response_id=4, days=0, variables=[[]] * 6),
    ]
    df = frame(spark, rows)
    unpacked = responses.unpack_daily_series(df)
    assert {r.response_id for r in unpacked.collect()} == {1}
    ragged = {r.response_id: tuple(r)[2:] for r in responses.ragged_responses(df).collect()}
    assert ragged == {2: (3, 6, 6, 2, 3), 3: (3, 6, 5, 3, 3)}


def test_axis_ends_before_time_end(spark):
    row = list(answer(days=3))
    row[17] = START + 2 * DAY + 1  # time_end just past the third instant's start
    assert responses.unpack_daily_series(frame(spark, [tuple(row)])).count() == 3


def test_newest_answer_wins_per_day(spark):
    old = answer(response_id=1, fetched_at=100, variables=[[1.0, 1.0, 1.0]] * 6)
    new = answer(response_id=2, fetched_at=200, start=START + DAY, days=3, variables=[[2.0, 2.0, 2.0]] * 6)
    tie = answer(response_id=3, fetched_at=200, start=START + 2 * DAY, days=1, variables=[[3.0]] * 6)
    rows = {r.date: r.weather_code for r in responses.newest_daily_rows(frame(spark, [old, new, tie])).collect()}
    assert rows == {D(2024, 9, 3): 1, D(2024, 9, 4): 2, D(2024, 9, 5): 3, D(2024, 9, 6): 2}


def test_latest_response_and_metadata(spark):
    a = answer(response_id=1, fetched_at=100)
    b = answer(response_id=2, fetched_at=300)
    c = answer(response_id=3, fetched_at=300)
    df = frame(spark, [a, b, c])
    assert [tuple(r) for r in responses.latest_response_per_request(df).collect()] == [(10, 3, 300)]
    meta = responses.location_metadata(df).collect()
    assert meta[0].fetched_at == 300 and meta[0].timezone_abbreviation == "MSK"


def request(request_id, requested_at, daily=MEASURES, lat=59.9):
    return (request_id, 5, lat, 30.3, D(2024, 9, 3), D(2024, 9, 5), list(daily), "ms", "Europe/Moscow", requested_at)


def test_refresh_lifetime_boundaries(spark):
    t0 = dt.datetime(2024, 9, 6, 12, 0, 0)
    fetched = int(t0.replace(tzinfo=dt.timezone.utc).timestamp())
    reqs = spark.createDataFrame([
        request(1, t0 + dt.timedelta(seconds=3599)),
        request(2, t0 + dt.timedelta(seconds=3600)),
        request(3, t0 - dt.timedelta(seconds=1)),
        request(4, t0),
        request(5, t0 + dt.timedelta(seconds=10), daily=list(reversed(MEASURES))),
        request(6, t0 + dt.timedelta(seconds=10), lat=60.0),
    ], WEATHER_REQUESTS)
    answers = frame(spark, [answer(request_id=99, fetched_at=fetched)])
    todo = {r.request_id for r in responses.requests_needing_refresh(reqs, answers).collect()}
    assert todo == {2, 3, 5, 6}


def test_refresh_many_answers_per_content(spark):
    t0 = dt.datetime(2024, 9, 6, 12, 0, 0)
    base = int(t0.replace(tzinfo=dt.timezone.utc).timestamp())
    answers = frame(spark, [answer(response_id=i, fetched_at=base - 7200 + 600 * i) for i in range(6)])
    reqs = spark.createDataFrame([request(i, t0 + dt.timedelta(seconds=900 * i)) for i in range(8)], WEATHER_REQUESTS)
    todo = {r.request_id for r in responses.requests_needing_refresh(reqs, answers).collect()}
    # Answers at base-7200 .. base-4200; request i at base + 900 i; served while age < 3600.
    expected = {i for i in range(8) if not any(0 <= base + 900 * i - (base - 7200 + 600 * k) < 3600 for k in range(6))}
    assert todo == expected


def test_trailing_requests_take_newest_point(spark):
    reqs = spark.createDataFrame([
        request(1, dt.datetime(2024, 1, 1), lat=1.0),
        request(2, dt.datetime(2024, 2, 1), lat=2.0),
        request(3, dt.datetime(2024, 2, 1), lat=3.0),
    ], WEATHER_REQUESTS)
    rows = responses.build_trailing_requests(reqs, D(2024, 4, 30)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.latitude, r.start_date, r.end_date, r.daily, r.wind_speed_unit) == (3.0, D(2024, 2, 29), D(2024, 4, 30), MEASURES, "ms")


def test_unpack_stays_in_the_jvm(spark):
    plan = responses.unpack_daily_series(frame(spark, [answer()]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan



@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 1), st.integers(-9000, 9000)), min_size=1, max_size=12),
    st.lists(st.tuples(st.integers(0, 1), st.integers(-9000, 9000)), max_size=12),
    st.sampled_from([1, 600, 3600]),
)
def test_refresh_matches_brute_force(spark, reqs, answers, lifetime):
    base = dt.datetime(2024, 9, 6, 12, 0, 0)
    epoch = int(base.replace(tzinfo=dt.timezone.utc).timestamp())
    lats = [59.9, 61.0]
    req_df = spark.createDataFrame(
        [request(i, base + dt.timedelta(seconds=s), lat=lats[c]) for i, (c, s) in enumerate(reqs)], WEATHER_REQUESTS
    )
    rows = [list(answer(response_id=j, fetched_at=epoch + s)) for j, (c, s) in enumerate(answers)]
    for (c, _), row in zip(answers, rows):
        row[3] = lats[c]
    ans_df = frame(spark, [tuple(r) for r in rows]) if rows else spark.createDataFrame([], WEATHER_RESPONSES)
    got = {r.request_id for r in responses.requests_needing_refresh(req_df, ans_df, lifetime).collect()}
    want = {
        i for i, (c, s) in enumerate(reqs)
        if not any(c == ac and 0 <= s - a_s < lifetime for ac, a_s in answers)
    }
    assert got == want


def test_lengths_do_not_depend_on_ansi_mode(spark):
    df = spark.createDataFrame([([1.0, 2.0],), (None,)], "a array<double>")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert [r[0] for r in df.select(responses.length(df.a)).collect()] == [2, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def brute_unpack(row):
    """Plain-Python unpacking of one answer tuple, for comparison."""
    (rid, _req, loc, *_rest) = row
    daily, unit = row[7], row[8]
    offset, start, end, step, variables = row[15], row[16], row[17], row[18], row[19]
    n = max(0, -(-(end - start) // step)) if end > start else 0
    if len(variables) != len(daily) or any(len(a) != n for a in variables) or n == 0:
        return []
    out = []
    for i in range(n):
        day = dt.date(1970, 1, 1) + dt.timedelta(days=(start + i * step + offset) // DAY)
        values = []
        for m in MEASURES:
            v = None
            if m in daily:
                raw = variables[daily.index(m)][i]
                v = None if math.isnan(raw) else float(np.float32(raw))
            if v is not None and m == "weather_code":
                v = int(v)
            if v is not None and m == "wind_speed_10m_max" and unit == "kmh":
                v = v / 3.6
            values.append(v)
        out.append((rid, loc, day, *values))
    return out


measure_subset = st.lists(st.sampled_from(MEASURES), min_size=1, max_size=6, unique=True)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(
            measure_subset,
            st.integers(0, 4),
            st.integers(-1, 1),
            st.sampled_from(["ms", "kmh"]),
            st.sampled_from([0, 10800, -18000]),
            st.lists(st.one_of(st.just(math.nan), st.integers(0, 40).map(float)), min_size=5, max_size=5),
        ),
        min_size=1,
        max_size=5,
    )
)
def test_unpack_matches_brute_force(spark, answers):
    rows = []
    for k, (names, days, ragged, unit, offset, pool) in enumerate(answers):
        arrays = [[pool[(i + j) % 5] for i in range(days)] for j in range(len(names))]
        if ragged and arrays:
            arrays[0] = arrays[0][:-1] if ragged < 0 else arrays[0] + [1.0]
        rows.append(answer(response_id=k, daily=names, variables=arrays, days=days, unit=unit, offset=offset))
    got = sorted((tuple(r) for r in responses.unpack_daily_series(frame(spark, rows)).collect()), key=repr)
    want = sorted((r for row in rows for r in brute_unpack(row)), key=repr)
    assert got == want


def test_request_coverage(spark):
    reqs = spark.createDataFrame([
        request(10, dt.datetime(2024, 9, 6)),
        request(11, dt.datetime(2024, 9, 6), lat=61.0),
        (12, 5, 59.9, 30.3, D(2024, 9, 5), D(2024, 9, 3), list(MEASURES), "ms", "Europe/Moscow", dt.datetime(2024, 9, 6)),
    ], WEATHER_REQUESTS)
    answers = frame(spark, [
        answer(response_id=1, request_id=10, days=2),
        answer(response_id=2, request_id=10, variables=[[1.0, 2.0]] * 6),
        answer(response_id=3, request_id=11, start=START - DAY, days=2),
    ])
    rows = {r.request_id: tuple(r)[2:] for r in responses.weather_request_coverage(reqs, answers).collect()}
    # request 11 asks for 09-03..09-05; its answer covers 09-02 and 09-03 only.
    assert rows == {10: (3, 2, 1, 2, 1), 11: (3, 1, 1, 1, 2), 12: (0, 0, 0, 0, 0)}


def test_request_coverage_counts_shared_days_once_and_lists_no_days(spark):
    reqs = spark.createDataFrame([
        (10, 5, 59.9, 30.3, D(2024, 9, 3), D(2024, 9, 12), list(MEASURES), "ms", "Europe/Moscow", dt.datetime(2024, 9, 6)),
        (11, 5, 59.9, 30.3, D(2024, 9, 3), D(2024, 9, 12), list(MEASURES), "ms", "Europe/Moscow", dt.datetime(2024, 9, 6)),
    ], WEATHER_REQUESTS)
    step, end = WEATHER_RESPONSES.fieldNames().index("interval_seconds"), WEATHER_RESPONSES.fieldNames().index("time_end")
    every_third = list(answer(response_id=5, request_id=11))
    every_third[step], every_third[end] = 3 * DAY, START + 9 * DAY
    covered = responses.weather_request_coverage(reqs, frame(spark, [
        answer(response_id=1, days=5),
        answer(response_id=2, start=START + DAY, days=2),
        answer(response_id=3, start=START + 4 * DAY, days=2),
        answer(response_id=4, start=START + 8 * DAY, days=9),
        tuple(every_third),
    ]))
    assert {r.request_id: (r.covered_days, r.missing_days) for r in covered.collect()} == {10: (8, 2), 11: (3, 7)}
    # A row for each requested day would make long requests need much memory.
    assert "sequence(start_date" not in covered._jdf.queryExecution().optimizedPlan().toString()
