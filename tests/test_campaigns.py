"""Campaign reports on hand-built rows: ties, NULL measures, NULL keys, exact money."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.plans import campaigns
from daybook.schemas import AD_STATS

D = dt.date
TS = dt.datetime(2024, 3, 1, 12, 0)


def ads(spark, rows):
    return spark.createDataFrame(
        [(d, c, dev, clicks, None if cost is None else Decimal(cost), TS) for d, c, dev, clicks, cost in rows],
        AD_STATS,
    )


# Made-up ad statistics with ties, a NULL device and a NULL click count.
EDGE = [
    (D(2023, 1, 15), 1, "DESKTOP", 4, "1.00"),
    (D(2024, 1, 1), 1, "DESKTOP", 6, "10.10"),
    (D(2024, 1, 1), 1, "MOBILE", 4, "0.20"),
    (D(2024, 1, 31), 2, "MOBILE", 10, "10.30"),
    (D(2024, 1, 31), 3, None, 7, "2.00"),
    (D(2024, 2, 29), 1, "DESKTOP", 5, "3.00"),
    (D(2024, 2, 29), 2, "TABLET", None, "9.00"),
]


@pytest.fixture()
def edge(spark):
    return ads(spark, EDGE)


def test_daily_totals_merge_devices_and_sort(edge):
    rows = campaigns.campaign_daily_totals(edge).collect()
    assert len(rows) == 6
    assert rows[1].asDict() == {
        "date": D(2024, 1, 1), "campaign_id": 1, "total_clicks": 10, "total_cost": Decimal("10.30")
    }
    assert [(r.date, r.campaign_id) for r in rows] == sorted((r.date, r.campaign_id) for r in rows)
    assert str(edge.schema["cost"].dataType) == "DecimalType(18,2)"
    assert campaigns.campaign_daily_totals(edge).schema["total_cost"].dataType.precision == 28


def test_top_by_clicks_keeps_ties_and_null_leads(edge):
    rows = [tuple(r) for r in campaigns.monthly_top_campaign_by_clicks(edge).collect()]
    assert rows == [(2023, 1, 1, 4), (2024, 1, 1, 10), (2024, 1, 2, 10), (2024, 2, 2, None)]


def test_top_by_clicks_nulls_last_option(edge):
    rows = [tuple(r) for r in campaigns.monthly_top_campaign_by_clicks(edge, nulls_first=False).collect()]
    assert rows[-1] == (2024, 2, 1, 5)


def test_top_by_cost_ties_on_exact_sum(edge):
    rows = [tuple(r) for r in campaigns.monthly_top_campaign_by_cost(edge).collect()]
    assert rows == [
        (2023, 1, 1, Decimal("1.00")),
        (2024, 1, 1, Decimal("10.30")),
        (2024, 1, 2, Decimal("10.30")),
        (2024, 2, 2, Decimal("9.00")),
    ]


def test_device_clicks_long_form(edge):
    rows = [tuple(r) for r in campaigns.campaign_device_clicks(edge).collect()]
    assert rows == [(1, "DESKTOP", 15), (1, "MOBILE", 4), (2, "MOBILE", 10), (2, "TABLET", None), (3, None, 7)]


def test_rank_and_dense_rank_differ_after_ties(edge):
    click = {(r.year, r.month, r.campaign_id): r.click_rank for r in campaigns.monthly_campaign_click_rank(edge).collect()}
    cost = {(r.year, r.month, r.campaign_id): r.cost_rank for r in campaigns.monthly_campaign_cost_dense_rank(edge).collect()}
    assert click[(2024, 1, 3)] == 3
    assert cost[(2024, 1, 3)] == 2
    assert click[(2024, 2, 2)] == 1 and click[(2024, 2, 1)] == 2


def test_null_date_and_campaign_form_groups(spark):
    df = ads(spark, [(None, None, "MOBILE", 1, "1.00"), (None, None, "MOBILE", 2, "2.00"), (None, 5, "MOBILE", 3, None)])
    rows = {(r.year, r.month, r.campaign_id): (r.total_clicks, r.total_cost) for r in campaigns.monthly_campaign_totals(df).collect()}
    assert rows == {(None, None, None): (3, Decimal("3.00")), (None, None, 5): (3, None)}
    top = [tuple(r) for r in campaigns.monthly_top_campaign_by_cost(df).collect()]
    assert top == [(None, None, 5, None)]


def test_device_spelling_is_kept(spark):
    df = ads(spark, [(D(2024, 1, 1), 1, "MOBILE", 1, "1"), (D(2024, 1, 1), 1, "mobile", 1, "1"), (D(2024, 1, 1), 1, " MOBILE", 1, "1")])
    assert campaigns.campaign_device_clicks(df).count() == 3


def test_all_null_campaigns_tie_for_the_lead(spark):
    df = ads(spark, [(D(2024, 5, 1), 1, "MOBILE", None, None), (D(2024, 5, 2), 2, "MOBILE", None, None), (D(2024, 5, 3), 3, "MOBILE", 9, "9")])
    rows = [tuple(r) for r in campaigns.monthly_top_campaign_by_clicks(df).collect()]
    assert rows == [(2024, 5, 1, None), (2024, 5, 2, None)]


row = st.tuples(
    st.sampled_from([D(2024, 1, 1), D(2024, 1, 2), D(2024, 2, 1), None]),
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from(["MOBILE", "DESKTOP", None]),
    st.one_of(st.none(), st.integers(0, 50)),
    st.one_of(st.none(), st.decimals("0", "100", places=2).map(str)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(row, min_size=1, max_size=30), st.integers(1, 5))
def test_totals_ignore_partitioning_and_keep_sums(spark, rows, parts):
    df = ads(spark, rows)
    base = sorted(map(tuple, campaigns.campaign_daily_totals(df, ordered=False).collect()), key=repr)
    split = sorted(map(tuple, campaigns.campaign_daily_totals(df.repartition(parts), ordered=False).collect()), key=repr)
    assert base == split
    clicks = [r[3] for r in rows if r[3] is not None]
    out = [r[2] for r in base if r[2] is not None]
    assert sum(out) == sum(clicks)
    by_clicks = {(r.year, r.month) for r in campaigns.monthly_top_campaign_by_clicks(df).collect()}
    months = {(None, None) if r[0] is None else (r[0].year, r[0].month) for r in rows}
    assert by_clicks == months


def test_latest_report_line_and_lateness(spark):
    t = dt.datetime(2024, 3, 1, 8, 0)
    rows = [
        (D(2024, 2, 20), 1, "MOBILE", 5, Decimal("1.00"), t),
        (D(2024, 2, 20), 1, "MOBILE", 5, Decimal("1.00"), t),
        (D(2024, 2, 20), 1, "MOBILE", 7, Decimal("2.00"), t + dt.timedelta(days=2)),
        (D(2024, 2, 29), 2, None, None, None, t),
        (None, 3, "TABLET", 1, Decimal("1.00"), t),
    ]
    df = spark.createDataFrame(rows, AD_STATS)
    latest = {(r.date, r.campaign_id, r.device): (r.clicks, r.cost, r.deliveries) for r in campaigns.ad_report_lines_latest(df).collect()}
    assert latest[(D(2024, 2, 20), 1, "MOBILE")] == (7, Decimal("2.00"), 3)
    assert latest[(D(2024, 2, 29), 2, None)] == (None, None, 1)
    late = {r.arrival_date: (r.rows, r.late_rows, r.max_delay_days) for r in campaigns.ad_arrival_lateness(df).collect()}
    assert late == {D(2024, 3, 1): (4, 2, 10), D(2024, 3, 3): (1, 1, 12)}


group_row = st.tuples(
    st.sampled_from([2023, 2024, None]),
    st.sampled_from([1, 2]),
    st.one_of(st.none(), st.integers(0, 6), st.integers(0, 10**6)),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(group_row, min_size=1, max_size=60), st.booleans())
def test_rank_by_range_equals_window_rank(spark, rows, dense):
    from daybook.operators.ranges import ranked_by_range
    from daybook.operators.relational import rank_within

    df = spark.createDataFrame([(y, m, i, v) for i, (y, m, v) in enumerate(rows)], "year int, month int, campaign_id long, total long")
    plain = sorted(map(tuple, rank_within(df, ["year", "month"], "total", "r", dense=dense).collect()), key=repr)
    split = sorted(map(tuple, ranked_by_range(df, ["year", "month"], "total", "r", dense=dense).collect()), key=repr)
    assert plain == split


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.one_of(st.none(), st.integers(-500, 500), st.integers(0, 10**9))), max_size=40))
def test_cost_concentration_equals_running_sums(spark, rows):
    from daybook.operators.ranges import fewest_reaching

    df = spark.createDataFrame([(g, None if c is None else Decimal(c) / 100) for g, c in rows], "g int, cost decimal(28,2)")
    expected = set()
    for group in {g for g, _ in rows}:
        costs = sorted((c for g, c in rows if g == group and c is not None), reverse=True)
        fewest = next((n for n in range(1, len(costs) + 1) if 5 * sum(costs[:n]) >= 4 * sum(costs)), None)
        expected.add((group, len(costs), Decimal(sum(costs)) / 100 if costs else None, fewest))
    assert {tuple(r) for r in fewest_reaching(df, ["g"], "cost", 4, 5).collect()} == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(row, min_size=1, max_size=30))
def test_device_clicks_keep_total_and_leaders_agree(spark, rows):
    df = ads(spark, rows)
    device_total = sum(r.total_clicks or 0 for r in campaigns.campaign_device_clicks(df).collect())
    assert device_total == sum(r[3] for r in rows if r[3] is not None)
    from daybook.operators.relational import leaders

    totals = campaigns.monthly_campaign_totals(df)
    by_rank = {tuple(r)[:3] for r in leaders(totals, ["year", "month"], "total_cost").collect()}
    by_dense = {tuple(r)[:3] for r in leaders(totals, ["year", "month"], "total_cost", dense=True).collect()}
    assert by_rank == by_dense


def test_cost_per_click_is_null_without_clicks(edge):
    rows = {(r.year, r.month, r.campaign_id): r.cost_per_click for r in campaigns.monthly_campaign_cost_per_click(edge).collect()}
    assert rows[(2024, 1, 1)] == pytest.approx(10.30 / 10)
    assert rows[(2024, 2, 2)] is None
