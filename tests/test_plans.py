"""Physical plans: the shapes that keep the reports cheap at any size."""

import os

import pytest

from daybook import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["monthly_top_campaign_by_clicks", "monthly_top_campaign_by_cost", "extreme_day_labels", "windiest_days"])
def test_group_limit_runs_before_the_shuffle(spark, folder, name):
    p = plan(getattr(jobs, name)(spark, folder))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_global_top_k_is_an_ordered_limit(spark, folder):
    df = jobs.hottest_days_overall(spark, folder)
    df.collect()
    assert "TakeOrderedAndProject(limit=3" in plan(df)


@pytest.mark.parametrize("name,columns", [
    ("campaign_device_clicks", "struct<campaign_id:bigint,device:string,clicks:bigint>"),
    ("sunny_day_count", "struct<location_id:bigint,date:date,weather_code:int>"),
    ("warm_day_count", "struct<location_id:bigint,date:date,temperature_2m_max:double>"),
])
def test_scans_read_only_needed_columns(spark, folder, name, columns):
    assert f"ReadSchema: {columns}" in plan(getattr(jobs, name)(spark, folder))


@pytest.mark.parametrize("name", ["campaign_daily_totals", "monthly_campaign_totals", "sunny_day_count", "unpack_daily_series", "requests_needing_refresh", "weather_period_report"])
def test_no_python_in_batch_reports(spark, folder, name):
    p = plan(getattr(jobs, name)(spark, folder))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "MapInPandas" not in p


def test_aggregates_combine_before_the_shuffle(spark, folder):
    p = plan(jobs.campaign_daily_totals(spark, folder))
    assert "partial_sum" in p


def test_full_month_ranks_window_over_value_ranges(spark, folder):
    p = plan(jobs.monthly_campaign_click_rank(spark, folder))
    windows = [line for line in p.splitlines() if " Window [" in line]
    assert windows and all("range" in line for line in windows)


def test_refresh_decision_compares_no_pairs(spark, folder):
    p = plan(jobs.requests_needing_refresh(spark, folder))
    assert "Window" not in p and "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "partial_min" in p and "partial_max" in p


def test_changelog_reads_use_a_hash_aggregate(spark, scratch):
    from daybook.streaming import campaigns as ad_streams

    p = plan(ad_streams.current_report(spark, "daily_totals", f"{scratch}/none"))
    assert "max_by" in p and "SortAggregate" not in p
