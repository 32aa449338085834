"""Every job's output columns, in order, with their types."""

import os

import pytest

from daybook import jobs

W = "location_id bigint, date date, weather_code int, temperature_2m_max double, temperature_2m_min double, apparent_temperature_max double, apparent_temperature_min double, wind_speed_10m_max double"

EXPECTED = {
    "campaign_daily_totals": "date date, campaign_id bigint, total_clicks bigint, total_cost decimal(28,2)",
    "monthly_top_campaign_by_clicks": "year int, month int, campaign_id bigint, total_clicks bigint",
    "monthly_top_campaign_by_cost": "year int, month int, campaign_id bigint, total_cost decimal(28,2)",
    "campaign_device_clicks": "campaign_id bigint, device string, total_clicks bigint",
    "monthly_campaign_totals": "year int, month int, campaign_id bigint, total_clicks bigint, total_cost decimal(28,2)",
    "monthly_campaign_click_rank": "year int, month int, campaign_id bigint, total_clicks bigint, click_rank int",
    "monthly_campaign_cost_dense_rank": "year int, month int, campaign_id bigint, total_cost decimal(28,2), cost_rank int",
    "unpack_daily_series": "response_id bigint, " + W,
    "ragged_responses": "response_id bigint, request_id bigint, axis_length bigint, names int, arrays int, min_length int, max_length int",
    "latest_response_per_request": "request_id bigint, response_id bigint, fetched_at bigint",
    "location_metadata": "location_id bigint, response_latitude double, response_longitude double, elevation double, response_timezone string, timezone_abbreviation string, utc_offset_seconds int, fetched_at bigint",
    "requests_needing_refresh": "request_id bigint, requested_at timestamp",
    "daily_weather_key_violations": "location_id bigint, date date, row_count bigint",
    "daily_weather_replace": W,
    "daily_weather_jdbc_export": W,
    "weather_daily_ingest": W,
    "daily_weather_merge": W,
    "build_trailing_requests": "location_id bigint, latitude double, longitude double, start_date date, end_date date, daily array<string>, wind_speed_unit string, timezone string",
    "sunny_day_count": "location_id bigint, sunny_days bigint",
    "warm_day_count": "location_id bigint, warm_days bigint",
    "extreme_day_labels": "location_id bigint, position int, date date, temperature_2m_max double, formatted_date string",
    "extreme_day_candidates": "location_id bigint, date date, list string, temperature_2m_max double, wind_speed_10m_max double",
    "windiest_days": "location_id bigint, position int, date date, wind_speed_10m_max double",
    "hottest_days_overall": "position int, location_id bigint, date date, temperature_2m_max double, formatted_date string",
    "monthly_weather_day_counts": "location_id bigint, year int, month int, days bigint, sunny_days bigint, warm_days bigint",
    "trailing_months_weather": W,
    "weather_period_report": "location_id bigint, sunny_days bigint, warm_days bigint, extreme_days string",
    "campaign_cost_spikes": "date date, campaign_id bigint, total_cost decimal(28,2), days_before bigint, cost_before decimal(28,2)",
    "warm_spells": "location_id bigint, start_date date, end_date date, days bigint, peak_temperature double",
    "weather_report_history": "location_id bigint, as_of date, sunny_days bigint, warm_days bigint, extreme_days string",
    "daily_weather_measure_gaps": "location_id bigint, date date, has_row boolean",
    "daily_weather_gap_requests": "location_id bigint, latitude double, longitude double, start_date date, end_date date, daily array<string>, wind_speed_unit string, timezone string",
    "daily_weather_revisions": "location_id bigint, measure string, compared bigint, changed bigint, lost bigint, gained bigint, mean_change double, largest_change double",
    "daily_weather_filled": W + ", estimated array<string>",
    "campaign_cost_forecast": "campaign_id bigint, last_month_cost decimal(28,2), expected_cost double",
    "weather_run_and_report": "location_id bigint, sunny_days bigint, warm_days bigint, extreme_days string",
}


def columns(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_columns(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert columns(df) == EXPECTED[name]
