"""Streams on hand-built files: they must end where the batch jobs end, across restarts."""

import os
import datetime as dt
from decimal import Decimal

from daybook.plans import campaigns
from daybook.schemas import AD_STATS, DAILY_WEATHER, WEATHER_RESPONSES
from daybook.streaming import campaigns as ad_streams
from daybook.streaming import weather as weather_streams
from tests.test_loads import STORED
from tests.test_responses import answer

D = dt.date


def ad_rows(offset_hours, rows):
    t0 = dt.datetime(2024, 3, 1)
    return [
        (d, c, dev, clicks, None if cost is None else Decimal(cost), t0 + dt.timedelta(hours=offset_hours + i))
        for i, (d, c, dev, clicks, cost) in enumerate(rows)
    ]


# Made-up ad rows arriving in three deliveries, one of them months late.
FIRST = [
    (D(2024, 2, 1), 1, "MOBILE", 5, "1.50"),
    (D(2024, 2, 1), 1, "MOBILE", 5, "1.50"),
    (D(2024, 2, 2), 2, "DESKTOP", 7, "3.00"),
    (None, 3, None, None, None),
]
SECOND = [
    (D(2023, 12, 30), 1, "mobile", 2, "0.10"),
    (D(2024, 2, 1), 2, "DESKTOP", 3, None),
    (D(2024, 2, 2), None, "TABLET", 1, "2.00"),
]
THIRD = [
    (D(2024, 2, 1), 2, " MOBILE", 9, "9.99"),
    (D(2024, 2, 2), 2, "DESKTOP", None, "1.00"),
]


def land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_ad_streams_resume_without_loss_or_double_count(spark, scratch):
    landing = f"{scratch}/landing"
    batches = [ad_rows(0, FIRST), ad_rows(10, SECOND), ad_rows(20, THIRD)]
    land(spark, batches[0], AD_STATS, landing)
    land(spark, batches[1], AD_STATS, landing)
    roots = {r: f"{scratch}/{r}" for r in ad_streams.REPORTS}
    for report, root in roots.items():
        ad_streams.run_until_caught_up(spark, report, landing, root, max_files_per_trigger=1)
        assert ad_streams.compact_report(spark, report, root) == 1
        assert ad_streams.compact_report(spark, report, root) == 1
    # Stop, let more rows land (one late by months), and restart from the checkpoints.
    land(spark, batches[2], AD_STATS, landing)
    for report, root in roots.items():
        ad_streams.run_until_caught_up(spark, report, landing, root)
        ad_streams.run_until_caught_up(spark, report, landing, root)
    everything = spark.createDataFrame([r for b in batches for r in b], AD_STATS)
    assert same(
        ad_streams.current_report(spark, "daily_totals", roots["daily_totals"]),
        campaigns.campaign_daily_totals(everything, ordered=False),
    )
    assert same(
        ad_streams.current_report(spark, "device_clicks", roots["device_clicks"]),
        campaigns.campaign_device_clicks(everything, ordered=False),
    )
    assert same(
        ad_streams.current_top_by_clicks(spark, roots["monthly_totals"]),
        campaigns.monthly_top_campaign_by_clicks(everything, ordered=False),
    )
    assert same(
        ad_streams.current_top_by_cost(spark, roots["monthly_totals"]),
        campaigns.monthly_top_campaign_by_cost(everything, ordered=False),
    )


def test_leaders_are_stored_between_batches(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/monthly"
    arrived = []
    for i, rows in enumerate([FIRST, SECOND, THIRD]):
        arrived += ad_rows(10 * i, rows)
        land(spark, ad_rows(10 * i, rows), AD_STATS, landing)
        ad_streams.run_until_caught_up(spark, "monthly_totals", landing, root)
        so_far = spark.createDataFrame(arrived, AD_STATS)
        assert same(ad_streams.current_top_by_clicks(spark, root), campaigns.monthly_top_campaign_by_clicks(so_far, ordered=False))
        assert same(ad_streams.current_top_by_cost(spark, root), campaigns.monthly_top_campaign_by_cost(so_far, ordered=False))


def test_compacting_every_batch_keeps_the_report(spark, scratch):
    landing = f"{scratch}/landing"
    for i, rows in enumerate([FIRST, SECOND, THIRD]):
        land(spark, ad_rows(10 * i, rows), AD_STATS, landing)
    root = f"{scratch}/daily"
    query = ad_streams.start_report(spark, "daily_totals", landing, root, max_files_per_trigger=1, compact_every=1)
    query.awaitTermination()
    everything = spark.createDataFrame([r for i, b in enumerate([FIRST, SECOND, THIRD]) for r in ad_rows(10 * i, b)], AD_STATS)
    assert same(ad_streams.current_report(spark, "daily_totals", root), campaigns.campaign_daily_totals(everything, ordered=False))
    from daybook.streaming import changelog

    assert changelog.latest_snapshot(spark, f"{root}/changes") == 2


def test_report_is_empty_before_the_first_batch(spark, scratch):
    assert ad_streams.current_report(spark, "daily_totals", f"{scratch}/none").count() == 0


def test_interrupted_compaction_is_done_again(spark, scratch):
    stored = spark.createDataFrame(STORED, DAILY_WEATHER)
    landing, root = f"{scratch}/landing", f"{scratch}/merge"
    land(spark, [answer(response_id=1, location_id=1, fetched_at=1)], WEATHER_RESPONSES, landing)
    weather_streams.run_until_caught_up(spark, stored, landing, root)
    os.makedirs(f"{root}/changes/_snapshots/through=0")
    open(f"{root}/changes/_snapshots/through=0/part-half.parquet", "w").close()
    assert weather_streams.compact(spark, root) == 0
    assert weather_streams.current_table(spark, stored, root).count() > 0
