"""The command-line runner."""

import os

from daybook.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "campaign_daily_totals: " in out and "weather_run_and_report: " in out
    assert len(available_jobs()) == len(out.strip().splitlines())


def test_runs_a_job_into_a_folder(spark, data_root, scratch):
    target = os.path.join(scratch, "sunny")
    assert main(["sunny_day_count", os.path.join(data_root, "sf0.001"), target]) == 0
    rows = spark.read.parquet(target).collect()
    assert rows and set(rows[0].asDict()) == {"location_id", "sunny_days"}
