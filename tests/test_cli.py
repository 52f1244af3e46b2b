"""The command line lists and runs jobs."""

from __future__ import annotations

from tripworks import cli


def test_lists_the_jobs():
    names = set(cli.jobs())
    assert {"monthly_zone_revenue", "ride_stream_decode", "tip_model_train",
            "pruned_distinct_vendors", "late_row_report"} <= names
    assert "build" not in names


def test_runs_a_job_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "trips")
    assert cli.main(["trips_on_day", sf0001, out]) == 0
    assert spark.read.parquet(out).columns == ["trips"]


def test_a_failed_build_writes_its_mart_and_exits_with_one(spark, sf001, tmp_path):
    """Some green trips end in no known zone, which is an error-severity failure."""
    out = str(tmp_path / "mart")
    assert cli.main(["monthly_zone_revenue", sf001, out]) == 1
    assert spark.read.parquet(out).count() > 0


def test_revenue_report_takes_three_paths(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    assert cli.main(["revenue_report", f"{sf0001}/green_trips.parquet", f"{sf0001}/yellow_trips.parquet", out]) == 0
    assert spark.read.parquet(out).count() > 0
