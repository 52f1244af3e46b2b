"""Landing-file sources on small CSV files the tests write (all rows below
are made up for the tests)."""

from __future__ import annotations

import os
import tempfile

import pytest
from tripworks.schemas import FHV
from tripworks.sources import ingest

HEADER = "dispatching_base_num,pickup_datetime,dropoff_datetime,PULocationID,DOLocationID,SR_Flag"


def landing(files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="landing-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder


def test_backfill_rerun_and_month_replacement(spark):
    folder = landing({
        "fhv_tripdata_2019-06.csv": HEADER + "\nB1,2019-06-02 10:00:00,,1,2,\n"
                                    "B1,2019-06-02 10:00:00,,1,2,\n",
        # A June pickup delivered in the July file stays in July.
        "fhv_tripdata_2019-07.csv": HEADER + "\nB2,2019-06-30 23:00:00,,3,4,1\n",
    })
    lake = tempfile.mkdtemp(prefix="lake-")
    first = ingest.monthly_backfill(spark, folder, "fhv", lake).collect()
    again = ingest.monthly_backfill(spark, folder, "fhv", lake).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    months = sorted(r["load_month"] for r in again)
    assert months == ["2019-06", "2019-06", "2019-07"]
    with open(os.path.join(folder, "fhv_tripdata_2019-07.csv"), "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\nB9,2019-07-05 08:00:00,,5,6,\n")
    after = ingest.monthly_backfill(spark, folder, "fhv", lake, first="2019-07",
                                    last="2019-07").collect()
    assert sorted((r["load_month"], r["dispatching_base_num"]) for r in after) == [
        ("2019-06", "B1"), ("2019-06", "B1"), ("2019-07", "B9")]


def test_backfill_reads_each_landing_file_once(spark):
    rows = "B00001,2019-06-02 10:00:00,,1,2,\n" * 50_000
    folder = landing({f"fhv_tripdata_2019-0{m}.csv": f"{HEADER}\n{rows}" for m in (6, 7)})
    size = sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder))

    def bytes_read() -> int:
        return sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())

    before = bytes_read()
    table = ingest.monthly_backfill(spark, folder, "fhv", tempfile.mkdtemp(prefix="lake-"))
    assert size <= bytes_read() - before < 1.5 * size
    assert table.count() == 100_000


def test_backfill_of_odd_rows_and_of_files_without_rows(spark):
    june = "fhv_tripdata_2019-06.csv"
    folder = landing({june: f"{HEADER}\n,,,,,\nB1,2019-06-02 10:00:00,,,,\n,,,,,\n",
                      "fhv_tripdata_2019-07.csv": f"{HEADER}\n"})
    lake = tempfile.mkdtemp(prefix="lake-")
    loaded = ingest.monthly_backfill(spark, folder, "fhv", lake)
    assert sorted((r["dispatching_base_num"] or "", r["load_month"]) for r in loaded.collect()) == [
        ("", "2019-06"), ("", "2019-06"), ("B1", "2019-06")]
    with open(os.path.join(folder, june), "w", encoding="utf-8") as fh:
        fh.write(f"{HEADER}\n")
    assert ingest.monthly_backfill(spark, folder, "fhv", lake).count() == 0
