"""Pairs of events and answers don't depend on how a stream is split."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from tripworks.jobs import streams
from tripworks.sources.tables import read_table
from tripworks.streaming import runner


def rows(table):
    return sorted(map(tuple, table.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_many_files_read_one_at_a_time(spark, tmp_path, monkeypatch, scale):
    events = read_table(spark, data_dir(scale), "events")
    some = events.where("user_id < 60 OR user_id IS NULL")
    for name, files in (("one", some.coalesce(1)), ("many", some.repartition(7))):
        os.makedirs(tmp_path / name)
        files.write.parquet(str(tmp_path / name / "events.parquet"))
    jobs = (streams.event_stream_join, streams.clicks_without_purchase)
    want = [rows(job(spark, str(tmp_path / "one"))) for job in jobs]
    monkeypatch.setattr(runner.stream_folder, "__defaults__", (1,))
    monkeypatch.setattr(runner.stream_table, "__defaults__", (1,))
    assert [rows(job(spark, str(tmp_path / "many"))) for job in jobs] == want and all(want)
    assert not {r[0] for r in want[0]} & {r[0] for r in want[1]} or scale == "odd"


def test_no_events(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "events").limit(0).write.parquet(str(tmp_path / "events.parquet"))
    assert rows(streams.event_stream_join(spark, str(tmp_path))) == rows(streams.clicks_without_purchase(spark, str(tmp_path))) == []
