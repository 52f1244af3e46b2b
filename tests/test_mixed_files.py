"""One table over files whose columns have different types."""

from __future__ import annotations

import os

import pytest

from tripworks.operators import layout
from tripworks.schemas import flat_schema
from tripworks.sources.mixed_files import mixed_table


def test_files_of_different_types(spark, tmp_path):
    wanted = flat_schema("n int, amount double, note string")
    files = {"a/2019/one": "1 AS n, 2 AS amount, 'x' AS note", "a/2019/two {1,2}": "CAST(3 AS BIGINT) AS n, 1.5D AS amount",
             "a/2020/three": "5D AS n, CAST(NULL AS STRING) AS amount, 'y' AS note, 7 AS other", "b/four": "'6' AS n"}
    for place, columns in files.items():
        spark.sql(f"SELECT {columns}").coalesce(1).write.parquet(str(tmp_path / "written" / place))
        (part,) = (tmp_path / "written" / place).glob("*.parquet")
        os.makedirs((tmp_path / place).parent, exist_ok=True)
        os.link(part, tmp_path / f"{place}.parquet")
    spark.sql("DROP VIEW IF EXISTS mixed_files_test")
    layout.external_table(spark, "mixed_files_test", str(tmp_path / "a/2019/one.parquet"))
    table = mixed_table(spark, "mixed_files_test", [str(tmp_path / "a/*/*.parquet"), str(tmp_path / "b")], wanted, "file")
    assert [f.dataType for f in table.schema][:3] == [f.dataType for f in wanted]
    assert sorted(map(tuple, spark.table("mixed_files_test").collect())) == [
        (1, 2.0, "x", "one"), (3, 1.5, None, "two {1,2}"), (5, None, "y", "three"), (6, None, None, "four")]
    table = mixed_table(spark, "mixed_files_test", [str(tmp_path / "a/2020")], wanted)
    assert table.collect() == [(5, None, "y")]
    spark.sql("DROP VIEW mixed_files_test")


def test_no_files(spark, tmp_path):
    with pytest.raises(Exception):
        mixed_table(spark, "mixed_files_test", [str(tmp_path / "*.parquet")], flat_schema("n int"))
