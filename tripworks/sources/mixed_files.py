"""One typed table over Parquet files whose column types differ.

Monthly files are written by whatever typed them that month: a column can be
whole numbers in one, decimals in the next and text where it is empty. The files
stay where they are; a catalog view reads each group of equally typed files
under its own schema and casts it.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripworks.operators.layout import drop_definition

#: Files whose footers are read at once.
FOOTERS = 16


def _literal(name: str) -> str:
    """A file name as a pattern that matches only itself."""
    return "".join(f"\\{c}" if c in "\\{}[]*?,^" else c for c in name)


def data_files(spark: SparkSession, *locations: str) -> list[str]:
    """Paths of all files under the locations (files, folders or patterns). They
    are listed, not opened."""
    found = spark.read.format("binaryFile").load(list(locations)).select("path")
    return sorted(r["path"] for r in found.collect())


def files_by_schema(spark: SparkSession, files: Sequence[str]) -> dict[tuple[str, T.StructType], list[str]]:
    """Names of Parquet files by folder and schema, from their footers."""
    with ThreadPoolExecutor(FOOTERS) as pool:
        schemas = list(pool.map(lambda f: spark.read.parquet(_pattern(*f.rsplit("/", 1))).schema, files))
    groups = defaultdict(list)
    for path, schema in zip(files, schemas):
        folder, name = path.rsplit("/", 1)
        groups[folder, schema.json()].append(name)
    return {(folder, T.StructType.fromJson(json.loads(text))): names
            for (folder, text), names in groups.items()}


def _pattern(folder: str, *names: str) -> str:
    listed = ",".join(map(_literal, names))
    return f"{folder}/{{{listed}}}" if len(names) > 1 else f"{folder}/{listed}"


def mixed_table(spark: SparkSession, name: str, locations: Sequence[str], schema: T.StructType,
                file_column: str | None = None) -> DataFrame:
    """Names all Parquet files under ``locations`` as table ``name`` with the
    columns of ``schema``, replacing any earlier definition; no data is copied.

    A column that a file lacks is NULL there. ``file_column`` adds the name of the
    file that holds each row, without its extension. Files that arrive later
    belong to the table once it is defined again.
    """
    files = data_files(spark, *locations)
    if not files:
        raise FileNotFoundError(f"no files under {', '.join(locations)}")
    selects = []
    for (folder, stored), names in files_by_schema(spark, files).items():
        has = {f.name for f in stored.fields}
        columns = [f"CAST({f'`{f.name}`' if f.name in has else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`"
                   for f in schema.fields]
        if file_column:
            # Names come percent-encoded, but for their plus signs.
            file = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
            columns.append(f"regexp_replace({file}, '[.][^.]*$', '') AS `{file_column}`")
        selects.append(f"SELECT {', '.join(columns)} FROM parquet.`{_pattern(folder, *names)}`")
    drop_definition(spark, name)
    spark.sql(f"CREATE VIEW {name} AS {' UNION ALL '.join(selects)}")
    return spark.table(name)
