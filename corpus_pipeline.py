"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before kept, and writes it to the shared folder,
so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripworks.llm.components import stored
from tripworks.llm.language import with_known_language
from tripworks.llm.near_dedup import without_near_duplicates
from tripworks.llm.packing import packed_documents
from tripworks.llm.repeated_passages import with_unique_text
from tripworks.llm.secrets import redact_secrets
from tripworks.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a recognised language."""
    # Here and in later stages, smaller batches of whole texts hold Python's memory down.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return with_known_language(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return without_near_duplicates(spark, docs)


def unique_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages out that several places of the corpus share."""
    return with_unique_text(spark, docs)


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks passwords, keys and tokens."""
    return redact_secrets(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 2,048."""
    return packed_documents(spark, docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", unique_passages),
    ("secrets", no_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
