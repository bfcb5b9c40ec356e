"""From raw documents to a training mix, in five stages.

Each stage works on all documents that the one before has kept.  What it returns is
written as Parquet and read again, so a lost executor never costs more than the
current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridpulse.llm.benchmark import clean_documents
from gridpulse.llm.lines import without_shared_lines
from gridpulse.llm.mixing import mixed_documents
from gridpulse.llm.near_duplicates import distinct_documents
from gridpulse.llm.quality import accepted
from gridpulse.llm.tables import documents
from gridpulse.session import run_dir
from gridpulse.sources import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail no quality rule."""
    return accepted(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return without_shared_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return distinct_documents(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return clean_documents(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, with how often each is used."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the mix."""
    docs = documents(spark, data_dir)
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
