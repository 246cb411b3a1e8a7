"""The training corpus pipeline: from raw documents to packed sequences.

Each stage takes the rows that the one before it kept.  All but the last give
back documents, with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payatlas.llm.common import documents
from payatlas.llm.decontamination import remove_leaks
from payatlas.llm.line_dedup import keep_new_lines
from payatlas.llm.packing import pack_documents
from payatlas.llm.quality_rules import keep_good_documents
from payatlas.llm.simhash_dedup import keep_one_of_each
from payatlas.session import new_run_folder


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that earlier documents have."""
    return keep_new_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without text of the benchmark."""
    return remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages, each written to the shared folder and read again."""
    work = new_run_folder(spark, "corpus")
    rows = documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}.parquet"
        stage(spark, rows, folder).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
