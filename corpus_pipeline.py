"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder with the
input tables, and works on what the stage before it kept.  All but the last
return the columns of ``documents``.  ``run`` writes the result of each stage
as Parquet below the shared checkpoint folder and hands the stored rows on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.llm.common import read_table
from starweave.llm.decontaminate import drop_contaminated
from starweave.llm.line_quality import keep_good_documents
from starweave.llm.packing import pack_sequences, tokenizer_path
from starweave.llm.personal_data import mask_documents
from starweave.llm.simhash_dedup import keep_one_of_each_group
from starweave.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs, read_table(spark, root, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    return pack_sequences(docs, tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; returns the stored training sequences."""
    docs, out = read_table(spark, root, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
