"""Prepare a corpus for training, stage by stage.

``run`` takes the table ``documents`` of a folder through all stages.  Each stage
gets what the one before kept, written to the shared folder and read again, so a
lost executor never costs more than the stage it worked on.  All stages but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm.common import read_table, staged
from paddock.llm.decontamination import without_benchmark
from paddock.llm.language_id import known_languages
from paddock.llm.simhash_groups import keep_one_of_each
from paddock.llm.source_mix import mixed_documents
from paddock.llm.token_files import written_documents


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or of no language that the corpus knows."""
    return known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link at 3 bits or fewer."""
    return keep_one_of_each(docs, shingle=3, max_bits=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold 10 words in a row of a benchmark item."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source up to its target; one taken twice comes twice."""
    return mixed_documents(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Store the mix as token ids and report each document's place in the files."""
    return written_documents(docs)


STAGES = [
    ("language ID", identify_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline-{name.lower().replace(' ', '-')}")
    return docs
