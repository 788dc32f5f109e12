"""The corpus pipeline: from raw documents to encoded training data in five stages.

Each stage takes (spark, docs, root), where ``root`` is the folder of the input tables, and returns a
DataFrame that is written before the next stage reads it. All but the last return the columns of
the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfsync.llm import bpe, decontamination, lines, quality, simhash
from shelfsync.session import new_run_id, work_path
from shelfsync.sources.snapshots import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take the lines that a source repeats out of its documents."""
    return lines.without_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_each(docs, shingle=simhash.SHINGLE, distance=simhash.DISTANCE)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the whole texts: the document id, language and source with the token ids."""
    return bpe.encode_documents(docs, bpe.default_vocabulary()).select("doc_id", "lang", "source", "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in ``root``; each result is written and read again."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    folder = work_path(spark, "corpus_pipeline", new_run_id())
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"{folder}/{name}")
    return docs
