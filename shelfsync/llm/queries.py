"""The operators over the tables of one folder, each as a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync.llm import bpe, decontamination, html, infilling, jaccard, licences, lines, quality, simhash, token_store, whitening


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents' texts without the lines that their source repeats."""
    return lines.boilerplate_report(_table(spark, root, "documents"))


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """The documents as token shards, read back through their index."""
    return token_store.token_shard_report(_table(spark, root, "documents"), bpe.default_vocabulary())


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices and tags in the documents."""
    return licences.licence_report(_table(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """The documents encoded and decoded again, as digests."""
    return bpe.token_digests(_table(spark, root, "documents"), bpe.default_vocabulary())


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark passages in the documents."""
    return decontamination.contamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The documents' statistics and whether they are kept."""
    return quality.quality_report(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main texts of the web pages."""
    return html.main_text_report(_table(spark, root, "pages"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The documents' fingerprints and groups of near-duplicates."""
    return simhash.near_duplicate_report(_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents' shingle counts and groups of similar texts."""
    return jaccard.jaccard_report(_table(spark, root, "documents"))


def infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """Digests of a fill-in-the-middle example from each document."""
    return infilling.infilling_report(_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings' coordinates along their leading components."""
    return whitening.whitening_report(_table(spark, root, "embeddings"))
