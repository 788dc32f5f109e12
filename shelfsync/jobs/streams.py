"""Streaming jobs over the tables folder: the index export and the request log arrive as
streams of parquet files, the catalog and history are fixed. Each job runs its stream until
the available input is processed and returns the stream's current result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync import session

from shelfsync.sources.tables import Lake
from shelfsync.streaming import streams as st


def _paths(spark: SparkSession, name: str) -> st.StreamPaths:
    return st.StreamPaths(session.work_path(spark, "streams", name, session.new_run_id()))


def _await(started) -> None:
    for query in started if isinstance(started, list) else [started]:
        query.awaitTermination()


def _questions(spark: SparkSession, root: str) -> DataFrame:
    return st.stream_table(spark, root, "questions")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return st.stream_table(spark, root, "api_requests")


def stream_ingest_questions(spark: SparkSession, root: str) -> DataFrame:
    """The export ingested as a stream into typed documents and a quarantine."""
    paths = _paths(spark, "ingest")
    _await(st.start_ingest(_questions(spark, root), paths))
    return st.read_ingested(spark, paths)


def stream_backfill_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels backfilled as documents stream in, each document once."""
    paths = _paths(spark, "backfill")
    _await(st.start_backfill(_questions(spark, root), Lake(spark, root).outcome_history, paths))
    return st.read_backfill(spark, paths)


def stream_validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Validate requests answered as they stream in."""
    paths = _paths(spark, "validate")
    _await(st.start_validation(_requests(spark, root), Lake(spark, root).books, paths))
    return st.read_validation(spark, paths)


def stream_indexed_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Documents and unlabelled documents per indexing hour, as lines stream in."""
    paths = _paths(spark, "hourly")
    _await(st.start_indexed_per_hour(_questions(spark, root), paths))
    return st.read_indexed_per_hour(spark, paths)


def stream_mark_requests(spark: SparkSession, root: str) -> DataFrame:
    """Marking requests dispatched as they stream in, each attempt once."""
    paths = _paths(spark, "mark")
    _await(st.start_marking(_requests(spark, root), paths))
    return st.read_marking(spark, paths)


def stream_gap_watch(spark: SparkSession, root: str) -> DataFrame:
    """The gap report, republished after every batch of streamed index lines."""
    paths = _paths(spark, "gaps")
    _await(st.start_gap_watch(_questions(spark, root), Lake(spark, root), paths))
    return st.read_gap_watch(spark, paths)
