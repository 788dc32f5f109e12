"""Reporting jobs: rollups, top-k, shares, sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync import session
from shelfsync.operators import sampling, sketches
from shelfsync.plans import analytics, catalog
from shelfsync.sources import questions, snapshots
from shelfsync.sources.tables import Lake


def _docs(spark: SparkSession, root: str) -> tuple[Lake, DataFrame]:
    lake = Lake(spark, root)
    return lake, questions.documents(lake.questions)


def _written_docs(spark: SparkSession, root: str, *columns: str) -> tuple[Lake, DataFrame]:
    """Some columns of the documents, written once for reports that read them twice."""
    lake, docs = _docs(spark, root)
    return lake, snapshots.materialize(docs.select(*columns), session.work_path(spark, "report_documents", session.new_run_id()))


def requests_per_day(spark: SparkSession, root: str) -> DataFrame:
    """API requests per UTC day and route, with how many were bad requests."""
    return analytics.requests_per_day(Lake(spark, root).api_requests)


def top_invalid_ids(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k ids most often asked for that are not catalog books, ranked by requests."""
    return analytics.top_invalid_ids(catalog.request_id_flags(Lake(spark, root)), k)


def top_books_by_questions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k books with the most index documents, with their share and title."""
    lake, docs = _written_docs(spark, root, "book_id")
    return analytics.top_books_by_questions(docs, lake.books, k)


def unlabelled_share_by_book(spark: SparkSession, root: str) -> DataFrame:
    """Per indexed book: documents, unlabelled documents and their share."""
    _, docs = _docs(spark, root)
    return analytics.unlabelled_share_by_book(docs)


def questions_per_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog publisher: indexed books, documents and labelled documents."""
    lake, docs = _docs(spark, root)
    return analytics.questions_per_publisher(docs, lake.books, lake.publishers)


def question_text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact question text length statistics per course (count, empty, min, max, mean, median)."""
    _, docs = _docs(spark, root)
    return analytics.question_text_stats(docs)


def course_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled documents per course and outcome, with the share within the course."""
    lake = Lake(spark, root)
    labelled = F.col("outcome_id").isNotNull() & (F.col("outcome_id") != 0)
    return analytics.course_outcome_counts(questions.documents(lake.questions, labelled))


def label_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per indexing day: documents indexed, still unlabelled, and the running backlog."""
    _, docs = _docs(spark, root)
    return analytics.label_backlog_by_day(docs)


def book_request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per requested id: how many requests of each route asked for it."""
    return analytics.book_request_counts(Lake(spark, root).api_requests)


def catalog_summary_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher: books, deleted books, books with settings and versions, live tests."""
    return analytics.catalog_summary_by_publisher(Lake(spark, root))


def index_coverage_by_course(spark: SparkSession, root: str) -> DataFrame:
    """Per course: live books, how many are indexed, the share, and its documents."""
    lake, docs = _written_docs(spark, root, "course_id", "book_id")
    return analytics.index_coverage_by_course(lake, docs)


def approx_distinct_indexed_books(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of the distinct books in the index, with the exact document count."""
    _, docs = _docs(spark, root)
    return docs.agg(
        sketches.approx_distinct("book_id").cast("double").alias("estimate"), F.count(F.lit(1)).alias("documents")
    )


def approx_heavy_books(spark: SparkSession, root: str, threshold: float = 0.02) -> DataFrame:
    """Books holding about ``threshold`` or more of the index, from one frequent-items sketch."""
    _, docs = _docs(spark, root)
    return sketches.heavy_hitters(docs.where(F.col("book_id").isNotNull()), "book_id", threshold)


def approx_text_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of text length per course."""
    _, docs = _docs(spark, root)
    lengths = docs.where(F.col("question_text").isNotNull()).select("course_id", F.length("question_text").alias("n"))
    q = sketches.approx_quantiles(lengths, ["course_id"], "n", [0.5, 0.9, 0.99])
    return q.select(
        "course_id",
        F.col("_count").alias("texts"),
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def sample_questions_per_course(spark: SparkSession, root: str, k: int = 50, seed: int | None = None) -> DataFrame:
    """A uniform sample of up to k documents per course for manual label review."""
    _, docs = _docs(spark, root)
    picked = sampling.sample_per_group(docs, ["course_id"], k, seed, tiebreak="doc_id")
    return picked.select("doc_id", "course_id", "book_id", "question_text", "outcome_id")
