"""Index reconciliation jobs: eligible books, indexed books and the gaps between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync import schemas, session
from shelfsync.plans import gaps, index
from shelfsync.sources import questions, sinks, snapshots
from shelfsync.sources.tables import Lake


def eligible_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct catalog combinations of books that should be in the question index."""
    return gaps.eligible_catalog_rows(Lake(spark, root))


def distinct_indexed_books(spark: SparkSession, root: str) -> DataFrame:
    """Every book id of the index with its number of documents."""
    lake = Lake(spark, root)
    return index.indexed_books(questions.documents(lake.questions))


def find_index_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The gap report, saved once and written from that copy as a CSV report with a header row
    (also when it is empty); returns the saved rows in report order."""
    lake = Lake(spark, root)
    report = gaps.find_index_gaps(lake, questions.documents(lake.questions))
    saved = snapshots.publish(report, session.work_path(spark, "reports", "index_gaps", "rows"))
    rows = spark.read.schema(schemas.GAP_REPORT).parquet(saved)
    sinks.write_report(rows.orderBy("publisher_id", "book_id"), session.work_path(spark, "reports", "index_gaps", "files"), gaps.GAP_COLUMNS)
    return rows.orderBy("publisher_id", "book_id")


def live_test_books(spark: SparkSession, root: str) -> DataFrame:
    """Books with live, non-empty tests, with the number of tests and questions."""
    return gaps.live_test_books(Lake(spark, root).tests)


def indexed_legacy_books(spark: SparkSession, root: str) -> DataFrame:
    """Superseded books that still have documents in the index."""
    lake = Lake(spark, root)
    return gaps.indexed_legacy_books(lake, questions.documents(lake.questions))


def stale_index_books(spark: SparkSession, root: str) -> DataFrame:
    """Indexed books that are not eligible, and whether they exist in the catalog."""
    lake = Lake(spark, root)
    return gaps.stale_index_books(lake, questions.documents(lake.questions))


def gap_summary_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher: eligible books, books missing from the index, gap rows and share."""
    lake = Lake(spark, root)
    return gaps.gap_summary_by_publisher(lake, questions.documents(lake.questions))


def unindexed_live_tests(spark: SparkSession, root: str) -> DataFrame:
    """Live tests of catalog books with no document in the index."""
    lake = Lake(spark, root)
    return gaps.unindexed_live_tests(lake, questions.documents(lake.questions))
