"""Review jobs: what differs between the index, the catalog, the file server and the label model."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync import clients, session
from shelfsync.jobs import backfill, marking
from shelfsync.operators import remote
from shelfsync.plans import backfill as bf
from shelfsync.plans import catalog, reviews
from shelfsync.plans import marking as mk
from shelfsync.sources import questions, sinks, snapshots
from shelfsync.sources.tables import Lake

log = logging.getLogger(__name__)


def locate_missing_books(spark: SparkSession, root: str) -> DataFrame:
    """Books missing from the index with their archive paths, also written as a report for those who fetch the archives.

    Without a book that has a report row, no report is written.
    """
    lake = Lake(spark, root)
    base = session.work_path(spark, "reports", "missing_books")
    found = snapshots.materialize(reviews.missing_books(lake, questions.documents(lake.questions)), f"{base}/rows")
    try:
        sinks.write_report(found.where("status <> 'no_course'"), f"{base}/files", catalog.REPORT_COLUMNS, sinks.BOOK_REPORT_HEADERS, allow_empty=False)
    except sinks.EmptyReportError:
        log.error("none of the missing books has a report row, so no report was written")
    return found


def book_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog book: archive path, eligibility, indexed documents, missing labels and marking requests."""
    lake = Lake(spark, root)
    return reviews.book_status(lake, questions.documents(lake.questions))


def index_catalog_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Indexed documents whose course or test contradicts the catalog."""
    lake = Lake(spark, root)
    return reviews.index_mismatches(questions.documents(lake.questions), lake.books, lake.tests)


def outcome_coverage_by_book(spark: SparkSession, root: str) -> DataFrame:
    """Per indexed book: the outcomes of its course that none of its questions covers."""
    lake = Lake(spark, root)
    docs = questions.documents(lake.questions).select("course_id", "book_id", "outcome_id")
    return reviews.outcome_coverage(snapshots.materialize(docs, session.work_path(spark, "outcome_coverage", session.new_run_id())), lake.books)


def evaluate_label_model(
    spark: SparkSession,
    root: str,
    client_factory: Callable[[], remote.BatchClient] = lambda: clients.DryRunModel(by_course=True),
) -> DataFrame:
    """Per course: how often the prediction service gives the label that a question already has.

    The client sends its own headers, such as an API key, with every call.
    """
    base = session.work_path(spark, "label_model_check", session.new_run_id())
    docs = snapshots.materialize(reviews.questions_to_ask(questions.documents(Lake(spark, root).questions)), f"{base}/documents")
    requests = bf.prediction_requests(docs.withColumn("route", F.lit("model")))
    return reviews.label_model_accuracy(docs, bf.predict_labels(requests, f"{base}/replies", client_factory))


def mark_books_left_unlabelled(
    spark: SparkSession,
    root: str,
    client_factory: Callable[[], remote.BatchClient] = clients.DryRunMarking,
) -> DataFrame:
    """Backfill labels, then submit every catalog book that still has unlabelled questions for marking, once per book.

    The failed attempts replace those of the run before.
    """
    table, history = backfill.saved_inputs(spark, root, backfill.BackfillRun.fresh(spark, "mark_unlabelled"))
    after = backfill.backfill_table(table, history, backfill.BackfillRun.fresh(spark, "mark_unlabelled")).snapshot
    run = marking.MarkingRun.fresh(spark, "mark_unlabelled", client_factory=client_factory)
    books = snapshots.materialize(reviews.books_left_unlabelled(after, Lake(spark, root).books), f"{run.store}/books")
    # One request per book, so the book's id is the request's.
    parsed = books.select(F.col("book_id").alias("request_id"), F.lit("ok").alias("status"), "book_id")
    payloads = mk.build_marking_payloads(mk.expand_confidence_grid(parsed, run.confidences), run.base_url, run.folder)
    sent = mk.dispatch(payloads, run.store, run.client_factory, run.partitions, run.waves, run.pace)
    sinks.write_failures(mk.failed_attempts(sent), run.failures_root)
    return books.join(sent.select("book_id", "ok", "status_code", "error_message"), "book_id")


def deliver_catalog_changes(spark: SparkSession, previous: DataFrame, current: DataFrame, root: str) -> DataFrame:
    """Compare two catalog reports, write what changed as a report, even when nothing did, and keep the current
    report below ``root`` for the next comparison."""
    kept = snapshots.materialize(current.select(*catalog.REPORT_COLUMNS), f"{root}/catalog")
    changes = snapshots.materialize(reviews.catalog_changes(previous, kept), f"{root}/changes")
    flat = changes.withColumn("changed_columns", F.array_join("changed_columns", " "))
    sinks.write_report(flat, f"{root}/files", flat.columns)
    return changes
