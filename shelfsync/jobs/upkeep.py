"""Upkeep jobs of the question table.

The ``*_in`` functions work on a maintained table in buckets and rewrite only the buckets of documents that
change; readers see the version before or after, never a mix. The functions of ``(spark, root)`` first load
the export into a table of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync import clients, session
from shelfsync.jobs import backfill, tables
from shelfsync.operators import remote
from shelfsync.plans import backfill as bf
from shelfsync.plans import upkeep
from shelfsync.sources import questions, snapshots
from shelfsync.sources.buckets import BucketedTable
from shelfsync.sources.tables import Lake


def load_questions(spark: SparkSession, root: str, name: str) -> tuple[Lake, BucketedTable]:
    """The input tables, and their export as a new table for a run of the job ``name``."""
    lake = Lake(spark, root)
    table = tables.question_table(spark, session.work_path(spark, name, session.new_run_id(), "documents"))
    tables.load_lines(table, lake.questions)
    return lake, table


def change_in(table: BucketedTable, changes: DataFrame) -> DataFrame:
    """Write ``changes``, a row per changed document with its new values, into the table; returns its new content."""
    return table.read(table.amend(changes, upkeep.with_changes))


def fill_missing_courses_in(table: BucketedTable, books: DataFrame) -> DataFrame:
    """Give documents without a course the course of their catalog book."""
    return change_in(table, upkeep.courses_to_fill(table.read(), books))


def remove_retired_books_in(table: BucketedTable, books: DataFrame, legacy_books: DataFrame) -> DataFrame:
    """Take out the documents of deleted and superseded books. They are added to the archive beside the table first."""
    # Only ids meet the catalog; the documents are looked up by them.
    removed = table.matching(upkeep.retired_documents(table.read(), books, legacy_books).select("doc_id"))
    retired_archive(table).update(removed, lambda kept, new: upkeep.without(kept, new).unionByName(new), dealt=True)
    return table.read(table.amend(removed.select("doc_id"), upkeep.without))


def retired_archive(table: BucketedTable) -> BucketedTable:
    """The removed documents of a table, one row per document id, with all their columns."""
    return tables.question_table(table.spark, f"{table.root}/retired")


def revert_model_labels_in(table: BucketedTable, decisions: DataFrame, before: DataFrame) -> DataFrame:
    """Take back the labels that a run's ``decisions`` got from the model, unless they have changed since. ``before``
    holds the documents as they were before the run."""
    return change_in(table, upkeep.labels_to_revert(table.read(), decisions, before))


def apply_label_corrections_in(table: BucketedTable, corrections: DataFrame) -> DataFrame:
    """Apply manual corrections (doc_id, old_label, new_label) to labels that haven't changed since the review.

    Returns a row per corrected document id with its status and its label now. Corrections that were not
    applied go to ``review`` beside the table.
    """
    judged = snapshots.materialize(upkeep.judge_corrections(table.read(), corrections), f"{table.root}/corrections")
    open_ones = corrections.join(judged.where("status <> 'applied'").select("doc_id", "status"), "doc_id")
    snapshots.publish(open_ones, f"{table.root}/review")
    change_in(table, judged.where("status = 'applied'").select("doc_id", "outcome_id"))
    return judged


def fill_missing_courses(spark: SparkSession, root: str) -> DataFrame:
    """The question documents, those without a course with the course of their book."""
    lake, table = load_questions(spark, root, "fill_courses")
    return fill_missing_courses_in(table, lake.books)


def remove_retired_books(spark: SparkSession, root: str) -> DataFrame:
    """The question documents without those of deleted and superseded books, which are archived."""
    lake, table = load_questions(spark, root, "retired_books")
    return remove_retired_books_in(table, lake.books, lake.legacy_books)


def save_labels_to_history(spark: SparkSession, root: str) -> DataFrame:
    """Labels of indexed questions that the label history lacks; publishes the history with them added, and the
    keys whose documents disagree for review."""
    lake = Lake(spark, root)
    base = session.work_path(spark, "label_history")
    found = snapshots.materialize(upkeep.labels_for_history(questions.documents(lake.questions), lake.outcome_history), f"{base}/found")
    new = found.where(F.size("labels") == 1).select(*bf.QUESTION_KEY, F.get("labels", 0).alias("outcome_id"))
    snapshots.publish(lake.outcome_history.select(*new.columns).unionByName(new), f"{base}/history")
    snapshots.publish(found.where(F.size("labels") > 1), f"{base}/review")
    return new


def refresh_index(
    spark: SparkSession,
    root: str,
    client_factory: Callable[[], remote.BatchClient] = clients.DryRunModel,
) -> DataFrame:
    """Drop questions of retired books, fill missing courses and labels, and tell the search index the differences.

    Returns them and writes them as files for a bulk load as well.
    """
    lake, table = load_questions(spark, root, "refresh_index")
    before = table.read()
    remove_retired_books_in(table, lake.books, lake.legacy_books)
    fill_missing_courses_in(table, lake.books)
    run = backfill.BackfillRun.fresh(spark, "refresh_labels", client_factory=client_factory)
    after = backfill.backfill_table(table, lake.outcome_history, run).snapshot
    actions = snapshots.materialize(upkeep.index_actions(before, after), f"{table.root}/actions")
    snapshots.publish(upkeep.bulk_lines(actions), f"{table.root}/bulk", fmt="text")
    return actions


