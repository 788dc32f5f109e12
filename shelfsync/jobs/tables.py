"""Maintained tables: the typed question documents in buckets by document id.

Merging an export batch and writing labels rewrite only the buckets that hold one of the documents
concerned. Each change is a new version, and readers see the last complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync import schemas
from shelfsync.operators.lookup import one_row_per_key
from shelfsync.plans import backfill as bf
from shelfsync.sources import questions, snapshots
from shelfsync.sources.buckets import BucketedTable


def question_table(spark: SparkSession, root: str, **sizes: int) -> BucketedTable:
    """The table of typed documents below ``root``. ``sizes`` may give its first ``buckets`` and ``bucket_bytes``."""
    return BucketedTable(spark, root, schemas.DOCUMENTS, ["doc_id"], **sizes)


def load_lines(table: BucketedTable, lines: DataFrame) -> None:
    """Make the documents of export lines the whole content of the table."""
    # The typed documents take about as much room as the lines; twice that leaves some to grow.
    table.replace(questions.lines_of_documents(lines), questions.once, 2 * snapshots.bytes_of(lines))


def merge_question_batch(table: BucketedTable, quarantine_root: str, batch_lines: DataFrame) -> DataFrame:
    """Merge export lines into the table and return its new content.

    Lines that are not JSON objects are appended to the quarantine store.
    """
    snapshots.append_store(questions.quarantine(batch_lines), quarantine_root)
    # Copies within the batch are merged along with the documents at hand, in one shuffle.
    return table.read(table.update(questions.lines_of_documents(batch_lines), questions.merge_documents, dealt=True))


def update_labels(table: BucketedTable, decisions: DataFrame) -> DataFrame:
    """Set the labels that ``decisions`` gives to documents; returns the new content."""
    return table.read(table.amend(decisions.where("updated").select("doc_id", "new_label", "updated"), bf.apply_label_updates))


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """Quarantined lines over all merges, once per document id."""
    return one_row_per_key(snapshots.read_store(spark, quarantine_root, schemas.QUARANTINE), ["doc_id"])
