"""The question index export: raw lines to typed documents plus a quarantine.

Each line carries a document id, its indexing time and the document as JSON text. A line is a
document when its body is a JSON object. Numeric members (course, book, test, question number,
label) count when they are JSON integers or JSON strings of ASCII digits; anything else is NULL.
Absent text becomes ``''`` and JSON-null text stays NULL, since the backfill treats them
differently. Repeated lines of one document are exact copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync import schemas
from shelfsync.functions import json as js
from shelfsync.functions.ids import json_integer_member
from shelfsync.operators.lookup import one_row_per_key
from shelfsync.sources.buckets import within_buckets

# Member names of an index document and the typed columns they feed.
NUMERIC_MEMBERS = {
    "course_id": "DersId",
    "book_id": "KitapId",
    "test_id": "TestId",
    "question_no": "SoruNo",
    "outcome_id": "KazanimId",
}
TEXT_MEMBER = "SoruMetin"

DOCUMENT_COLUMNS = ["doc_id", "indexed_at", "course_id", "book_id", "test_id", "question_no", "question_text", "outcome_id"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed members and an ``is_document`` flag to raw export lines (no dedup).

    Bodies are read with the declared document shape ``schemas.QUESTION_BODY``.
    """
    parsed = lines.select("doc_id", "indexed_at", "body", js.parse_shaped(F.col("body"), schemas.QUESTION_BODY).alias("_doc"))
    doc = F.col("_doc")
    typed = [json_integer_member(js.field_json(doc, name)).alias(column) for column, name in NUMERIC_MEMBERS.items()]
    return parsed.select(
        "doc_id",
        "indexed_at",
        "body",
        doc.isNotNull().alias("is_document"),
        *typed,
        js.field_text(doc, TEXT_MEMBER, absent="").alias("question_text"),
    )


def documents(lines: DataFrame, where: Column | None = None) -> DataFrame:
    """Typed question documents, one per document id.

    ``where`` keeps only documents matching a condition on the typed columns. It is applied
    before the dedup shuffle, which is exact because the lines of one document are copies.
    """
    return once(lines_of_documents(lines, where))


def lines_of_documents(lines: DataFrame, where: Column | None = None) -> DataFrame:
    """Typed question documents, one per line, so that repeated lines give copies."""
    parsed = parse_lines(lines).where(F.col("is_document"))
    return (parsed if where is None else parsed.where(where)).select(*DOCUMENT_COLUMNS)


def once(docs: DataFrame) -> DataFrame:
    """Of the copies of a document one."""
    return one_row_per_key(docs, within_buckets(docs, "doc_id"))


def split_lines(lines: DataFrame) -> DataFrame:
    """Documents and bad lines in one pass: one row per document id with ``is_document``, the
    typed columns (NULL for bad lines) and ``body`` (kept only for bad lines).

    Written with ``partitionBy("is_document")`` this yields the document table and the
    quarantine from a single parse and a single shuffle.
    """
    parsed = parse_lines(lines)
    kept_body = F.when(~F.col("is_document"), F.col("body")).alias("body")
    return one_row_per_key(parsed.select(*DOCUMENT_COLUMNS, kept_body, "is_document"), ["doc_id"])


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines whose body is not a JSON object, once per document id."""
    bad = lines.select(
        "doc_id", "indexed_at", "body", js.parse_shaped(F.col("body"), schemas.QUESTION_BODY).isNull().alias("_bad")
    )
    return one_row_per_key(bad.where("_bad").drop("_bad"), ["doc_id"])


def merge_documents(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge the typed documents of a later export batch into those at hand by document id.

    New ids are inserted; for an id in both, the row with the later ``indexed_at`` wins and the
    batch row wins a tie, so merging the same batch twice changes nothing. The choice is one
    partial aggregate per id (``max_by``), so overlapping batches never duplicate a document.
    """
    keys = within_buckets(current, "doc_id")
    columns = [*keys[:-1], *DOCUMENT_COLUMNS]
    tagged = current.select(*columns, F.lit(0).alias("_from_batch")).unionByName(incoming.select(*columns, F.lit(1).alias("_from_batch")))
    row = F.struct(*[F.col(c) for c in DOCUMENT_COLUMNS])
    merged = tagged.groupBy(*keys).agg(F.max_by(row, F.struct("indexed_at", "_from_batch")).alias("_row"))
    return merged.select(*[F.col(f"_row.{c}").alias(c) for c in DOCUMENT_COLUMNS])


def _member_sql(name: str) -> str:
    path = f"'$.{name}'"
    return (
        f"CASE WHEN json_type(body, {path}) IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(body, {path}) AS BIGINT) "
        f"WHEN json_type(body, {path}) = 'VARCHAR' AND regexp_full_match(json_extract_string(body, {path}), '[0-9]+') "
        f"THEN TRY_CAST(json_extract_string(body, {path}) AS BIGINT) END"
    )


# DuckDB statement of the typed documents, as a CTE named ``documents`` over a ``questions`` view.
DOCUMENTS_CTE = (
    "documents AS (SELECT DISTINCT ON (doc_id) doc_id, indexed_at, "
    + ", ".join(f"{_member_sql(name)} AS {column}" for column, name in NUMERIC_MEMBERS.items())
    + ", CASE WHEN json_type(body, '$.SoruMetin') IS NULL THEN '' "
    "WHEN json_type(body, '$.SoruMetin') = 'NULL' THEN NULL "
    "WHEN json_type(body, '$.SoruMetin') = 'VARCHAR' THEN json_extract_string(body, '$.SoruMetin') "
    "ELSE json_extract(body, '$.SoruMetin')::VARCHAR END AS question_text "
    "FROM questions WHERE regexp_matches(body, '^[ \\t\\n\\r]*[{]') AND json_valid(body) ORDER BY doc_id)"
)

# DuckDB statement of the quarantine: lines whose body is not a JSON object, once per id.
QUARANTINE_CTE = (
    "quarantine AS (SELECT DISTINCT ON (doc_id) doc_id, indexed_at, body FROM questions "
    "WHERE NOT (regexp_matches(body, '^[ \\t\\n\\r]*[{]') AND json_valid(body)))"
)

INGEST_QUESTIONS_SQL = f"WITH {DOCUMENTS_CTE} SELECT * FROM documents"
