"""Declared shapes of the catalog, index, history and request tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)


def struct_of(*fields: tuple[str, object]) -> StructType:
    """A struct of nullable fields from (name, type) pairs."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COURSES = struct_of(("course_id", LongType()), ("course_name", StringType()), ("course_level", StringType()))

PUBLISHERS = struct_of(
    ("publisher_id", LongType()),
    ("publisher_name", StringType()),
    ("legal_name", StringType()),
    ("domain", StringType()),
    ("is_active", BooleanType()),
)

BOOKS = struct_of(
    ("book_id", LongType()),
    ("title", StringType()),
    ("course_id", LongType()),
    ("publisher_id", LongType()),
    ("book_level", StringType()),
    ("ebook_id", LongType()),
    ("is_deleted", BooleanType()),
)

EBOOK_SETTINGS = struct_of(
    ("book_id", LongType()),
    ("zip_version", StringType()),
    ("is_ebook", BooleanType()),
    ("ebook_version", StringType()),
)

BOOK_DETAILS = struct_of(
    ("book_id", LongType()), ("creates_mock_exam", BooleanType()), ("package_exe", StringType())
)

TESTS = struct_of(
    ("test_id", LongType()),
    ("book_id", LongType()),
    ("is_deleted", BooleanType()),
    ("question_count", LongType()),
)

LEGACY_BOOKS = struct_of(("legacy_book_id", LongType()))

# The raw index export: one line per exported hit, the document as a JSON text.
QUESTION_LINES = struct_of(("doc_id", StringType()), ("indexed_at", TimestampType()), ("body", StringType()))

OUTCOME_HISTORY = struct_of(
    ("book_id", LongType()),
    ("test_id", LongType()),
    ("question_no", LongType()),
    ("outcome_id", LongType()),
)

API_REQUESTS = struct_of(
    ("request_id", LongType()),
    ("received_at", TimestampType()),
    ("route", StringType()),
    ("payload", StringType()),
)

TABLES: dict[str, StructType] = {
    "courses": COURSES,
    "publishers": PUBLISHERS,
    "books": BOOKS,
    "ebook_settings": EBOOK_SETTINGS,
    "book_details": BOOK_DETAILS,
    "tests": TESTS,
    "legacy_books": LEGACY_BOOKS,
    "questions": QUESTION_LINES,
    "outcome_history": OUTCOME_HISTORY,
    "api_requests": API_REQUESTS,
}

CATALOG_TABLES = ("courses", "publishers", "books", "ebook_settings", "book_details", "tests", "legacy_books")

# Typed question documents, one per document id.
DOCUMENTS = struct_of(
    ("doc_id", StringType()),
    ("indexed_at", TimestampType()),
    ("course_id", LongType()),
    ("book_id", LongType()),
    ("test_id", LongType()),
    ("question_no", LongType()),
    ("question_text", StringType()),
    ("outcome_id", LongType()),
)

QUARANTINE = struct_of(("doc_id", StringType()), ("indexed_at", TimestampType()), ("body", StringType()))

# One enriched catalog row, in report order.
BOOK_REPORT = struct_of(
    ("book_id", LongType()),
    ("course_id", LongType()),
    ("title", StringType()),
    ("course_name", StringType()),
    ("level", StringType()),
    ("path", StringType()),
    ("domain", StringType()),
    ("legal_name", StringType()),
    ("zip_version", StringType()),
)

GAP_REPORT = struct_of(
    ("publisher_id", LongType()),
    ("publisher_name", StringType()),
    ("domain", StringType()),
    ("book_id", LongType()),
    ("title", StringType()),
    ("creates_mock_exam", BooleanType()),
    ("ebook_id", LongType()),
    ("zip_version", StringType()),
    ("is_ebook", BooleanType()),
    ("ebook_version", StringType()),
)

MODEL_REPLIES = struct_of(
    ("course_id", LongType()),
    ("question_text", StringType()),
    ("status", LongType()),
    ("body", StringType()),
)

MARKING_REPLIES = struct_of(
    ("request_id", LongType()),
    ("attempt_no", LongType()),
    ("status_code", LongType()),
    ("body", StringType()),
    ("call_failed", BooleanType()),
)

SUCCESS_ENTRY = struct_of(("bookId", LongType()), ("confidence", DoubleType()), ("response", StringType()))
FAILURE_ENTRY = struct_of(
    ("bookId", LongType()),
    ("confidence", DoubleType()),
    ("status_code", LongType()),
    ("error_message", StringType()),
)
SUCCESS_LIST = ArrayType(SUCCESS_ENTRY)
FAILURE_LIST = ArrayType(FAILURE_ENTRY)


MARKING_ROUND_REPLIES = StructType(MARKING_REPLIES.fields + [StructField("round_no", LongType(), True)])

# Declared shapes of JSON bodies. Members are VARIANT so that each keeps its JSON type (an integer
# and a string of digits stay distinguishable) and an absent member stays distinct from JSON null.
QUESTION_BODY = StructType(
    [StructField(name, VariantType(), True) for name in ("DersId", "KitapId", "TestId", "SoruNo", "SoruMetin", "KazanimId")]
)
ID_REQUEST_BODY = StructType([StructField("kitap_ids", VariantType(), True)])
