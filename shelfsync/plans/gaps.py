"""Eligible catalog books and the ones missing from the question index.

A book should be indexed when its publisher is active and not excluded, it is not deleted, it
has at least one live test with questions, an e-book version is set, no packaged executable is
configured, and it is not a superseded (legacy) book. The report has one row per distinct
combination of publisher, book, details and settings columns, so a book with differing
settings rows appears more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.operators.antijoin import anti_join_not_in
from shelfsync.plans.index import indexed_books
from shelfsync.sources.tables import Lake

DEFAULT_EXCLUDED_PUBLISHERS = (117,)

GAP_COLUMNS = [
    "publisher_id",
    "publisher_name",
    "domain",
    "book_id",
    "title",
    "creates_mock_exam",
    "ebook_id",
    "zip_version",
    "is_ebook",
    "ebook_version",
]


def live_tests(tests: DataFrame) -> DataFrame:
    """Tests that are not deleted and have questions (NULL flags and counts never qualify)."""
    return tests.where((F.col("is_deleted") == F.lit(False)) & (F.col("question_count") > 0))


def live_test_books(tests: DataFrame) -> DataFrame:
    """Books with at least one live test: ``book_id``, ``live_tests``, ``questions``."""
    return (
        live_tests(tests)
        .where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("live_tests"), F.sum("question_count").alias("questions"))
    )


def eligible_catalog_rows(lake: Lake, excluded_publishers: Sequence[int] = DEFAULT_EXCLUDED_PUBLISHERS) -> DataFrame:
    """Distinct eligible combinations of the ten report columns."""
    publishers = lake.publishers.where(
        (F.col("is_active") == F.lit(True)) & ~F.col("publisher_id").isin(*excluded_publishers)
    ).select("publisher_id", "publisher_name", "domain")
    books = lake.books.where(F.col("is_deleted") == F.lit(False)).select("book_id", "title", "ebook_id", "publisher_id")
    settings = lake.ebook_settings.where(F.col("ebook_version").isNotNull()).select(
        "book_id", "zip_version", "is_ebook", "ebook_version"
    )
    details = lake.book_details.where(F.col("package_exe").isNull()).select("book_id", "creates_mock_exam")
    # A semi join on live tests keeps the combinations without fanning out per test.
    tested = books.join(live_tests(lake.tests).select("book_id").distinct(), "book_id", "left_semi")
    not_legacy = anti_join_not_in(tested, "book_id", lake.legacy_books, "legacy_book_id")
    rows = (
        not_legacy.join(publishers, "publisher_id")
        .join(settings, "book_id")
        .join(details, "book_id")
    )
    return rows.select(*GAP_COLUMNS).distinct()


def find_index_gaps(lake: Lake, docs: DataFrame, excluded_publishers: Sequence[int] = DEFAULT_EXCLUDED_PUBLISHERS) -> DataFrame:
    """Eligible rows whose book has no document in the index, by publisher then book."""
    eligible = eligible_catalog_rows(lake, excluded_publishers)
    indexed = indexed_books(docs).select("book_id")
    return eligible.join(indexed, "book_id", "left_anti").select(*GAP_COLUMNS).orderBy("publisher_id", "book_id")


def stale_index_books(lake: Lake, docs: DataFrame, excluded_publishers: Sequence[int] = DEFAULT_EXCLUDED_PUBLISHERS) -> DataFrame:
    """Indexed books that are not eligible, with whether they exist in the catalog at all."""
    eligible = eligible_catalog_rows(lake, excluded_publishers).select("book_id").distinct()
    stale = indexed_books(docs).join(eligible, "book_id", "left_anti")
    catalog = lake.books.select("book_id", F.lit(True).alias("in_catalog"), "is_deleted")
    return stale.join(catalog, "book_id", "left").select(
        "book_id",
        "documents",
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
        "is_deleted",
    )


def indexed_legacy_books(lake: Lake, docs: DataFrame) -> DataFrame:
    """Legacy books that still have documents in the index."""
    legacy = lake.legacy_books.where(F.col("legacy_book_id").isNotNull()).select(
        F.col("legacy_book_id").alias("book_id")
    ).distinct()
    return indexed_books(docs).join(legacy, "book_id", "left_semi")


def gap_summary_by_publisher(lake: Lake, docs: DataFrame, excluded_publishers: Sequence[int] = DEFAULT_EXCLUDED_PUBLISHERS) -> DataFrame:
    """Per publisher: eligible books, missing books, gap rows and the missing share."""
    eligible = eligible_catalog_rows(lake, excluded_publishers)
    indexed = indexed_books(docs).select("book_id", F.lit(True).alias("_indexed"))
    flagged = eligible.select("publisher_id", "book_id").join(indexed, "book_id", "left")
    missing = F.col("_indexed").isNull()
    return (
        flagged.groupBy("publisher_id")
        .agg(
            F.count_distinct("book_id").alias("eligible_books"),
            F.count_distinct(F.when(missing, F.col("book_id"))).alias("missing_books"),
            F.count_if(missing).alias("gap_rows"),
        )
        .withColumn("missing_share", F.col("missing_books") / F.col("eligible_books"))
    )


# DuckDB statements of the gap queries, over views named as the tables.
ELIGIBLE_CTE = """eligible AS (
  SELECT DISTINCT p.publisher_id, p.publisher_name, p.domain, b.book_id, b.title, d.creates_mock_exam,
         b.ebook_id, s.zip_version, s.is_ebook, s.ebook_version
  FROM books b
  JOIN publishers p ON p.publisher_id = b.publisher_id
  JOIN ebook_settings s ON s.book_id = b.book_id
  JOIN book_details d ON d.book_id = b.book_id
  JOIN tests t ON t.book_id = b.book_id
  WHERE p.is_active AND p.publisher_id <> 117 AND b.is_deleted = false AND t.is_deleted = false
    AND t.question_count > 0 AND s.ebook_version IS NOT NULL AND d.package_exe IS NULL
    AND b.book_id NOT IN (SELECT legacy_book_id FROM legacy_books))"""

INDEXED_CTE = """indexed AS (
  SELECT book_id, count(*) AS documents FROM documents WHERE book_id IS NOT NULL GROUP BY book_id)"""

ELIGIBLE_CATALOG_ROWS_SQL = f"WITH {ELIGIBLE_CTE} SELECT * FROM eligible"

FIND_INDEX_GAPS_SQL = f"""WITH {{documents}}, {ELIGIBLE_CTE}, {INDEXED_CTE}
SELECT * FROM eligible WHERE book_id NOT IN (SELECT book_id FROM indexed) ORDER BY publisher_id, book_id"""

DISTINCT_INDEXED_BOOKS_SQL = f"WITH {{documents}}, {INDEXED_CTE} SELECT book_id, documents FROM indexed"

LIVE_TEST_BOOKS_SQL = """SELECT book_id, count(*) AS live_tests, sum(question_count) AS questions FROM tests
WHERE is_deleted = false AND question_count > 0 AND book_id IS NOT NULL GROUP BY book_id"""

INDEXED_LEGACY_BOOKS_SQL = f"""WITH {{documents}}, {INDEXED_CTE}
SELECT book_id, documents FROM indexed WHERE book_id IN (SELECT legacy_book_id FROM legacy_books)"""

STALE_INDEX_BOOKS_SQL = f"""WITH {{documents}}, {ELIGIBLE_CTE}, {INDEXED_CTE}
SELECT i.book_id, i.documents, b.book_id IS NOT NULL AS in_catalog, b.is_deleted
FROM indexed i LEFT JOIN books b ON b.book_id = i.book_id
WHERE i.book_id NOT IN (SELECT book_id FROM eligible)"""

GAP_SUMMARY_BY_PUBLISHER_SQL = f"""WITH {{documents}}, {ELIGIBLE_CTE}, {INDEXED_CTE},
gaps AS (SELECT * FROM eligible WHERE book_id NOT IN (SELECT book_id FROM indexed))
SELECT e.publisher_id, count(DISTINCT e.book_id) AS eligible_books,
       (SELECT count(DISTINCT g.book_id) FROM gaps g WHERE g.publisher_id = e.publisher_id) AS missing_books,
       (SELECT count(*) FROM gaps g WHERE g.publisher_id = e.publisher_id) AS gap_rows,
       (SELECT count(DISTINCT g.book_id) FROM gaps g WHERE g.publisher_id = e.publisher_id)
         / count(DISTINCT e.book_id) AS missing_share
FROM eligible e GROUP BY e.publisher_id"""


def unindexed_live_tests(lake: Lake, docs: DataFrame) -> DataFrame:
    """Live tests of catalog books with no document in the index under that test and book.

    The gap report at the grain of tests: which tests of existing books still need indexing.
    """
    tests = live_tests(lake.tests).select("test_id", "book_id", "question_count")
    in_catalog = tests.join(lake.books.select("book_id").distinct(), "book_id", "left_semi")
    indexed = docs.where(F.col("test_id").isNotNull() & F.col("book_id").isNotNull()).select("test_id", "book_id").distinct()
    return in_catalog.join(indexed, ["test_id", "book_id"], "left_anti").select("test_id", "book_id", "question_count")


UNINDEXED_LIVE_TESTS_SQL = """WITH {documents}
SELECT t.test_id, t.book_id, t.question_count FROM tests t
WHERE t.is_deleted = false AND t.question_count > 0
  AND t.book_id IN (SELECT book_id FROM books WHERE book_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM documents d WHERE d.test_id = t.test_id AND d.book_id = t.book_id)"""
