"""Reports that compare the index, the catalog and the file server, for people who mend what differs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.paths import ZIP_FOLDER
from shelfsync.operators.remote import reply_key
from shelfsync.plans import backfill as bf
from shelfsync.plans import catalog, gaps
from shelfsync.plans import marking as mk
from shelfsync.plans.upkeep import missing
from shelfsync.sources.requests import single_id_sql
from shelfsync.sources.tables import Lake


def missing_books(lake: Lake, docs: DataFrame) -> DataFrame:
    """Every book that the index should have and hasn't, with its catalog report row and archive path.

    ``status`` is 'located', 'no_path' if the path's inputs are incomplete, or 'no_course' if the book has no report row.
    """
    books = gaps.find_index_gaps(lake, docs).select("book_id").distinct()
    enriched = catalog.enrich_books(lake).withColumn("_found", F.lit(True))
    status = F.when(F.col("_found").isNull(), "no_course").when(F.col("path").isNull(), "no_path").otherwise("located")
    return books.join(enriched, "book_id", "left").select("book_id", status.alias("status"), *[c for c in catalog.REPORT_COLUMNS if c != "book_id"])


def book_status(lake: Lake, docs: DataFrame) -> DataFrame:
    """Where every catalog book stands, one row per book: archive path, eligibility for the index, documents, missing
    labels and marking requests. Each side is counted per book before it is joined."""
    flag = F.lit(True)
    with_path = catalog.enrich_books(lake).where(F.col("path").isNotNull()).select("book_id", flag.alias("has_path"))
    eligible = gaps.eligible_catalog_rows(lake).select("book_id").distinct().withColumn("eligible", flag)
    counted = docs.groupBy("book_id").agg(F.count(F.lit(1)).alias("documents"), F.count_if(missing("outcome_id")).alias("unlabelled"))
    marked = mk.parse_mark_requests(lake.api_requests).where("status = 'ok'").groupBy("book_id").agg(F.count(F.lit(1)).alias("mark_requests"))
    joined = lake.books.select("book_id", "title", "publisher_id", "is_deleted")
    for side in (with_path, eligible, counted, marked):
        joined = joined.join(side, "book_id", "left")
    return joined.select(
        "book_id", "title", "publisher_id", "is_deleted",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("has_path", "eligible")],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("documents", "unlabelled", "mark_requests")],
    )


def index_mismatches(docs: DataFrame, books: DataFrame, tests: DataFrame) -> DataFrame:
    """Documents whose course or test contradicts the catalog, one row per problem."""
    of_book = books.select("book_id", F.col("course_id").alias("_course"))
    of_test = tests.select("test_id", F.lit(True).alias("_test"), F.col("book_id").alias("_book"))
    joined = docs.select("doc_id", "course_id", "book_id", "test_id").join(of_book, "book_id", "left").join(of_test, "test_id", "left")

    def problem(name: str, condition: Column, found: str, expected: Column) -> Column:
        return F.when(condition, F.struct(F.lit(name).alias("problem"), F.col(found).alias("found"), expected.cast("bigint").alias("expected")))

    def differ(a: str, b: str) -> Column:
        return ~missing(a) & ~missing(b) & (F.col(a) != F.col(b))

    problems = F.array(
        problem("course_differs", differ("course_id", "_course"), "course_id", F.col("_course")),
        problem("unknown_test", ~missing("test_id") & F.col("_test").isNull(), "test_id", F.lit(None)),
        problem("test_of_other_book", F.col("_test").isNotNull() & differ("book_id", "_book"), "book_id", F.col("_book")),
    )
    return joined.select("doc_id", F.inline(F.array_compact(problems)))


def outcome_coverage(docs: DataFrame, books: DataFrame) -> DataFrame:
    """Per indexed book with a course: how many of the course's outcomes its questions cover, and which are missing.

    Outcomes of a course and of a book are sets of ids, which stay small however many questions there are.
    """
    labelled = docs.where(~missing("outcome_id"))
    of_course = labelled.where(~missing("course_id")).groupBy("course_id").agg(F.collect_set("outcome_id").alias("all"))
    of_book = docs.groupBy("book_id").agg(F.collect_set(F.when(~missing("outcome_id"), F.col("outcome_id"))).alias("own"), F.count_if(missing("outcome_id")).alias("unlabelled"))
    joined = books.where(~missing("course_id")).select("book_id", "course_id").join(of_book, "book_id").join(of_course, "course_id", "left")
    none = F.array().cast("array<bigint>")
    sets = joined.select("book_id", "course_id", F.coalesce("all", none).alias("all"), "own", "unlabelled")
    return sets.select(
        "book_id", "course_id",
        F.size("all").cast("bigint").alias("outcomes"),
        F.size(F.array_intersect("all", "own")).cast("bigint").alias("covered"),
        F.sort_array(F.array_except("all", "own")).alias("missing"),
        "unlabelled",
    )


def catalog_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """The books that two catalog reports don't share: added, removed or changed, with the changed columns and the
    previous path. Null equals null and differs from an empty text."""
    rest = [c for c in catalog.REPORT_COLUMNS if c != "book_id"]
    old, new = (df.select("book_id", F.struct(*rest).alias(name)) for df, name in ((previous, "_old"), (current, "_new")))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), c) for c in rest]))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(F.size(changed) > 0, "changed")
    row = F.coalesce("_new", "_old")
    return old.join(new, "book_id", "full").select("book_id", change.alias("change"), changed.alias("_columns"), "_old", row.alias("_row")).where("change is not null").select(
        "book_id", "change", F.when(F.col("change") == "changed", F.col("_columns")).alias("changed_columns"), F.col("_old.path").alias("previous_path"), "_row.*"
    )


def _folded(path: str) -> Column:
    """The path with A-Z as a-z, as the file server takes them for the same."""
    return F.translate(path, string.ascii_uppercase, string.ascii_lowercase)


def archive_status(enriched: DataFrame, listed: DataFrame) -> DataFrame:
    """Per book with an expected or a listed archive: whether the file server has what the catalog derives.

    ``listed`` has a column ``path``. A listed path belongs to the book whose id follows the archive folder.
    """
    folder = ZIP_FOLDER.lower().replace("\\", "\\\\")
    files = listed.select(_folded("path").alias("file")).distinct()
    files = files.select(F.regexp_extract("file", rf"(?s)^.*\\{folder}\\(-?[0-9]+)-", 1).try_cast("bigint").alias("book_id"), "file")
    expected = enriched.where(F.col("path").isNotNull()).select("book_id", "path")
    # The expected file is marked before counting, so no list of files is gathered.
    marked = files.where(F.col("book_id").isNotNull()).join(expected.select(_folded("path").alias("file"), F.lit(True).alias("_expected")).distinct(), "file", "left")
    counted = marked.groupBy("book_id").agg(F.count(F.lit(1)).alias("files"), F.count("_expected").alias("_present"))
    status = F.when(F.col("path").isNull(), "left_over").when(F.col("files").isNull(), "missing").when(F.col("_present") > 0, "present").otherwise("differs")
    return expected.join(counted, "book_id", "full").select("book_id", status.alias("status"), "path", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"))


def questions_to_ask(docs: DataFrame) -> DataFrame:
    """The labelled documents that a label model could be asked about."""
    return docs.where(~missing("outcome_id") & ~missing("course_id") & F.col("question_text").isNotNull())


def label_model_accuracy(docs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per course: labelled documents, how many the model gives a label, how many the one they have, and their share."""
    labels = predictions.select(reply_key(bf.PAIR).alias("_key"), "label")
    joined = docs.select("course_id", "outcome_id", reply_key(bf.PAIR).alias("_key")).join(labels, "_key", "left")
    counted = joined.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(~missing("label")).alias("answered"), F.count_if(F.col("label") == F.col("outcome_id")).alias("correct")
    )
    return counted.withColumn("accuracy", F.col("correct") / F.col("documents"))


def books_left_unlabelled(docs: DataFrame, books: DataFrame) -> DataFrame:
    """Catalog books with unlabelled documents, and how many they have."""
    counted = docs.where(missing("outcome_id") & F.col("book_id").isNotNull()).groupBy("book_id").agg(F.count(F.lit(1)).alias("unlabelled"))
    return counted.join(books.select("book_id"), "book_id", "left_semi")


# DuckDB statements of the reviews over a ``documents`` CTE and the catalog views.
LOCATE_MISSING_BOOKS_SQL = f"""WITH {{documents}}, {gaps.ELIGIBLE_CTE}, {gaps.INDEXED_CTE}, {catalog.ENRICHED_CTE}
SELECT DISTINCT g.book_id, CASE WHEN e.book_id IS NULL THEN 'no_course' WHEN e.path IS NULL THEN 'no_path' ELSE 'located' END AS status,
       e.course_id, e.title, e.course_name, e.level, e.path, e.domain, e.legal_name, e.zip_version
FROM eligible g LEFT JOIN enriched e ON e.book_id = g.book_id WHERE g.book_id NOT IN (SELECT book_id FROM indexed)"""

BOOK_STATUS_REPORT_SQL = f"""WITH {{documents}}, {gaps.ELIGIBLE_CTE}, {catalog.ENRICHED_CTE}
SELECT b.book_id, b.title, b.publisher_id, b.is_deleted,
       b.book_id IN (SELECT book_id FROM enriched WHERE path IS NOT NULL) AS has_path,
       b.book_id IN (SELECT book_id FROM eligible) AS eligible,
       (SELECT count(*) FROM documents d WHERE d.book_id = b.book_id) AS documents,
       (SELECT count(*) FROM documents d WHERE d.book_id = b.book_id AND coalesce(d.outcome_id, 0) = 0) AS unlabelled,
       (SELECT count(*) FROM api_requests WHERE route = 'mark' AND {single_id_sql("payload")} = b.book_id) AS mark_requests
FROM books b"""

INDEX_CATALOG_MISMATCHES_SQL = """WITH {documents}
SELECT doc_id, 'course_differs' AS problem, d.course_id AS found, b.course_id AS expected
FROM documents d JOIN books b ON b.book_id = d.book_id WHERE d.course_id <> 0 AND b.course_id <> 0 AND d.course_id <> b.course_id
UNION ALL
SELECT doc_id, 'unknown_test', test_id, NULL FROM documents WHERE test_id <> 0 AND test_id NOT IN (SELECT test_id FROM tests)
UNION ALL
SELECT doc_id, 'test_of_other_book', d.book_id, t.book_id
FROM documents d JOIN tests t ON t.test_id = d.test_id WHERE d.book_id <> 0 AND t.book_id <> 0 AND d.book_id <> t.book_id"""

OUTCOME_COVERAGE_BY_BOOK_SQL = """WITH {documents},
outcomes AS (SELECT DISTINCT course_id, outcome_id FROM documents WHERE outcome_id <> 0),
listed AS (
  SELECT b.book_id, b.course_id, o.outcome_id,
         EXISTS (SELECT 1 FROM documents d WHERE d.book_id = b.book_id AND d.outcome_id = o.outcome_id) AS covered
  FROM books b LEFT JOIN outcomes o ON o.course_id = b.course_id
  WHERE b.course_id <> 0 AND b.book_id IN (SELECT book_id FROM documents WHERE book_id IS NOT NULL))
SELECT book_id, course_id, count(outcome_id) AS outcomes, count(*) FILTER (WHERE covered) AS covered,
       coalesce(list_sort(list(outcome_id) FILTER (WHERE outcome_id IS NOT NULL AND NOT covered)), []) AS missing,
       (SELECT count(*) FROM documents d WHERE d.book_id = l.book_id AND coalesce(d.outcome_id, 0) = 0) AS unlabelled
FROM listed l GROUP BY book_id, course_id"""


# The dry-run model gives every question of a course one label here (see ``clients.DryRunModel``).
EVALUATE_LABEL_MODEL_SQL = """WITH {documents},
asked AS (
  SELECT course_id, outcome_id, CASE WHEN length(question_text) % 7 > 2 THEN 200001 + 100 * course_id END AS label
  FROM documents WHERE coalesce(outcome_id, 0) <> 0 AND coalesce(course_id, 0) <> 0 AND question_text IS NOT NULL)
SELECT course_id, count(*) AS documents, count(label) AS answered, count(*) FILTER (WHERE label = outcome_id) AS correct,
       count(*) FILTER (WHERE label = outcome_id) / count(*) AS accuracy
FROM asked GROUP BY course_id"""

MARK_BOOKS_LEFT_UNLABELLED_SQL = f"""WITH {{documents}}, {bf.HISTORY_CTE}, {bf.ROUTED_CTE}, {bf.PREDICTED_CTE}, {bf.DECISIONS_CTE},
waiting AS (
  SELECT d.book_id, count(*) AS unlabelled FROM documents d LEFT JOIN decisions x ON x.doc_id = d.doc_id
  WHERE coalesce(CASE WHEN x.updated THEN x.new_label ELSE d.outcome_id END, 0) = 0 AND d.book_id IN (SELECT book_id FROM books)
  GROUP BY d.book_id),
sent AS (SELECT *, (((book_id + 97) % 5) + 5) % 5 AS m FROM waiting)
SELECT book_id, unlabelled, m > 1 AS ok, CASE m WHEN 0 THEN 500 WHEN 1 THEN 202 ELSE 200 END AS status_code,
       CASE m WHEN 0 THEN '{{"error":"internal"}}' WHEN 1 THEN '' END AS error_message
FROM sent"""
