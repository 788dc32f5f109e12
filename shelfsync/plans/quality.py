"""Data quality checks over the catalog, the index export and the request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from shelfsync.functions.paths import archive_host, archive_layout
from shelfsync.operators.keys import distinct_keys
from shelfsync.sources.tables import Lake

# Unicode white space (the White_Space property, which includes the no-break space).
_BLANK = "^\\p{IsWhite_Space}*$"


def repeated_question_lines(lines: DataFrame) -> DataFrame:
    """Document ids on more than one export line, and whether those lines are identical."""
    return (
        lines.groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            (F.count_distinct(F.struct("indexed_at", "body")) == 1).alias("identical"),
        )
        .where(F.col("lines") >= 2)
    )


def duplicate_question_keys(docs: DataFrame) -> DataFrame:
    """Question keys shared by at least two documents, with their ids and distinct labels."""
    keyed = docs.where(F.col("book_id").isNotNull() & F.col("test_id").isNotNull() & F.col("question_no").isNotNull())
    return (
        keyed.groupBy("book_id", "test_id", "question_no")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.sort_array(F.collect_list("doc_id")).alias("doc_ids"),
            F.sort_array(F.collect_set("outcome_id")).alias("labels"),
        )
        .where(F.col("documents") >= 2)
    )


def publisher_archive_hosts(publishers: DataFrame, shared_domain: str) -> DataFrame:
    """Per publisher: archive host, path layout and how many publishers share the host."""
    hosts = publishers.select("publisher_id", "domain", archive_host(F.col("domain")).alias("host"))
    sharing = hosts.where(F.col("host").isNotNull()).groupBy("host").agg(F.count(F.lit(1)).alias("sharing_publishers"))
    return hosts.join(sharing, "host", "left").select(
        "publisher_id", "domain", "host", archive_layout(F.col("host"), shared_domain).alias("layout"), "sharing_publishers"
    )


def settings_fanout_books(ebook_settings: DataFrame, book_details: DataFrame) -> DataFrame:
    """Books with several settings or detail rows, with total and distinct row counts."""
    settings = ebook_settings.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("settings_rows"),
        F.count_distinct(F.struct("zip_version", "is_ebook", "ebook_version")).alias("distinct_settings"),
    )
    details = book_details.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("detail_rows"),
        F.count_distinct(F.struct("creates_mock_exam", "package_exe")).alias("distinct_details"),
    )
    joined = settings.join(details, "book_id", "full")
    counts = ["settings_rows", "distinct_settings", "detail_rows", "distinct_details"]
    return joined.select("book_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]).where(
        (F.col("settings_rows") > 1) | (F.col("detail_rows") > 1)
    )


# Foreign references of the catalog and history tables: (reference name, child table, child
# column, parent table, parent column).
REFERENCES = [
    ("books.course_id", "books", "course_id", "courses", "course_id"),
    ("books.publisher_id", "books", "publisher_id", "publishers", "publisher_id"),
    ("ebook_settings.book_id", "ebook_settings", "book_id", "books", "book_id"),
    ("book_details.book_id", "book_details", "book_id", "books", "book_id"),
    ("tests.book_id", "tests", "book_id", "books", "book_id"),
    ("legacy_books.legacy_book_id", "legacy_books", "legacy_book_id", "books", "book_id"),
    ("outcome_history.book_id", "outcome_history", "book_id", "books", "book_id"),
    ("outcome_history.test_id", "outcome_history", "test_id", "tests", "test_id"),
]


def catalog_orphans(lake: Lake) -> DataFrame:
    """Per reference: rows and distinct values pointing at a missing parent, and NULL-or-0 rows."""
    parts = []
    for name, child, column, parent, parent_column in REFERENCES:
        values = lake.table(child).select(F.col(column).alias("_value"))
        parents = distinct_keys(lake.table(parent), parent_column, "_value").withColumn("_found", F.lit(True))
        flagged = values.join(parents, "_value", "left")
        missing_value = F.col("_value").isNull() | (F.col("_value") == 0)
        orphan = ~missing_value & F.col("_found").isNull()
        parts.append(
            flagged.agg(
                F.count_if(orphan).alias("orphan_rows"),
                F.count_distinct(F.when(orphan, F.col("_value"))).alias("orphan_values"),
                F.count_if(missing_value).alias("null_or_zero"),
            ).select(F.lit(name).alias("reference"), "orphan_rows", "orphan_values", "null_or_zero")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


PROFILED_TABLES = (
    "courses",
    "publishers",
    "books",
    "ebook_settings",
    "book_details",
    "tests",
    "legacy_books",
    "outcome_history",
    "api_requests",
)


def _column_profile(df: DataFrame, column: str) -> list[Column]:
    dtype = df.schema[column].dataType
    c = F.col(column)
    is_string = isinstance(dtype, StringType)
    is_integer = isinstance(dtype, (LongType, IntegerType))
    return [
        F.count_if(c.isNull()).alias(f"{column}__nulls"),
        (F.count_if(c.isNotNull() & c.rlike(_BLANK)) if is_string else F.lit(None).cast("bigint")).alias(f"{column}__blanks"),
        (F.count_if(c == 0) if is_integer else F.lit(None).cast("bigint")).alias(f"{column}__zeros"),
        F.count_distinct(c).alias(f"{column}__distinct"),
    ]


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls, blank strings, zero integers and distinct values.

    All columns of a table are profiled in one aggregate (one scan), then unpivoted.
    """
    columns = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for column in columns:
        aggs.extend(_column_profile(df, column))
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(f"{column}__nulls").alias("nulls"),
                F.col(f"{column}__blanks").alias("blanks"),
                F.col(f"{column}__zeros").alias("zeros"),
                F.col(f"{column}__distinct").alias("distinct_values"),
            )
            for column in columns
        ]
    )
    return wide.select(F.col("__rows").alias("rows"), F.explode(entries).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        "e.column_name",
        "rows",
        "e.nulls",
        "e.blanks",
        "e.zeros",
        "e.distinct_values",
    )


def catalog_null_profile(lake: Lake, tables: tuple[str, ...] = PROFILED_TABLES) -> DataFrame:
    parts = [null_profile(lake.table(name), name) for name in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_index_documents(docs: DataFrame, books: DataFrame) -> DataFrame:
    """Documents without a book id ('no_book_id') or with one that is not a book ('unknown_book')."""
    no_id = docs.where(F.col("book_id").isNull() | (F.col("book_id") == 0)).select(
        "doc_id", "book_id", F.lit("no_book_id").alias("reason")
    )
    with_id = docs.where(F.col("book_id").isNotNull() & (F.col("book_id") != 0))
    unknown = with_id.join(distinct_keys(books, "book_id"), "book_id", "left_anti").select(
        "doc_id", "book_id", F.lit("unknown_book").alias("reason")
    )
    return no_id.unionByName(unknown)


def test_question_count_mismatch(tests: DataFrame, docs: DataFrame) -> DataFrame:
    """Live-or-not-deleted tests whose declared question count differs from the indexed one."""
    indexed = (
        docs.where(F.col("question_no").isNotNull() & F.col("test_id").isNotNull() & F.col("book_id").isNotNull())
        .groupBy("test_id", "book_id")
        .agg(F.count_distinct("question_no").alias("indexed_questions"))
    )
    kept = tests.where(F.col("is_deleted") == F.lit(False)).select("test_id", "book_id", "question_count")
    joined = kept.join(indexed, ["test_id", "book_id"], "left").withColumn(
        "indexed_questions", F.coalesce(F.col("indexed_questions"), F.lit(0)).cast("bigint")
    )
    return joined.where(F.col("indexed_questions") != F.coalesce(F.col("question_count"), F.lit(0))).select(
        "test_id", "book_id", "question_count", "indexed_questions"
    )


# DuckDB statements of the quality queries, over views named as the tables and a ``documents`` CTE.
REPEATED_QUESTION_LINES_SQL = """SELECT doc_id, count(*) AS lines, count(DISTINCT (indexed_at, body)) = 1 AS identical
FROM questions GROUP BY doc_id HAVING count(*) >= 2"""

DUPLICATE_QUESTION_KEYS_SQL = """WITH {documents}
SELECT book_id, test_id, question_no, count(*) AS documents, list_sort(list(doc_id)) AS doc_ids,
       coalesce(list_sort(list(DISTINCT outcome_id) FILTER (WHERE outcome_id IS NOT NULL)), []) AS labels
FROM documents WHERE book_id IS NOT NULL AND test_id IS NOT NULL AND question_no IS NOT NULL
GROUP BY book_id, test_id, question_no HAVING count(*) >= 2"""

PUBLISHER_ARCHIVE_HOSTS_SQL = """WITH h AS (
  SELECT publisher_id, domain, CASE WHEN domain IS NOT NULL AND domain <> '' THEN replace(domain, 'www.', '') END AS host
  FROM publishers)
SELECT publisher_id, domain, host,
       CASE WHEN host IS NULL THEN 'none' WHEN host = 'shared.example' THEN 'shared' ELSE 'own' END AS layout,
       CASE WHEN host IS NOT NULL THEN count(*) OVER (PARTITION BY host) END AS sharing_publishers
FROM h"""

SETTINGS_FANOUT_BOOKS_SQL = """WITH s AS (
  SELECT book_id, count(*) AS settings_rows, count(DISTINCT (zip_version, is_ebook, ebook_version)) AS distinct_settings
  FROM ebook_settings GROUP BY book_id),
d AS (
  SELECT book_id, count(*) AS detail_rows, count(DISTINCT (creates_mock_exam, package_exe)) AS distinct_details
  FROM book_details GROUP BY book_id)
SELECT coalesce(s.book_id, d.book_id) AS book_id, coalesce(settings_rows, 0) AS settings_rows,
       coalesce(distinct_settings, 0) AS distinct_settings, coalesce(detail_rows, 0) AS detail_rows,
       coalesce(distinct_details, 0) AS distinct_details
FROM s FULL JOIN d ON s.book_id = d.book_id
WHERE coalesce(settings_rows, 0) > 1 OR coalesce(detail_rows, 0) > 1"""


def _orphans_sql(name: str, child: str, column: str, parent: str, parent_column: str) -> str:
    orphan = f"({column} IS NOT NULL AND {column} <> 0 AND {column} NOT IN (SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL))"
    return (
        f"SELECT '{name}' AS reference, count(*) FILTER (WHERE {orphan}) AS orphan_rows, "
        f"count(DISTINCT {column}) FILTER (WHERE {orphan}) AS orphan_values, "
        f"count(*) FILTER (WHERE {column} IS NULL OR {column} = 0) AS null_or_zero FROM {child}"
    )


CATALOG_ORPHANS_SQL = "\nUNION ALL\n".join(_orphans_sql(*reference) for reference in REFERENCES)

ORPHAN_INDEX_DOCUMENTS_SQL = """WITH {documents}
SELECT doc_id, book_id, CASE WHEN book_id IS NULL OR book_id = 0 THEN 'no_book_id' ELSE 'unknown_book' END AS reason
FROM documents
WHERE book_id IS NULL OR book_id = 0 OR book_id NOT IN (SELECT book_id FROM books WHERE book_id IS NOT NULL)"""

TEST_QUESTION_COUNT_MISMATCH_SQL = """WITH {documents},
indexed AS (SELECT test_id, book_id, count(DISTINCT question_no) AS n FROM documents
            WHERE question_no IS NOT NULL GROUP BY test_id, book_id)
SELECT t.test_id, t.book_id, t.question_count, coalesce(i.n, 0) AS indexed_questions
FROM tests t LEFT JOIN indexed i ON i.test_id = t.test_id AND i.book_id = t.book_id
WHERE t.is_deleted = false AND coalesce(i.n, 0) <> coalesce(t.question_count, 0)"""
