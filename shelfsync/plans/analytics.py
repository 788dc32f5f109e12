"""Reports over the index, the catalog and the request log: rollups, top-k and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions.ids import parse_id_text
from shelfsync.plans.gaps import live_tests
from shelfsync.plans.index import indexed_books
from shelfsync.sources import requests as req
from shelfsync.sources.tables import Lake

SINGLE_ID_ROUTES = ("info", "debug", "mark")


def _unlabelled(column: str = "outcome_id"):
    return F.col(column).isNull() | (F.col(column) == 0)


def _labelled(column: str = "outcome_id"):
    return F.col(column).isNotNull() & (F.col(column) != 0)


def ranked(df: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows under ``order`` with a dense 1..k ``rank``.

    ``orderBy().limit()`` runs as a per-partition top-k merged on one task, so only k rows per
    partition move; the rank window then runs over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def bad_request_flags(api_requests: DataFrame) -> DataFrame:
    """Every request with ``bad``: a malformed id list, or a missing or invalid single id."""
    well_formed, _ = req.id_list(F.col("payload"))
    route = F.col("route")
    bad = (
        F.when(route.isin(*req.LIST_ROUTES), ~well_formed)
        .when(route.isin(*SINGLE_ID_ROUTES), parse_id_text(F.col("payload")).isNull())
        .otherwise(F.lit(False))
    )
    return api_requests.select("request_id", "received_at", "route", bad.alias("bad"))


def requests_per_day(api_requests: DataFrame) -> DataFrame:
    flags = bad_request_flags(api_requests)
    return flags.groupBy(F.to_date("received_at").alias("day"), "route").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("bad").alias("bad_requests")
    )


def asked_ids(api_requests: DataFrame) -> DataFrame:
    """(request_id, route, book_id) for every id a request asked for, each once per request."""
    lists = req.parse_id_requests(api_requests).where("well_formed").select(
        "request_id", "route", F.explode(F.array_distinct("ids")).alias("book_id")
    )
    singles = api_requests.where(F.col("route").isin(*SINGLE_ID_ROUTES)).select(
        "request_id", "route", parse_id_text(F.col("payload")).alias("book_id")
    ).where(F.col("book_id").isNotNull())
    return lists.unionByName(singles)


def book_request_counts(api_requests: DataFrame) -> DataFrame:
    routes = ["validate", "export", "info", "debug", "mark"]
    counts = asked_ids(api_requests).groupBy("book_id").agg(
        *[F.count_if(F.col("route") == r).alias(r) for r in routes]
    )
    return counts.withColumn("total", sum((F.col(r) for r in routes[1:]), F.col(routes[0])))


def top_invalid_ids(flags: DataFrame, k: int = 20) -> DataFrame:
    per_id = flags.where(~F.col("exists")).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("occurrences").alias("asks")
    )
    return ranked(per_id, k, F.col("requests").desc(), F.col("book_id").asc()).select("rank", "book_id", "requests", "asks")


def top_books_by_questions(docs: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    total = docs.select(F.count(F.lit(1))).scalar()
    top = ranked(indexed_books(docs), k, F.col("documents").desc(), F.col("book_id").asc())
    titles = books.select("book_id", "title")
    return top.join(titles, "book_id", "left").select(
        "rank", "book_id", "documents", (F.col("documents") / total).alias("share"), "title"
    )


def unlabelled_share_by_book(docs: DataFrame) -> DataFrame:
    return (
        docs.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("documents"), F.count_if(_unlabelled()).alias("unlabelled"))
        .withColumn("share", F.col("unlabelled") / F.col("documents"))
    )


def questions_per_publisher(docs: DataFrame, books: DataFrame, publishers: DataFrame) -> DataFrame:
    # Count per book first (a partial aggregate), then roll books up to publishers, so the
    # publisher that owns a tenth of all books never concentrates raw documents on one task.
    per_book = docs.where(F.col("book_id").isNotNull()).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(_labelled()).alias("labelled")
    )
    joined = per_book.join(books.select("book_id", "publisher_id"), "book_id")
    per_publisher = joined.groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("books"), F.sum("documents").alias("documents"), F.sum("labelled").alias("labelled")
    )
    names = publishers.select(F.col("publisher_id").alias("_pid"), "publisher_name")
    return per_publisher.join(names, per_publisher["publisher_id"] == names["_pid"], "left").select(
        "publisher_id", "publisher_name", "books", "documents", "labelled"
    )


def question_text_stats(docs: DataFrame) -> DataFrame:
    texts = docs.where(F.col("question_text").isNotNull()).select("course_id", F.length("question_text").alias("n"))
    return texts.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("texts"),
        F.count_if(F.col("n") == 0).alias("empty"),
        F.min("n").cast("bigint").alias("min_len"),
        F.max("n").cast("bigint").alias("max_len"),
        F.avg("n").alias("mean_len"),
        # The lower median: the smallest length with at least half the texts at or below it.
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n)").cast("bigint").alias("median_len"),
    )


def course_outcome_counts(docs: DataFrame) -> DataFrame:
    counts = docs.where(_labelled()).groupBy("course_id", "outcome_id").agg(F.count(F.lit(1)).alias("documents"))
    per_course = Window.partitionBy("course_id")
    return counts.withColumn("share", F.col("documents") / F.sum("documents").over(per_course))


def label_backlog_by_day(docs: DataFrame) -> DataFrame:
    daily = docs.groupBy(F.to_date("indexed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("indexed"), F.count_if(_unlabelled()).alias("unlabelled")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_unlabelled", F.sum("unlabelled").over(running).cast("bigint"))


def catalog_summary_by_publisher(lake: Lake) -> DataFrame:
    settings = lake.ebook_settings.groupBy("book_id").agg(
        F.lit(True).alias("_has_settings"), F.max(F.col("ebook_version").isNotNull()).alias("_has_version")
    )
    tests = live_tests(lake.tests).groupBy("book_id").agg(F.count(F.lit(1)).alias("_live_tests"))
    books = lake.books.select("book_id", "publisher_id", "is_deleted").join(settings, "book_id", "left").join(
        tests, "book_id", "left"
    )
    per_publisher = books.groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("books"),
        F.count_if(F.col("is_deleted")).alias("deleted"),
        F.count_if(F.col("_has_settings")).alias("with_settings"),
        F.count_if(F.col("_has_version")).alias("with_version"),
        F.sum(F.coalesce(F.col("_live_tests"), F.lit(0))).alias("live_tests"),
    )
    counts = ["books", "deleted", "with_settings", "with_version", "live_tests"]
    return lake.publishers.select("publisher_id").join(per_publisher, "publisher_id", "left").select(
        "publisher_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def index_coverage_by_course(lake: Lake, docs: DataFrame) -> DataFrame:
    indexed = indexed_books(docs).select("book_id", F.lit(True).alias("_indexed"))
    books = lake.books.where(F.col("is_deleted") == F.lit(False)).select("book_id", "course_id").join(indexed, "book_id", "left")
    per_course = books.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("books"), F.count_if(F.col("_indexed").isNotNull()).alias("indexed_books")
    )
    documents = docs.where(F.col("course_id").isNotNull()).groupBy("course_id").agg(F.count(F.lit(1)).alias("documents"))
    joined = lake.courses.select("course_id").join(per_course, "course_id", "left").join(documents, "course_id", "left")
    counts = ["books", "indexed_books", "documents"]
    filled = joined.select("course_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return filled.select(
        "course_id",
        "books",
        "indexed_books",
        F.when(F.col("books") > 0, F.col("indexed_books") / F.col("books")).alias("share"),
        "documents",
    )


# DuckDB statements of the reporting queries, over views named as the tables and the
# ``documents`` and ``id_requests`` CTEs.
UNLABELLED_SHARE_BY_BOOK_SQL = """WITH {documents}
SELECT book_id, count(*) AS documents, count(*) FILTER (WHERE outcome_id IS NULL OR outcome_id = 0) AS unlabelled,
       count(*) FILTER (WHERE outcome_id IS NULL OR outcome_id = 0) / count(*) AS share
FROM documents WHERE book_id IS NOT NULL GROUP BY book_id"""

QUESTIONS_PER_PUBLISHER_SQL = """WITH {documents}
SELECT b.publisher_id, (SELECT publisher_name FROM publishers p WHERE p.publisher_id = b.publisher_id) AS publisher_name,
       count(DISTINCT d.book_id) AS books, count(*) AS documents,
       count(*) FILTER (WHERE d.outcome_id IS NOT NULL AND d.outcome_id <> 0) AS labelled
FROM documents d JOIN books b ON b.book_id = d.book_id GROUP BY b.publisher_id"""

QUESTION_TEXT_STATS_SQL = """WITH {documents},
t AS (SELECT course_id, length(question_text) AS n FROM documents WHERE question_text IS NOT NULL)
SELECT course_id, count(*) AS texts, count(*) FILTER (WHERE n = 0) AS empty, min(n) AS min_len, max(n) AS max_len,
       avg(n) AS mean_len, quantile_disc(n, 0.5) AS median_len
FROM t GROUP BY course_id"""

COURSE_OUTCOME_COUNTS_SQL = """WITH {documents},
c AS (SELECT course_id, outcome_id, count(*) AS documents FROM documents
      WHERE outcome_id IS NOT NULL AND outcome_id <> 0 GROUP BY course_id, outcome_id)
SELECT course_id, outcome_id, documents, documents / sum(documents) OVER (PARTITION BY course_id) AS share FROM c"""

LABEL_BACKLOG_BY_DAY_SQL = """WITH {documents},
d AS (SELECT indexed_at::DATE AS day, count(*) AS indexed,
             count(*) FILTER (WHERE outcome_id IS NULL OR outcome_id = 0) AS unlabelled
      FROM documents GROUP BY 1)
SELECT day, indexed, unlabelled, sum(unlabelled) OVER (ORDER BY day) AS cumulative_unlabelled FROM d"""

TOP_BOOKS_BY_QUESTIONS_SQL = """WITH {documents},
i AS (SELECT book_id, count(*) AS documents FROM documents WHERE book_id IS NOT NULL GROUP BY book_id)
SELECT row_number() OVER (ORDER BY documents DESC, book_id) AS rank, i.book_id, documents,
       documents / (SELECT count(*) FROM documents) AS share,
       (SELECT title FROM books b WHERE b.book_id = i.book_id) AS title
FROM i ORDER BY documents DESC, i.book_id LIMIT 10"""

TOP_INVALID_IDS_SQL = """WITH {id_requests}, {flags}
SELECT row_number() OVER (ORDER BY count(*) DESC, book_id) AS rank, book_id, count(*) AS requests,
       sum(occurrences) AS asks
FROM flags WHERE NOT "exists" GROUP BY book_id ORDER BY requests DESC, book_id LIMIT 20"""

CATALOG_SUMMARY_BY_PUBLISHER_SQL = """SELECT p.publisher_id,
  (SELECT count(*) FROM books b WHERE b.publisher_id = p.publisher_id) AS books,
  (SELECT count(*) FROM books b WHERE b.publisher_id = p.publisher_id AND b.is_deleted) AS deleted,
  (SELECT count(*) FROM books b WHERE b.publisher_id = p.publisher_id
     AND EXISTS (SELECT 1 FROM ebook_settings s WHERE s.book_id = b.book_id)) AS with_settings,
  (SELECT count(*) FROM books b WHERE b.publisher_id = p.publisher_id
     AND EXISTS (SELECT 1 FROM ebook_settings s WHERE s.book_id = b.book_id AND s.ebook_version IS NOT NULL)) AS with_version,
  (SELECT count(*) FROM books b JOIN tests t ON t.book_id = b.book_id WHERE b.publisher_id = p.publisher_id
     AND t.is_deleted = false AND t.question_count > 0) AS live_tests
FROM publishers p"""

INDEX_COVERAGE_BY_COURSE_SQL = """WITH {documents},
i AS (SELECT DISTINCT book_id FROM documents WHERE book_id IS NOT NULL),
b AS (SELECT c.course_id,
             (SELECT count(*) FROM books b WHERE b.course_id = c.course_id AND b.is_deleted = false) AS books,
             (SELECT count(*) FROM books b WHERE b.course_id = c.course_id AND b.is_deleted = false
                AND b.book_id IN (SELECT book_id FROM i)) AS indexed_books,
             (SELECT count(*) FROM documents d WHERE d.course_id = c.course_id) AS documents
      FROM courses c)
SELECT course_id, books, indexed_books, CASE WHEN books > 0 THEN indexed_books / books END AS share, documents FROM b"""

REQUESTS_PER_DAY_SQL = """WITH {id_requests},
flags AS (
  SELECT a.request_id, a.received_at, a.route,
         CASE WHEN a.route IN ('validate', 'export') THEN q.ids IS NULL
              WHEN a.route IN ('info', 'debug', 'mark') THEN {single_id} IS NULL
              ELSE false END AS bad
  FROM api_requests a LEFT JOIN id_requests q ON q.request_id = a.request_id)
SELECT received_at::DATE AS day, route, count(*) AS requests, count(*) FILTER (WHERE bad) AS bad_requests
FROM flags GROUP BY 1, 2"""

BOOK_REQUEST_COUNTS_SQL = """WITH {id_requests},
asked AS (
  SELECT DISTINCT q.request_id, q.route, unnest(q.ids) AS book_id FROM id_requests q WHERE q.ids IS NOT NULL
  UNION ALL
  SELECT request_id, route, {single_id} AS book_id FROM api_requests
  WHERE route IN ('info', 'debug', 'mark') AND {single_id} IS NOT NULL)
SELECT book_id,
       count(*) FILTER (WHERE route = 'validate') AS validate, count(*) FILTER (WHERE route = 'export') AS export,
       count(*) FILTER (WHERE route = 'info') AS info, count(*) FILTER (WHERE route = 'debug') AS debug,
       count(*) FILTER (WHERE route = 'mark') AS mark, count(*) AS total
FROM asked GROUP BY book_id"""
