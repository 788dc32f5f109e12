"""Upkeep of the question table: which documents change, and how.

Most plans return only the documents that change, with their new values, so that a table in buckets
rewrites no more than it must (see ``jobs.upkeep``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.plans import backfill as bf
from shelfsync.sources.buckets import with_matches, within_buckets


def missing(number: str | Column) -> Column:
    """Null and 0 both stand for a missing id."""
    column = F.col(number) if isinstance(number, str) else number
    return column.isNull() | (column == 0)


def with_changes(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """``docs`` with the values of ``changes``, which has a row per changed document: its id and the changed columns."""
    new = F.col("_match")
    value = {c: F.when(new.isNotNull(), new[c]).otherwise(F.col(c)).alias(c) for c in changes.columns if c not in within_buckets(docs, "doc_id")}
    return with_matches(docs, changes, "doc_id").select(*[value.get(c, F.col(c)) for c in docs.columns])


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    keys = [c for c in removed.columns if c in within_buckets(docs, "doc_id")]
    return with_matches(docs, removed.select(*keys), "doc_id").where("_match is null").select(*docs.columns)


def courses_to_fill(docs: DataFrame, books: DataFrame) -> DataFrame:
    """(doc_id, course_id): documents without a course whose catalog book has one, deleted books included."""
    known = books.where(~missing("course_id")).select("book_id", "course_id")
    return docs.where(missing("course_id")).select("doc_id", "book_id").join(known, "book_id").select("doc_id", "course_id")


def retired_documents(docs: DataFrame, books: DataFrame, legacy_books: DataFrame) -> DataFrame:
    """The documents of books that are deleted or superseded, with all their columns."""
    retired = books.where("is_deleted").select("book_id").unionByName(legacy_books.select(F.col("legacy_book_id").alias("book_id")))
    return docs.join(retired.where(~missing("book_id")).distinct(), "book_id", "left_semi").select(*docs.columns)


def labels_to_revert(current: DataFrame, decisions: DataFrame, before: DataFrame) -> DataFrame:
    """(doc_id, outcome_id): documents that still have the label that a backfill run got from the model, with the
    label they had ``before`` the run. Labels from the history and later corrections stay."""
    written = decisions.where("route = 'model'").select("doc_id", "new_label")
    unchanged = current.select("doc_id", "outcome_id").join(written, "doc_id").where(F.col("outcome_id").eqNullSafe(F.col("new_label"))).select("doc_id")
    return unchanged.join(before.select("doc_id", "outcome_id"), "doc_id")


def judge_corrections(docs: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per document id of ``corrections`` (doc_id, old_label, new_label): its status, its label afterwards and the new label.

    A correction applies if the document exists, all its corrections are equal, and its label is still the
    one that was reviewed.
    """
    pairs = corrections.groupBy("doc_id").agg(F.collect_set(F.struct("old_label", "new_label")).alias("pairs"))
    joined = pairs.join(docs.select("doc_id", "outcome_id", F.lit(True).alias("found")), "doc_id", "left")
    pair = F.get("pairs", 0)
    status = (
        F.when(F.col("found").isNull(), "unknown")
        .when(F.size("pairs") > 1, "contradictory")
        .when(~pair["old_label"].eqNullSafe(F.col("outcome_id")), "stale")
        .otherwise("applied")
    )
    return joined.select("doc_id", status.alias("status"), F.when(status == "applied", pair["new_label"]).otherwise(F.col("outcome_id")).alias("outcome_id"))


def labels_for_history(docs: DataFrame, history: DataFrame) -> DataFrame:
    """Question keys of labelled documents that have no usable history label, with their distinct ``labels``."""
    keyed = docs.where(~missing("outcome_id") & ~missing("book_id") & F.col("test_id").isNotNull() & F.col("question_no").isNotNull())
    found = keyed.groupBy(*bf.QUESTION_KEY).agg(F.sort_array(F.collect_set("outcome_id")).alias("labels"))
    return found.join(bf.first_history_label(history), bf.QUESTION_KEY, "left_anti")


def index_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """What the search index must do to follow the table: (doc_id, action, changes).

    ``changes`` is a JSON object of the changed members under their index names; it is null for a delete.
    """
    columns = {"course_id": "DersId", "outcome_id": "KazanimId"}
    old = before.select("doc_id", *columns)
    new = after.select("doc_id", F.struct(*columns).alias("_new"))
    members = [
        F.when(~F.col(c).eqNullSafe(F.col(f"_new.{c}")), F.concat(F.lit(f'"{name}":'), F.coalesce(F.col(f"_new.{c}").cast("string"), F.lit("null"))))
        for c, name in columns.items()
    ]
    kept = F.col("_new").isNotNull()
    joined = old.join(new, "doc_id", "left").select("doc_id", kept.alias("kept"), F.array_compact(F.array(*members)).alias("members"))
    return joined.where(~F.col("kept") | (F.size("members") > 0)).select(
        "doc_id",
        F.when(F.col("kept"), "update").otherwise("delete").alias("action"),
        F.when(F.col("kept"), F.concat(F.lit("{"), F.array_join("members", ","), F.lit("}"))).alias("changes"),
    )


def bulk_lines(actions: DataFrame) -> DataFrame:
    """The actions as lines that a search index loads in bulk: what to do with which document, then the new members."""
    target = F.to_json(F.struct(F.col("doc_id").alias("_id")))
    head = F.concat(F.lit('{"'), F.col("action"), F.lit('":'), target, F.lit("}"))
    return actions.select(F.concat_ws("\n", head, F.concat(F.lit('{"doc":'), F.col("changes"), F.lit("}"))).alias("value"))


# DuckDB statements of the upkeep queries over a ``documents`` CTE and the catalog views.
FILLED_CTE = """filled AS (
  SELECT d.* REPLACE (CASE WHEN coalesce(d.course_id, 0) = 0 AND coalesce(b.course_id, 0) <> 0 THEN b.course_id ELSE d.course_id END AS course_id)
  FROM {of} d LEFT JOIN books b ON b.book_id = d.book_id)"""

REMAINING_CTE = """remaining AS (
  SELECT * FROM documents d WHERE coalesce(book_id, 0) = 0
    OR NOT EXISTS (SELECT 1 FROM books b WHERE b.book_id = d.book_id AND b.is_deleted)
       AND NOT EXISTS (SELECT 1 FROM legacy_books l WHERE l.legacy_book_id = d.book_id))"""

FILL_MISSING_COURSES_SQL = "WITH {documents}, " + FILLED_CTE.replace("{of}", "documents") + " SELECT * FROM filled"

REMOVE_RETIRED_BOOKS_SQL = f"WITH {{documents}}, {REMAINING_CTE} SELECT * FROM remaining"

SAVE_LABELS_TO_HISTORY_SQL = f"""WITH {{documents}}, {bf.HISTORY_CTE}
SELECT book_id, test_id, question_no, min(outcome_id) AS outcome_id FROM documents d
WHERE coalesce(outcome_id, 0) <> 0 AND coalesce(book_id, 0) <> 0 AND test_id IS NOT NULL AND question_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM history h WHERE h.book_id = d.book_id AND h.test_id = d.test_id AND h.question_no = d.question_no)
GROUP BY book_id, test_id, question_no HAVING count(DISTINCT outcome_id) = 1"""

REFRESH_INDEX_SQL = f"""WITH {{documents}}, {REMAINING_CTE}, {FILLED_CTE.replace("{of}", "remaining")}, {bf.HISTORY_CTE},
{bf.ROUTED_CTE.replace("FROM documents", "FROM filled")}, {bf.PREDICTED_CTE}, {bf.DECISIONS_CTE},
final AS (SELECT f.doc_id, f.course_id, CASE WHEN x.updated THEN x.new_label ELSE f.outcome_id END AS outcome_id
          FROM filled f LEFT JOIN decisions x ON x.doc_id = f.doc_id)
SELECT d.doc_id, CASE WHEN f.doc_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       CASE WHEN f.doc_id IS NULL THEN NULL ELSE '{{' || concat_ws(',',
         CASE WHEN d.course_id IS DISTINCT FROM f.course_id THEN '"DersId":' || coalesce(f.course_id::VARCHAR, 'null') END,
         CASE WHEN d.outcome_id IS DISTINCT FROM f.outcome_id THEN '"KazanimId":' || coalesce(f.outcome_id::VARCHAR, 'null') END) || '}}' END AS changes
FROM documents d LEFT JOIN final f ON f.doc_id = d.doc_id
WHERE f.doc_id IS NULL OR d.course_id IS DISTINCT FROM f.course_id OR d.outcome_id IS DISTINCT FROM f.outcome_id"""
