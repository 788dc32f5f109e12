"""Label backfill: give unlabelled index documents a learning outcome.

A document needs a label when its outcome is NULL or 0. Each selected document takes the first
route that applies:

==============  =====================================================  ===============  =======
route           condition                                              label written    updated
==============  =====================================================  ===============  =======
``skip_key``    book id NULL or 0, or test id or question number NULL  none             no
``history``     the label history has a usable label for its key        smallest label   yes
``skip_course`` course id NULL or 0                                    none             no
``null_text``   question text is JSON null                             0                yes
``model``       otherwise                                              model's label    yes
==============  =====================================================  ===============  =======

The model is asked once per distinct (course, text) pair and only for ``model`` documents;
its replies are saved before any label is derived (see ``operators.remote``). A failed
prediction writes 0 and counts as updated, so the document is selected again next run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync import schemas
from shelfsync.functions.http import parse_prediction, prediction_request_url
from shelfsync.operators import remote
from shelfsync.sources.buckets import with_matches
from shelfsync.sources.snapshots import bytes_of

QUESTION_KEY = ["book_id", "test_id", "question_no"]
PAIR = ["course_id", "question_text"]
DEFAULT_MODEL_URL = "http://model.example/predict"
ROUTES = ("skip_key", "history", "skip_course", "null_text", "model")


def _scope_on(value: int | None) -> bool:
    return value is not None and value != 0


def unlabelled() -> F.Column:
    """The condition of a document that needs a label: NULL or 0."""
    return F.col("outcome_id").isNull() | (F.col("outcome_id") == 0)


def select_unlabelled(docs: DataFrame, ders_id: int | None = None, kitap_id: int | None = None) -> DataFrame:
    """Documents whose label is NULL or 0, within the optional course and book scope."""
    selected = docs.where(unlabelled())
    if _scope_on(ders_id):
        selected = selected.where(F.col("course_id") == F.lit(ders_id))
    if _scope_on(kitap_id):
        selected = selected.where(F.col("book_id") == F.lit(kitap_id))
    return selected.select("doc_id", "course_id", "book_id", "test_id", "question_no", "question_text", "outcome_id")


def usable_history(history: DataFrame) -> DataFrame:
    """History rows with a non-zero label and a complete key."""
    return history.where(
        F.col("outcome_id").isNotNull()
        & (F.col("outcome_id") != 0)
        & F.col("book_id").isNotNull()
        & F.col("test_id").isNotNull()
        & F.col("question_no").isNotNull()
    )


def first_history_label(history: DataFrame) -> DataFrame:
    """Per question key with usable history: the smallest label and how many rows and labels it has."""
    return usable_history(history).groupBy(*QUESTION_KEY).agg(
        F.min("outcome_id").alias("label"),
        F.count(F.lit(1)).alias("usable_rows"),
        F.count_distinct("outcome_id").alias("distinct_labels"),
    )


def with_pair_keys(selected: DataFrame) -> DataFrame:
    """Selected documents with ``pair``, a digest of course and text, in place of the text; null if the text is."""
    pair = F.when(F.col("question_text").isNotNull(), remote.reply_key(PAIR))
    return selected.withColumn("pair", pair).drop("question_text")


def route_questions(selected: DataFrame, history_labels: DataFrame, text: str = "question_text") -> DataFrame:
    """Selected documents with their ``route`` and, on the history route, ``history_label``.

    ``text`` is the column that is null if the question's text is."""
    labels = history_labels.select(*QUESTION_KEY, F.col("label").alias("_history"))
    joined = selected.join(labels, QUESTION_KEY, "left")
    route = (
        F.when(
            F.col("book_id").isNull() | (F.col("book_id") == 0) | F.col("test_id").isNull() | F.col("question_no").isNull(),
            F.lit("skip_key"),
        )
        .when(F.col("_history").isNotNull(), F.lit("history"))
        .when(F.col("course_id").isNull() | (F.col("course_id") == 0), F.lit("skip_course"))
        .when(F.col(text).isNull(), F.lit("null_text"))
        .otherwise(F.lit("model"))
    )
    return joined.withColumn("route", route).withColumn(
        "history_label", F.when(F.col("route") == "history", F.col("_history"))
    ).drop("_history")


def prediction_requests(routed: DataFrame, model_url: str = DEFAULT_MODEL_URL) -> DataFrame:
    """One model request per distinct (course, text) pair on the model route. A digest stands for the
    pair while it is grouped."""
    keyed = routed.where(F.col("route") == "model").select(*PAIR, remote.reply_key(PAIR).alias("_key"))
    pairs = keyed.groupBy("_key").agg(F.any_value(F.struct(*PAIR)).alias("_pair"), F.count(F.lit(1)).alias("documents")).select("_pair.*", "documents")
    return pairs.select(
        *PAIR,
        prediction_request_url(model_url, F.col("course_id"), F.col("question_text")).alias("request_url"),
        "documents",
    )


def predict_labels(
    requests: DataFrame,
    store: str,
    client_factory: Callable[[], remote.BatchClient],
    partitions: int | None = None,
    waves: int = 1,
    pace: remote.Pace = remote.Pace(),
) -> DataFrame:
    """Model labels per pair, from replies saved in ``store`` (pairs without a reply are sent once). ``requests`` has a row per pair."""
    replies = remote.call_and_save(
        requests.select(*PAIR, "request_url"), PAIR, store, schemas.MODEL_REPLIES, client_factory, partitions, waves, pace, distinct=True
    )
    return replies.select(*PAIR, "status", parse_prediction(F.col("status"), F.col("body")).alias("label"))


def predict_pairs(
    pairs: DataFrame,
    look_up: Callable[[DataFrame], DataFrame],
    model_url: str,
    store: str,
    client_factory: Callable[[], remote.BatchClient],
    partitions: int | None = None,
    waves: int = 1,
    pace: remote.Pace = remote.Pace(),
) -> DataFrame:
    """(pair, label) from replies saved in ``store``. ``pairs`` is a written table with a row per digest of course and
    text, and the id of a document that has them.

    Only digests meet the saved replies. ``look_up`` gives, as a written table, the documents of the pairs without one.
    """
    asked = pairs.withColumnRenamed("pair", remote.REPLY_KEY)
    docs = look_up(remote.unanswered(asked, store, schemas.MODEL_REPLIES).select("doc_id"))
    url = prediction_request_url(model_url, F.col("course_id"), F.col("question_text")).alias("request_url")
    todo = docs.select(*PAIR, url, remote.reply_key(PAIR).alias(remote.REPLY_KEY))
    remote.call_in_waves(todo, bytes_of(docs), store, schemas.MODEL_REPLIES, client_factory, partitions, waves, pace)
    replies = remote.saved_replies(asked, store, schemas.MODEL_REPLIES, [remote.REPLY_KEY, "status", "body"])
    return replies.select(F.col(remote.REPLY_KEY).alias("pair"), parse_prediction(F.col("status"), F.col("body")).alias("label"))


def backfill_labels(routed: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per selected document: route, the label it gets and whether it counts as updated."""
    labels = predictions.select(remote.reply_key(PAIR).alias("pair"), "label")
    # The digest of a pair is the key, and the texts stay behind.
    return decisions(with_pair_keys(routed), labels).drop("changed")


def decisions(routed: DataFrame, labels: DataFrame) -> DataFrame:
    """As ``backfill_labels``, for routed documents and model labels by ``pair``, and whether the label ``changed``."""
    # Pairs are distinct in ``labels``, so the join never multiplies documents.
    keyed = routed.select("doc_id", "route", "history_label", "outcome_id", F.when(F.col("route") == "model", F.col("pair")).alias("pair"))
    joined = keyed.join(labels.select("pair", F.col("label").alias("_predicted")), "pair", "left")
    route = F.col("route")
    new_label = (
        F.when(route == "history", F.col("history_label"))
        .when(route == "null_text", F.lit(0).cast("bigint"))
        .when(route == "model", F.col("_predicted"))
    )
    updated = route.isin("history", "null_text", "model")
    return joined.select(
        "doc_id",
        "route",
        new_label.alias("new_label"),
        updated.alias("updated"),
        (updated & ~new_label.eqNullSafe(F.col("outcome_id"))).alias("changed"),
    )


def apply_label_updates(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents with backfilled labels set by id; a written NULL stays NULL."""
    joined = with_matches(docs, decisions.where("updated"), "doc_id")
    return joined.select(
        "doc_id",
        "indexed_at",
        "course_id",
        "book_id",
        "test_id",
        "question_no",
        "question_text",
        F.when(F.col("_match").isNotNull(), F.col("_match.new_label")).otherwise(F.col("outcome_id")).alias("outcome_id"),
    )


def backfill_summary(decisions: DataFrame, ders_id: int | None = None, kitap_id: int | None = None) -> DataFrame:
    """Processed (selected, skips included) and updated counts, with the scope as given."""
    return decisions.agg(
        F.count(F.lit(1)).alias("processed_count"),
        F.count_if(F.col("updated")).alias("updated_count"),
    ).select(
        "processed_count",
        "updated_count",
        F.lit(ders_id).cast("bigint").alias("ders_id"),
        F.lit(kitap_id).cast("bigint").alias("kitap_id"),
    )


def route_counts_by_course(routed: DataFrame) -> DataFrame:
    return routed.groupBy("course_id", "route").agg(F.count(F.lit(1)).alias("documents"))


def history_label_conflicts(history: DataFrame) -> DataFrame:
    """Question keys whose usable history holds at least two distinct labels."""
    grouped = usable_history(history).groupBy(*QUESTION_KEY).agg(
        F.sort_array(F.collect_set("outcome_id")).alias("labels"), F.count(F.lit(1)).alias("usable_rows")
    )
    return grouped.where(F.size("labels") >= 2)


def history_index_agreement(docs: DataFrame, history: DataFrame) -> DataFrame:
    """Per course: labelled documents with history, and how many agree with any history label."""
    labelled = docs.where(F.col("outcome_id").isNotNull() & (F.col("outcome_id") != 0))
    usable = usable_history(history).select(*QUESTION_KEY, F.col("outcome_id").alias("_label")).distinct()
    keyed = labelled.join(usable.select(*QUESTION_KEY).distinct(), QUESTION_KEY, "left_semi")
    agreeing = keyed.join(
        usable, [*[keyed[c] == usable[c] for c in QUESTION_KEY], keyed["outcome_id"] == usable["_label"]], "left_semi"
    ).select("doc_id", F.lit(True).alias("_agrees"))
    flagged = keyed.join(agreeing, "doc_id", "left")
    return (
        flagged.groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("compared"), F.count_if(F.col("_agrees").isNotNull()).alias("agreeing"))
        .withColumn("share", F.col("agreeing") / F.col("compared"))
    )


# DuckDB statements of the backfill queries over a ``documents`` CTE and the history view.
# ``predicted`` states the dry-run model's rule (see ``clients.DryRunModel``).
HISTORY_CTE = """history AS (
  SELECT book_id, test_id, question_no, min(outcome_id) AS label, count(*) AS usable_rows,
         count(DISTINCT outcome_id) AS distinct_labels
  FROM outcome_history
  WHERE outcome_id IS NOT NULL AND outcome_id <> 0 AND book_id IS NOT NULL AND test_id IS NOT NULL
    AND question_no IS NOT NULL
  GROUP BY book_id, test_id, question_no)"""

ROUTED_CTE = """selected AS (SELECT * FROM documents WHERE outcome_id IS NULL OR outcome_id = 0),
routed AS (
  SELECT s.*, CASE WHEN s.book_id IS NULL OR s.book_id = 0 OR s.test_id IS NULL OR s.question_no IS NULL THEN 'skip_key'
                   WHEN h.label IS NOT NULL THEN 'history'
                   WHEN s.course_id IS NULL OR s.course_id = 0 THEN 'skip_course'
                   WHEN s.question_text IS NULL THEN 'null_text'
                   ELSE 'model' END AS route,
         h.label AS _history
  FROM selected s LEFT JOIN history h
    ON h.book_id = s.book_id AND h.test_id = s.test_id AND h.question_no = s.question_no)"""

PREDICTED_CTE = """predicted AS (
  SELECT course_id, question_text,
         CASE WHEN length(question_text) % 7 = 0 THEN 500 ELSE 200 END AS status,
         CASE WHEN length(question_text) % 7 IN (0, 1) THEN 0
              WHEN length(question_text) % 7 = 2 THEN NULL
              ELSE course_id * 1000 + length(question_text) END AS label
  FROM routed WHERE route = 'model' GROUP BY course_id, question_text)"""

DECISIONS_CTE = """decisions AS (
  SELECT r.doc_id, r.route,
         CASE r.route WHEN 'history' THEN r._history WHEN 'null_text' THEN 0
                      WHEN 'model' THEN p.label END AS new_label,
         r.route IN ('history', 'null_text', 'model') AS updated
  FROM routed r LEFT JOIN predicted p ON p.course_id = r.course_id AND p.question_text = r.question_text)"""

FIRST_HISTORY_LABEL_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"

SELECT_UNLABELLED_QUESTIONS_SQL = """WITH {documents}
SELECT doc_id, course_id, book_id, test_id, question_no, question_text, outcome_id FROM documents
WHERE outcome_id IS NULL OR outcome_id = 0"""

ROUTE_QUESTIONS_SQL = f"""WITH {{documents}}, {HISTORY_CTE}, {ROUTED_CTE}
SELECT doc_id, route, CASE WHEN route = 'history' THEN _history END AS history_label FROM routed"""

ROUTE_COUNTS_BY_COURSE_SQL = f"""WITH {{documents}}, {HISTORY_CTE}, {ROUTED_CTE}
SELECT course_id, route, count(*) AS documents FROM routed GROUP BY course_id, route"""

PREDICT_LABELS_SQL = f"""WITH {{documents}}, {HISTORY_CTE}, {ROUTED_CTE}, {PREDICTED_CTE}
SELECT course_id, question_text, status, label FROM predicted"""

BACKFILL_LABELS_SQL = f"""WITH {{documents}}, {HISTORY_CTE}, {ROUTED_CTE}, {PREDICTED_CTE}, {DECISIONS_CTE}
SELECT * FROM decisions"""

APPLY_LABEL_UPDATES_SQL = f"""WITH {{documents}}, {HISTORY_CTE}, {ROUTED_CTE}, {PREDICTED_CTE}, {DECISIONS_CTE}
SELECT d.doc_id, d.indexed_at, d.course_id, d.book_id, d.test_id, d.question_no, d.question_text,
       CASE WHEN x.updated THEN x.new_label ELSE d.outcome_id END AS outcome_id
FROM documents d LEFT JOIN decisions x ON x.doc_id = d.doc_id"""

BACKFILL_SUMMARY_SQL = f"""WITH {{documents}}, {HISTORY_CTE}, {ROUTED_CTE}, {PREDICTED_CTE}, {DECISIONS_CTE}
SELECT count(*) AS processed_count, count(*) FILTER (WHERE updated) AS updated_count,
       NULL::BIGINT AS ders_id, NULL::BIGINT AS kitap_id
FROM decisions"""

HISTORY_LABEL_CONFLICTS_SQL = """SELECT book_id, test_id, question_no, list_sort(list(DISTINCT outcome_id)) AS labels,
       count(*) AS usable_rows
FROM outcome_history
WHERE outcome_id IS NOT NULL AND outcome_id <> 0 AND book_id IS NOT NULL AND test_id IS NOT NULL AND question_no IS NOT NULL
GROUP BY book_id, test_id, question_no HAVING count(DISTINCT outcome_id) >= 2"""

HISTORY_INDEX_AGREEMENT_SQL = """WITH {documents},
usable AS (SELECT DISTINCT book_id, test_id, question_no, outcome_id FROM outcome_history
           WHERE outcome_id IS NOT NULL AND outcome_id <> 0 AND book_id IS NOT NULL AND test_id IS NOT NULL
             AND question_no IS NOT NULL),
compared AS (
  SELECT d.course_id,
         EXISTS (SELECT 1 FROM usable u WHERE u.book_id = d.book_id AND u.test_id = d.test_id
                   AND u.question_no = d.question_no AND u.outcome_id = d.outcome_id) AS agrees
  FROM documents d
  WHERE d.outcome_id IS NOT NULL AND d.outcome_id <> 0
    AND EXISTS (SELECT 1 FROM usable u WHERE u.book_id = d.book_id AND u.test_id = d.test_id
                  AND u.question_no = d.question_no))
SELECT course_id, count(*) AS compared, count(*) FILTER (WHERE agrees) AS agreeing,
       count(*) FILTER (WHERE agrees) / count(*) AS share
FROM compared GROUP BY course_id"""


def label_sources_by_publisher(routed: DataFrame, books: DataFrame) -> DataFrame:
    """Per publisher of the catalog: unlabelled documents and where their labels will come from.

    Documents are counted per book first and then rolled up, so a publisher owning a tenth of
    all books never gathers raw documents on one task. Documents of books missing from the
    catalog are left out; a NULL publisher forms its own row.
    """
    route = F.col("route")
    per_book = routed.where(F.col("book_id").isNotNull()).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("unlabelled"),
        F.count_if(route == "history").alias("from_history"),
        F.count_if(route == "model").alias("from_model"),
        F.count_if(route == "null_text").alias("null_text"),
        F.count_if(route.isin("skip_key", "skip_course")).alias("skipped"),
    )
    joined = per_book.join(books.select("book_id", "publisher_id"), "book_id")
    counts = ["unlabelled", "from_history", "from_model", "null_text", "skipped"]
    return joined.groupBy("publisher_id").agg(*[F.sum(c).alias(c) for c in counts])


LABEL_SOURCES_BY_PUBLISHER_SQL = f"""WITH {{documents}}, {HISTORY_CTE}, {ROUTED_CTE}
SELECT b.publisher_id, count(*) AS unlabelled,
       count(*) FILTER (WHERE r.route = 'history') AS from_history,
       count(*) FILTER (WHERE r.route = 'model') AS from_model,
       count(*) FILTER (WHERE r.route = 'null_text') AS null_text,
       count(*) FILTER (WHERE r.route IN ('skip_key', 'skip_course')) AS skipped
FROM routed r JOIN books b ON b.book_id = r.book_id GROUP BY b.publisher_id"""


def backfill_summary_by_scope(decisions: DataFrame, docs: DataFrame) -> DataFrame:
    """Processed and updated counts for every (course, book) scope of the selected documents.

    The same counts that a run limited to one course and one book reports, for all scopes in
    one aggregate; NULL course or book ids form their own scopes.
    """
    scoped = decisions.join(docs.select("doc_id", "course_id", "book_id"), "doc_id")
    return scoped.groupBy(F.col("course_id").alias("ders_id"), F.col("book_id").alias("kitap_id")).agg(
        F.count(F.lit(1)).alias("processed_count"), F.count_if("updated").alias("updated_count")
    ).select("processed_count", "updated_count", "ders_id", "kitap_id")


BACKFILL_SUMMARY_BY_SCOPE_SQL = f"""WITH {{documents}}, {HISTORY_CTE}, {ROUTED_CTE}, {PREDICTED_CTE}, {DECISIONS_CTE}
SELECT count(*) AS processed_count, count(*) FILTER (WHERE x.updated) AS updated_count,
       d.course_id AS ders_id, d.book_id AS kitap_id
FROM decisions x JOIN documents d ON d.doc_id = x.doc_id GROUP BY d.course_id, d.book_id"""
