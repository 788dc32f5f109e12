"""Label backfill jobs over the index export and the label history.

Model replies are saved under the shared work folder, one reply store per run, and every
output of a run is derived from that store.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfsync import clients, schemas, session
from shelfsync.jobs import tables
from shelfsync.operators import remote
from shelfsync.plans import backfill as bf
from shelfsync.sources import questions, snapshots
from shelfsync.sources.buckets import BucketedTable
from shelfsync.sources.tables import Lake

DECISIONS = schemas.struct_of(
    ("doc_id", schemas.StringType()),
    ("route", schemas.StringType()),
    ("new_label", schemas.LongType()),
    ("updated", schemas.BooleanType()),
)


@dataclass
class BackfillRun:
    """One backfill run: where its replies and outputs live, which client answers and how fast."""

    root: str
    client_factory: Callable[[], remote.BatchClient] = clients.DryRunModel
    model_url: str = bf.DEFAULT_MODEL_URL
    partitions: int | None = None
    waves: int = 1
    pace: remote.Pace = remote.Pace()

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "backfill", **kwargs) -> "BackfillRun":
        return cls(session.work_path(spark, name, session.new_run_id()), **kwargs)

    @property
    def store(self) -> str:
        return f"{self.root}/model_replies"


class BackfillResult(NamedTuple):
    """The decisions and the documents as written, and how many documents were processed and updated, and how many
    got another label than they had."""

    decisions: DataFrame
    snapshot: DataFrame
    processed: int
    updated: int
    changed: int


def route(
    table: BucketedTable,
    history: DataFrame,
    run: BackfillRun,
    ders_id: int | None = None,
    kitap_id: int | None = None,
) -> DataFrame:
    """The selected documents of a table with their routes, as a written copy.

    Texts are long, so a digest stands for each while the documents are matched with the history and the replies.
    """
    selected = bf.with_pair_keys(bf.select_unlabelled(table.read(), ders_id, kitap_id))
    routed = bf.route_questions(selected, bf.first_history_label(history), "pair").select("doc_id", "route", "history_label", "outcome_id", "pair")
    return snapshots.materialize(routed, f"{run.root}/routed")


def pairs_to_ask(routed: DataFrame) -> DataFrame:
    """(pair, doc_id): every course and text on the model route, with one document that has them."""
    firsts = routed.where("route = 'model'").groupBy("pair").agg(F.min(F.struct("doc_id")).alias("first"))
    return firsts.select("pair", "first.doc_id")


def ask_model(table: BucketedTable, pairs: DataFrame, run: BackfillRun) -> DataFrame:
    """(pair, label) for ``pairs`` of documents in the table. Only the model needs the texts themselves, each once."""
    # Written once, as they are compared with the saved replies before the calls and after them.
    pairs = snapshots.materialize(pairs, f"{run.root}/pairs")
    return bf.predict_pairs(pairs, table.matching, run.model_url, run.store, run.client_factory, run.partitions, run.waves, run.pace)


def decide(
    table: BucketedTable,
    history: DataFrame,
    run: BackfillRun,
    ders_id: int | None = None,
    kitap_id: int | None = None,
) -> DataFrame:
    """Route and label the selected documents of a table; model replies are saved in ``run.store`` first."""
    routed = route(table, history, run, ders_id, kitap_id)
    return bf.decisions(routed, ask_model(table, pairs_to_ask(routed), run))


def backfill_table(
    table: BucketedTable,
    history: DataFrame,
    run: BackfillRun,
    ders_id: int | None = None,
    kitap_id: int | None = None,
) -> BackfillResult:
    """Decide labels, save the decisions and write the labels that change into the table of documents.

    The documents are counted while the decisions are written.
    """
    counts = Observation()
    observed = decide(table, history, run, ders_id, kitap_id).observe(
        counts,
        F.count(F.lit(1)).alias("processed"),
        F.count_if("updated").alias("updated"),
        F.count_if(F.col("changed") & F.col("doc_id").isNotNull()).alias("changed"),
    )
    decisions = snapshots.materialize(observed, f"{run.root}/decisions")
    after = tables.update_labels(table, decisions.where("changed"))
    return BackfillResult(decisions.drop("changed"), after, counts.get["processed"], counts.get["updated"], counts.get["changed"])


def _unlabelled_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Only the documents that need a label, filtered before the dedup shuffle."""
    lake = Lake(spark, root)
    return questions.documents(lake.questions, bf.unlabelled()), lake.outcome_history


def saved_inputs(spark: SparkSession, root: str, run: BackfillRun) -> tuple[BucketedTable, DataFrame]:
    """The typed documents as a table of the run's own, and the label history."""
    lake = Lake(spark, root)
    table = tables.question_table(spark, f"{run.root}/documents")
    tables.load_lines(table, lake.questions)
    return table, lake.outcome_history


def select_unlabelled_questions(spark: SparkSession, root: str, ders_id: int | None = None, kitap_id: int | None = None) -> DataFrame:
    """Documents whose label is missing or 0, within the optional course and book scope."""
    docs, _ = _unlabelled_inputs(spark, root)
    return bf.select_unlabelled(docs, ders_id, kitap_id)


def first_history_label(spark: SparkSession, root: str) -> DataFrame:
    """Per question key: the smallest usable history label, usable rows and distinct labels."""
    return bf.first_history_label(Lake(spark, root).outcome_history)


def route_questions(spark: SparkSession, root: str) -> DataFrame:
    """Where each unlabelled document's label comes from (history, model) or why it is skipped."""
    docs, history = _unlabelled_inputs(spark, root)
    routed = bf.route_questions(bf.select_unlabelled(docs), bf.first_history_label(history))
    return routed.select("doc_id", "route", "history_label")


def route_counts_by_course(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled documents per course and backfill route."""
    docs, history = _unlabelled_inputs(spark, root)
    return bf.route_counts_by_course(bf.route_questions(bf.select_unlabelled(docs), bf.first_history_label(history)))


def build_prediction_requests(spark: SparkSession, root: str) -> DataFrame:
    """One model request URL per distinct (course, text) pair on the model route."""
    docs, history = _unlabelled_inputs(spark, root)
    routed = bf.route_questions(bf.select_unlabelled(docs), bf.first_history_label(history))
    return bf.prediction_requests(routed)


def predict_labels(spark: SparkSession, root: str) -> DataFrame:
    """Model labels per (course, text) pair from replies saved once per run."""
    run = BackfillRun.fresh(spark)
    docs, history = _unlabelled_inputs(spark, root)
    routed = snapshots.materialize(bf.route_questions(bf.select_unlabelled(docs), bf.first_history_label(history)), f"{run.root}/routed")
    return bf.predict_labels(bf.prediction_requests(routed), run.store, run.client_factory)


def backfill_labels(spark: SparkSession, root: str) -> DataFrame:
    """The label each selected document gets and whether it counts as updated; publishes the new snapshot."""
    run = BackfillRun.fresh(spark)
    table, history = saved_inputs(spark, root, run)
    return backfill_table(table, history, run).decisions


def apply_label_updates(spark: SparkSession, root: str) -> DataFrame:
    """The new question snapshot with backfilled labels; every other field unchanged."""
    run = BackfillRun.fresh(spark)
    table, history = saved_inputs(spark, root, run)
    return backfill_table(table, history, run).snapshot


def backfill_summary(spark: SparkSession, root: str, ders_id: int | None = None, kitap_id: int | None = None) -> DataFrame:
    """Processed and updated counts of a backfill run for the given course and book scope."""
    run = BackfillRun.fresh(spark)
    table, history = saved_inputs(spark, root, run)
    result = backfill_table(table, history, run, ders_id, kitap_id)
    return bf.backfill_summary(result.decisions, ders_id, kitap_id)


def backfill_until_stable(spark: SparkSession, root: str, max_rounds: int = 10) -> DataFrame:
    """Rerun the backfill on its own result until a round changes no label.

    Each round reads the version that the round before has written, so lineage never grows; the model
    is asked once per pair over all rounds because the rounds share one reply store.
    """
    run = BackfillRun.fresh(spark)
    table, history = saved_inputs(spark, root, run)
    rows = []
    for round_no in range(1, max_rounds + 1):
        result = backfill_table(table, history, run)
        rows.append((round_no, result.processed, result.updated, result.changed))
        if result.changed == 0:
            break
    return spark.createDataFrame(rows, "round bigint, processed bigint, updated bigint, changed bigint")


def history_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Question keys whose usable history holds more than one label."""
    return bf.history_label_conflicts(Lake(spark, root).outcome_history)


def history_index_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per course: indexed labels compared with the history, and how many agree."""
    lake = Lake(spark, root)
    labelled = questions.documents(lake.questions, ~bf.unlabelled()).select("doc_id", "course_id", *bf.QUESTION_KEY, "outcome_id")
    # Written once, as the comparison reads them twice.
    labelled = snapshots.materialize(labelled, session.work_path(spark, "history_agreement", session.new_run_id()))
    return bf.history_index_agreement(labelled, lake.outcome_history)


def label_sources_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher: unlabelled documents by the source their label will come from."""
    lake = Lake(spark, root)
    docs = questions.documents(lake.questions, bf.unlabelled())
    routed = bf.route_questions(bf.select_unlabelled(docs), bf.first_history_label(lake.outcome_history))
    return bf.label_sources_by_publisher(routed, lake.books)


def backfill_summary_by_scope(spark: SparkSession, root: str) -> DataFrame:
    """Backfill counts per (course, book) scope from one unscoped run."""
    run = BackfillRun.fresh(spark)
    table, history = saved_inputs(spark, root, run)
    return bf.backfill_summary_by_scope(backfill_table(table, history, run).decisions, table.read())
