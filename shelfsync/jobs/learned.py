"""Jobs of the learned outcome model: training with a held-out evaluation, and use as the backfill's
predictor.

The trained model is saved below the shared work folder, one for each folder of input tables. The
newest complete version is the current one; predictions always start from the saved model.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync import session
from shelfsync.operators import classifier
from shelfsync.plans import backfill as bf
from shelfsync.plans import learned
from shelfsync.sources import questions, snapshots
from shelfsync.sources.tables import Lake


def _model_root(spark: SparkSession, root: str) -> str:
    return session.work_path(spark, "outcome_model", "saved", hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16])


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    """The labelled documents, written once for training and evaluation."""
    docs = questions.documents(Lake(spark, root).questions, ~bf.unlabelled())
    return snapshots.materialize(docs, session.work_path(spark, "outcome_model", session.new_run_id(), "documents"))


def _train_and_save(spark: SparkSession, labelled: DataFrame, root: str) -> classifier.NaiveBayesModel:
    """Train on the documents that aren't held out; the saved model becomes the current one."""
    learned.train_outcome_model(labelled.where(~learned.is_held_out(F.col("doc_id")))).save(_model_root(spark, root))
    return classifier.NaiveBayesModel.load(spark, _model_root(spark, root))


def train_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the outcome model; returns its predictions for the held-out labelled documents."""
    labelled = _labelled(spark, root)
    model = _train_and_save(spark, labelled, root)
    held_out = labelled.where(learned.is_held_out(F.col("doc_id")))
    predicted = classifier.predict(model, held_out, ["doc_id"], "course_id", "question_text")
    return held_out.select("doc_id", "course_id", F.col("outcome_id").alias("label")).join(predicted, "doc_id")


def predict_outcomes_learned(spark: SparkSession, root: str) -> DataFrame:
    """Backfill decisions where the saved outcome model labels the model route.

    The model is trained first if ``train_outcome_model`` hasn't saved one for these tables.
    """
    model = classifier.NaiveBayesModel.load(spark, _model_root(spark, root)) or _train_and_save(spark, _labelled(spark, root), root)
    lake = Lake(spark, root)
    docs = questions.documents(lake.questions, bf.unlabelled())
    routed = bf.route_questions(bf.select_unlabelled(docs), bf.first_history_label(lake.outcome_history))
    routed = snapshots.materialize(routed, session.work_path(spark, "outcome_model", session.new_run_id(), "routed"))
    return bf.backfill_labels(routed, learned.predict_pairs(model, bf.prediction_requests(routed)))
