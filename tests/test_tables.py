"""Bucketed tables, the reply store and paced calls. All rows are made up for the tests."""

from __future__ import annotations

import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F
from rows import as_rows

from shelfsync import schemas
from shelfsync.jobs import backfill, tables
from shelfsync.operators import remote
from shelfsync.sources.buckets import BucketedTable, ConflictError

NUMBERS = schemas.struct_of(("id", schemas.LongType()), ("value", schemas.StringType()))


def numbers(spark, ids, value):
    return spark.createDataFrame([(i, value) for i in ids], NUMBERS)


def replaced(rows, changes):
    return rows.join(changes, "id", "left_anti").unionByName(changes)


def test_ten_documents_rewrite_ten_buckets_at_most(spark, tmp_path):
    table = tables.question_table(spark, str(tmp_path), buckets=64)
    rows = spark.range(2000).select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "doc_id" else F.col("id").cast("string").alias("doc_id") for f in schemas.DOCUMENTS.fields])
    before = table.replace(rows)
    old = table.read()
    decisions = spark.createDataFrame([(str(i), "model", 7, True) for i in range(10)] + [("11", "skip_key", None, False)], "doc_id string, route string, new_label long, updated boolean")
    new = tables.update_labels(table, decisions)
    after = table.current()
    assert 1 <= sum(after.files[b] != files for b, files in before.files.items()) <= 10
    assert as_rows(new.where("outcome_id = 7").select("doc_id").collect()) == as_rows([(str(i),) for i in range(10)])
    # A reader that has opened the old version still sees all of it.
    assert old.where("outcome_id is null").count() == new.count() == 2000


def test_tables_grow_and_stay_whole(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), NUMBERS, ["id"], buckets=1, bucket_bytes=2000)
    assert table.read().count() == 0
    for part in range(4):
        table.append(numbers(spark, range(part * 500, part * 500 + 500), "a"))
    table.append(numbers(spark, [None], None))
    assert table.current().buckets > 2
    table.update(numbers(spark, [3, 5000], "b"), replaced)
    wanted = [(i, "b" if i == 3 else "a") for i in range(2000)] + [(5000, "b"), (None, None)]
    assert as_rows(table.read().collect()) == as_rows(wanted)
    assert table.read_for(numbers(spark, [3], "")).count() < 1500
    assert table.update(numbers(spark, [], ""), replaced) == table.current()


def test_many_small_appends_are_joined(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfsync.sources.buckets.MOST_FILES", 3)
    table = BucketedTable(spark, str(tmp_path), NUMBERS, ["id"], buckets=1)
    for i in range(5):
        table.append(numbers(spark, [i], "a"))
    assert table.read().count() == 5 and len(table.current().files[0]) <= 3


def test_writers_of_the_same_bucket_conflict(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), NUMBERS, ["id"], buckets=8)
    table.replace(numbers(spark, range(100), "a"))

    def meanwhile(ids):
        def merge(rows, changes):
            table.update(numbers(spark, ids, "other"), replaced)
            return replaced(rows, changes)

        return merge

    buckets = {r["id"]: r["b"] for r in table.read().select("id", table._bucket(8).alias("b")).collect()}
    elsewhere = next(i for i, b in buckets.items() if b != buckets[1])
    table.update(numbers(spark, [1], "mine"), meanwhile([elsewhere]))
    assert {r["id"]: r["value"] for r in table.read().where("value <> 'a'").collect()} == {1: "mine", elsewhere: "other"}
    with pytest.raises(ConflictError):
        table.update(numbers(spark, [1], "mine"), meanwhile([1]))


class SlowService:
    """Takes a fifth of a second for each input and says when it was asked."""

    def call(self, batch: pd.DataFrame) -> pd.DataFrame:
        asked = time.time()
        time.sleep(0.2 * len(batch))
        return pd.DataFrame({"id": batch["id"], "value": str(asked)})


def test_calls_in_flight_and_their_limit(spark, tmp_path):
    def asked(name, pace):
        began = time.time()
        replies = remote.call_and_save(numbers(spark, [*range(24), 3], "x"), ["id"], str(tmp_path / name), NUMBERS, SlowService, pace=pace).collect()
        assert sorted(r["id"] for r in replies) == list(range(24))
        times = sorted(float(r["value"]) for r in replies)
        return times[-1] - times[0], time.time() - began

    one_by_one, _ = asked("slow", remote.Pace(in_flight=1, per_second=1000, partitions=1))
    together, _ = asked("fast", remote.Pace(in_flight=12, per_second=1000, partitions=1))
    limited, _ = asked("limited", remote.Pace(in_flight=12, per_second=10, partitions=2))
    assert one_by_one > 4.4 and together < 1.5 and limited > 1.8
    with pytest.raises(ValueError):
        remote.Pace(per_second=5)


def test_a_small_batch_opens_few_of_the_saved_replies(spark, tmp_path):
    store = str(tmp_path)

    class Echo:
        def call(self, batch):
            return batch[["id", "value"]]

    remote.call_and_save(numbers(spark, range(500), "x"), ["id"], store, NUMBERS, Echo)
    saved = remote.reply_store(spark, store, NUMBERS)
    opened = saved.read_for(numbers(spark, [7], "x").withColumn(remote.REPLY_KEY, remote.reply_key(["id"])))
    assert 1 == len(opened.inputFiles()) < len(saved.read().inputFiles())
    again = remote.call_and_save(numbers(spark, [7, 900], "x"), ["id"], store, NUMBERS, Echo)
    assert as_rows(again.collect()) == [(7, "x"), (900, "x")] and saved.read().count() == 501


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_loads_and_updates_shuffle_documents_once(spark, tmp_path, monkeypatch):
    """A load deals the rows to buckets once, and new labels leave them there."""
    table = tables.question_table(spark, str(tmp_path))
    written = []
    save = BucketedTable._save
    monkeypatch.setattr(BucketedTable, "_save", lambda self, dealt, buckets: written.append(shuffles(dealt)) or save(self, dealt, buckets))
    lines = spark.range(300).select((F.col("id") % 100).cast("string").alias("doc_id"), F.lit("2025-01-01").cast("timestamp").alias("indexed_at"), F.format_string('{"SoruMetin":"made up %s"}', (F.col("id") % 100).cast("string")).alias("body"))
    tables.load_lines(table, lines)
    assert table.read().count() == 100 and written == [1]
    decisions = spark.createDataFrame([("7", "model", 5, True)], "doc_id string, route string, new_label long, updated boolean")
    new = tables.update_labels(table, decisions)
    assert written == [1, 0]
    assert as_rows(new.where("outcome_id is not null").select("doc_id", "outcome_id").collect()) == [("7", 5)]
    assert new.count() == 100


def test_a_large_load_gets_its_buckets_at_once(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), NUMBERS, ["id"], buckets=1, bucket_bytes=2000)
    assert table.replace(numbers(spark, range(10), "a"), expected_bytes=7000).buckets == 4
    assert table.read().count() == 10


def test_many_changes_are_broadcast_in_lots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfsync.sources.buckets.MOST_CHANGES", 10)
    table = BucketedTable(spark, str(tmp_path), NUMBERS, ["id"], buckets=4)
    table.replace(numbers(spark, [*range(60), None], "a"))
    lots = []

    def amended(rows, changes):
        lots.append(changes.count())
        return rows.join(changes.select("id", F.col("value").alias("new")), "id", "left").select("id", F.coalesce("new", "value").alias("value"))

    # A repeated change counts once, and one to an unknown key adds no row.
    table.amend(numbers(spark, [*range(40), 7, 1000], "b"), amended)
    assert sum(lots) == 41 and len(lots) > 1
    assert as_rows(table.read().collect()) == as_rows([(i, "b" if i < 40 else "a") for i in range(60)] + [(None, "a")])


def test_rows_are_looked_up_in_lots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfsync.sources.buckets.MOST_CHANGES", 10)
    table = BucketedTable(spark, str(tmp_path), NUMBERS, ["id"], buckets=4)
    assert table.matching(numbers(spark, [1], "x")).count() == 0
    table.replace(numbers(spark, [*range(60), None], "a"))
    found = table.matching(numbers(spark, [*range(40), 7, 1000, None], "x"))
    assert as_rows(found.collect()) == as_rows([*[(i, "a") for i in range(40)], (None, "a")])
    assert table.matching(numbers(spark, [], "x")).count() == 0


def test_a_backfill_leaves_texts_and_unchanged_labels_where_they_are(spark, tmp_path):
    """Texts aren't moved to find labels, and documents whose label stays are not written again."""
    table = tables.question_table(spark, str(tmp_path / "documents"))
    time_ = F.lit("2025-01-01").cast("timestamp")
    # Made-up texts of 14 characters, for which the stand-in model fails, and of 10, each of them in several documents.
    text = F.when(F.col("id") < 20, F.lit("a failing text")).otherwise(F.lit("ten chars!"))
    row = {"doc_id": F.col("id").cast("string"), "indexed_at": time_, "question_text": text, "outcome_id": F.lit(0)}
    table.replace(spark.range(40).select(*[row.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in schemas.DOCUMENTS.fields]))
    history = spark.createDataFrame([], schemas.OUTCOME_HISTORY)
    run = backfill.BackfillRun(str(tmp_path / "run"))
    first = backfill.backfill_table(table, history, run)
    assert (first.processed, first.updated, first.changed) == (40, 40, 20)
    assert {tuple(r) for r in first.snapshot.select("question_text", "outcome_id").collect()} == {("a failing text", 0), ("ten chars!", 1010)}
    assert "question_text" not in spark.read.parquet(f"{run.root}/routed").columns
    version = table.current()
    again = backfill.backfill_table(table, history, run)
    assert (again.processed, again.updated, again.changed) == (20, 20, 0) and table.current() == version


def test_texts_with_a_saved_reply_are_not_looked_up_again(spark, tmp_path, monkeypatch):
    table = tables.question_table(spark, str(tmp_path / "documents"))
    # Made-up texts of 14 characters, for which the stand-in model fails, so that the next run selects them again.
    row = {"doc_id": F.col("id").cast("string"), "indexed_at": F.lit("2025-01-01").cast("timestamp"), "question_text": F.format_string("failed text: %s", F.col("id") % 5), "outcome_id": F.lit(0)}
    table.replace(spark.range(20).select(*[row.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in schemas.DOCUMENTS.fields]))
    looked_up, matching = [], BucketedTable.matching
    monkeypatch.setattr(BucketedTable, "matching", lambda self, keys: looked_up.append(keys.count()) or matching(self, keys))
    run = backfill.BackfillRun(str(tmp_path / "run"), waves=2)
    history = spark.createDataFrame([], schemas.OUTCOME_HISTORY)
    for _ in range(2):
        result = backfill.backfill_table(table, history, run)
        assert (result.processed, result.updated, result.changed) == (20, 20, 0)
    assert looked_up == [5, 0]


def test_a_batch_is_merged_without_another_copy(spark, tmp_path):
    table = tables.question_table(spark, str(tmp_path / "documents"))
    lines = spark.createDataFrame([(d, t, f'{{"KazanimId":{o}}}') for d, t, o in [("a", "2025-01-01", 1), ("b", "2025-01-03", 2)]], "doc_id string, t string, body string")
    later = spark.createDataFrame([(d, t, f'{{"KazanimId":{o}}}') for d, t, o in [("a", "2025-01-02", 3), ("a", "2025-01-02", 3), ("b", "2025-01-02", 4), ("c", "2025-01-02", 5)]], "doc_id string, t string, body string")
    lines, later = (df.select("doc_id", F.col("t").cast("timestamp").alias("indexed_at"), "body") for df in (lines, later))
    tables.load_lines(table, lines)
    merged = tables.merge_question_batch(table, str(tmp_path / "quarantine"), later)
    assert as_rows(merged.select("doc_id", "outcome_id").collect()) == [("a", 3), ("b", 2), ("c", 5)]
    assert sorted(os.listdir(table.root)) == ["data", "drafts", "versions"]
