"""Laws of the upkeep jobs: what must not change, and that a second run changes nothing. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from rows import as_rows

from shelfsync import schemas
from shelfsync.jobs import tables, upkeep
from shelfsync.sources import snapshots

TIME = dt.datetime(2025, 3, 1)


def table_of(spark, path, rows):
    """Documents from (doc_id, course_id, book_id, outcome_id)."""
    table = tables.question_table(spark, str(path))
    table.replace(spark.createDataFrame([(d, TIME, c, b, 1, 0, "text", o) for d, c, b, o in rows], schemas.DOCUMENTS))
    return table


def labels(df) -> dict:
    return {r["doc_id"]: r["outcome_id"] for r in df.collect()}


def test_retired_books_can_be_restored(spark, tmp_path):
    table = table_of(spark, tmp_path, [("a", 1, 10, 5), ("b", 1, 11, 5), ("c", 1, 0, 5), ("d", 1, None, 5), ("e", 1, 12, 5)])
    before = as_rows(table.read().collect())
    books = spark.createDataFrame([(10, True), (12, None), (0, True)], "book_id long, is_deleted boolean")
    legacy = spark.createDataFrame([(11,), (11,), (None,)], "legacy_book_id long")
    left = upkeep.remove_retired_books_in(table, books, legacy)
    assert sorted(labels(left)) == ["c", "d", "e"]
    assert sorted(labels(upkeep.remove_retired_books_in(table, books, legacy))) == ["c", "d", "e"]
    archive = upkeep.retired_archive(table).read()
    assert as_rows(archive.unionByName(table.read()).collect()) == before


def test_only_labels_of_the_model_are_taken_back(spark, tmp_path):
    table = table_of(spark, tmp_path, [("a", 1, 1, None), ("b", 1, 1, 0), ("c", 1, 1, 0), ("d", 1, 1, 0), ("e", 1, 1, None), ("f", 1, 1, 3)])
    before = table.read()
    decisions = [("a", "model", 7, True), ("b", "model", None, True), ("c", "history", 7, True), ("d", "model", 7, True), ("e", "model", 0, True)]
    written = snapshots.materialize(spark.createDataFrame(decisions, "doc_id string, route string, new_label long, updated boolean"), str(tmp_path / "decisions"))
    tables.update_labels(table, written)
    upkeep.change_in(table, spark.createDataFrame([("d", 999)], "doc_id string, outcome_id long"))
    for _ in range(2):
        assert labels(upkeep.revert_model_labels_in(table, written, before)) == {"a": None, "b": 0, "c": 7, "d": 999, "e": None, "f": 3}


def test_corrections_apply_once(spark, tmp_path):
    table = table_of(spark, tmp_path, [(d, 1, 1, 5) for d in "abcd"])
    fixes = [("a", 5, 6), ("a", 5, 6), ("b", 4, 6), ("c", 5, 6), ("c", 5, 7), ("x", 5, 6), (None, 5, 6)]
    corrections = spark.createDataFrame(fixes, "doc_id string, old_label long, new_label long")
    found = upkeep.apply_label_corrections_in(table, corrections)
    assert {(r["doc_id"], r["status"], r["outcome_id"]) for r in found.collect()} == {("a", "applied", 6), ("b", "stale", 5), ("c", "contradictory", 5), ("x", "unknown", None), (None, "unknown", None)}
    assert labels(table.read()) == {"a": 6, "b": 5, "c": 5, "d": 5}
    upkeep.apply_label_corrections_in(table, corrections)
    assert labels(table.read()) == {"a": 6, "b": 5, "c": 5, "d": 5}


def test_bulk_files_hold_every_action(spark, odd):
    actions = upkeep.refresh_index(spark, odd)
    folder = os.path.dirname(os.path.dirname(actions.inputFiles()[0])).replace("file://", "")
    bulk = snapshots.current_version(spark, f"{os.path.dirname(folder)}/bulk").replace("file:", "")
    lines = [json.loads(x) for f in sorted(os.listdir(bulk)) if f.startswith("part-") for x in open(os.path.join(bulk, f), encoding="utf-8")]
    told, waiting = {}, None
    for line in lines:
        if "doc" in line:
            told[waiting] = ("update", line["doc"])
        else:
            [(action, target)] = line.items()
            waiting = target["_id"]
            told[waiting] = (action, None)
    assert told == {r["doc_id"]: (r["action"], r["changes"] and json.loads(r["changes"])) for r in actions.collect()}
