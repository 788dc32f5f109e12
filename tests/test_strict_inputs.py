"""JSON texts that are nearly right, failed calls, report files and long chains. All texts are made up."""

from __future__ import annotations

import csv
import glob
import http.client
import io
import urllib.error
import urllib.request

import pandas as pd
import pytest

from shelfsync import clients, schemas, session
from shelfsync.functions.http import parse_prediction
from shelfsync.jobs import marking
from shelfsync.operators.components import connected_components
from shelfsync.sources import questions, requests, sinks, snapshots
from pyspark.sql import functions as F


def test_only_whole_json_objects_are_documents(spark):
    bodies = {
        '{"KitapId": 3}': (True, 3), ' {"KitapId": "12"} \n': (True, 12), '{"KitapId": 3} trailing': (False, None), '{"KitapId": 3}, {}': (False, None),
        '{"KitapId": 3}] x': (False, None), '{"KitapId": 12.0}': (True, None), '{"KitapId": 1e3}': (True, None), '{"KitapId": 1, "KitapId": 2}': (True, 2), "[1]": (False, None), "": (False, None),
    }
    lines = spark.createDataFrame([(str(i), body) for i, body in enumerate(bodies)], "doc_id string, body string").withColumn("indexed_at", F.current_timestamp())
    found = {r["body"]: (r["is_document"], r["book_id"]) for r in questions.parse_lines(lines).collect()}
    assert found == bodies


def test_id_lists_are_strict_and_counted(spark):
    payloads = ['{"kitap_ids":[12.0]}', '{"kitap_ids":[1]} x', '{"kitap_ids":[5, 3, "5", 5, 3, 9]}']
    log = spark.createDataFrame([(i, "export", p) for i, p in enumerate(payloads)], "request_id long, route string, payload string")
    parsed = requests.parse_id_requests(log)
    assert [r["well_formed"] for r in parsed.orderBy("request_id").collect()] == [False, False, True]
    assert sorted((r["book_id"], r["occurrences"]) for r in requests.requested_ids(parsed).collect()) == [(3, 2), (5, 3), (9, 1)]


def test_model_replies_are_whole_json(spark):
    bodies = ['{"result":{"kazanim_id":7}}', '{"result":{"kazanim_id":7}}<html>', '{"result":{"kazanim_id":null}}', "{}"]
    replies = spark.createDataFrame(list(enumerate(bodies)), "n long, body string")
    labels = [r[0] for r in replies.orderBy("n").select(parse_prediction(F.lit(200), F.col("body"))).collect()]
    assert labels == [7, 0, None, 0]


class BrokenBody(io.BytesIO):
    def read(self, *args):
        raise http.client.IncompleteRead(b"")


def test_every_failed_call_is_a_reply(monkeypatch):
    sent = []

    def opened(request, timeout):
        sent.append(request.get_header("X-key"))
        if "cut" in request.full_url:
            raise http.client.IncompleteRead(b"")
        if "error" in request.full_url:
            raise urllib.error.HTTPError(request.full_url, 500, "failed", {}, BrokenBody())
        raise urllib.error.URLError("refused")

    monkeypatch.setattr(urllib.request, "urlopen", opened)
    urls = ["http://a.example/cut", "http://a.example/error", "http://a.example/refused", "no address"]
    batch = pd.DataFrame({"course_id": range(4), "question_text": "x", "request_url": urls})
    replies = clients.HttpModelClient(headers={"X-Key": "made-up"}).call(batch)
    assert replies["status"].isna().all() and len(replies) == 4
    assert sent == ["made-up"] * 3


def test_report_files_keep_every_value(spark, tmp_path):
    values = [" padded title ", " ", 'says "so"', "two\nlines", "a,b", "back\\slash", "Şç"]
    df = spark.createDataFrame(list(enumerate(values)), "book_id long, title string").coalesce(1)
    path = sinks.write_report(df, str(tmp_path / "report"), ["book_id", "title"])
    [file] = glob.glob(f"{path}/part-*.csv")
    with open(file, encoding="utf-8", newline="") as text:
        rows = list(csv.reader(text))
    assert rows == [["book_id", "title"], *[[str(i), v] for i, v in enumerate(values)]]
    back = sinks.read_report(spark, path, df.schema)
    assert [r["title"] for r in back.orderBy("book_id").collect()] == values


def test_a_run_without_failures_empties_the_failure_output(spark):
    requests_made = spark.createDataFrame([(1, "mark", "10001")], "request_id long, route string, payload string")

    class Failing(clients.DryRunMarking):
        def status(self, *args):
            return 500

    class Working(clients.DryRunMarking):
        def status(self, *args):
            return 200

    root = session.work_path(spark, "marking", "failures")
    for client, failures in ((Failing, True), (Working, False)):
        run = marking.MarkingRun.fresh(spark, client_factory=client)
        marking.mark_and_record(spark, requests_made, run)
        current = snapshots.read_current(spark, root, schemas.FAILURE_ENTRY, fmt="json")
        assert (current.count() > 0) == failures


def test_a_chain_of_hundreds_is_one_component(spark, tmp_path):
    n = 400
    members = [(i, f"a{i}") for i in range(n)] + [(i + 1, f"a{i}") for i in range(n - 1)] + [(1000, None), (1001, None)]
    found = connected_components(
        spark.createDataFrame([(i,) for i, _ in members], "node long"), spark.createDataFrame(members, "node long, attribute string"), str(tmp_path)
    ).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(n), 0), 1000: 1000, 1001: 1001}


def test_a_report_can_refuse_to_be_empty(spark, tmp_path):
    empty = spark.createDataFrame([], "a long")
    with pytest.raises(sinks.EmptyReportError):
        sinks.write_report(empty, str(tmp_path / "refused"), ["a"], allow_empty=False)
    assert not (tmp_path / "refused").exists()
    assert sinks.read_report(spark, sinks.write_report(empty, str(tmp_path / "written"), ["a"]), empty.schema).count() == 0
