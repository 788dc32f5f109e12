"""Report files: exact names, header rows, every value, and nothing left of a lost task. All rows are made up."""

from __future__ import annotations

import csv
import os
import zipfile
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from shelfsync import session
from shelfsync.jobs import catalog
from shelfsync.plans import catalog as catalog_plan
from shelfsync.sources import report_files, sinks
from shelfsync.sources.tables import Lake

SPACE = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
ROWS = [(1, " padded ", True, None), (2, 'says "so", twice', False, 1.5), (3, "two\nlines <b>", None, 2.0), (4, "", None, None), (12345678901234567, "Şç\x07", None, None)]


def sheets(path: str) -> list[list[list[str | None]]]:
    with zipfile.ZipFile(path) as package:
        names = sorted(n for n in package.namelist() if n.startswith("xl/worksheets/"))
        trees = [ElementTree.fromstring(package.read(n)) for n in names]
        assert all(ElementTree.fromstring(package.read(n)) is not None for n in package.namelist())
    return [[["".join(c.itertext()) if len(c) else None for c in row] for row in tree.iter(f"{SPACE}row")] for tree in trees]


def test_one_file_with_its_name(spark, tmp_path):
    df = spark.createDataFrame(ROWS, "id long, title string, flag boolean, size double").repartition(3)
    folder = report_files.write_files(df, str(tmp_path), ["id", "title", "flag", "size"], "books.csv", ["No", "Name", "Flag", "Size"])
    assert os.listdir(folder) == ["books.csv"]
    with open(f"{folder}/books.csv", encoding="utf-8", newline="") as text:
        raw = text.read()
    assert list(csv.reader(raw.splitlines(True))) == [["No", "Name", "Flag", "Size"], *[[("" if v is None else str(v).lower() if isinstance(v, bool) else str(v)) for v in r] for r in ROWS]]
    assert '\n4,"",,\n' in raw
    folder = report_files.write_files(df, str(tmp_path), ["id", "title"], "books.xlsx")
    [rows] = sheets(f"{folder}/books.xlsx")
    assert rows == [["id", "title"], *[[str(i), t.replace("\x07", "_x0007_")] for i, t, *_ in ROWS]]
    for name in ("none.csv", "none.xlsx"):
        assert os.listdir(report_files.write_files(df.limit(0), str(tmp_path), ["id"], name)) == [name]


def test_long_reports_go_on_in_another_sheet(tmp_path, monkeypatch):
    monkeypatch.setattr(report_files, "SHEET_ROWS", 3)
    with open(tmp_path / "long.xlsx", "wb") as out:
        report_files.write_workbook(out, ["n"], iter([(i,) for i in range(5)]))
    assert sheets(str(tmp_path / "long.xlsx")) == [[["n"], ["0"], ["1"]], [["n"], ["2"], ["3"]], [["n"], ["4"]]]


def test_a_lost_task_leaves_nothing(spark, tmp_path):
    @F.udf("string")
    def failing(i):
        if i == 900:
            raise RuntimeError("executor lost")
        return "x"

    df = spark.range(1000).select("id", F.concat(F.lit("r"), F.col("id") % 3, F.lit(".csv")).alias("file"))
    with pytest.raises(Exception, match="executor lost"):
        report_files.write_files(df.select("id", failing("id").alias("text"), "file"), str(tmp_path / "lost"), ["id", "text"], F.col("file"))
    assert not [f for _, _, files in os.walk(tmp_path / "lost") for f in files]
    folder = report_files.write_files(df, str(tmp_path / "whole"), ["id"], F.col("file"))
    assert sorted(os.listdir(folder)) == ["r0.csv", "r1.csv", "r2.csv"]


def test_each_export_request_has_its_workbook(spark, sf001):
    summary = {r.request_id: r for r in catalog.export_report_files(spark, sf001).collect()}
    files = session.work_path(spark, "export_reports", "files")
    root = f"{files}/{max(os.listdir(files))}"
    found = {int(f.split("=")[1]): os.listdir(f"{root}/{f}") for f in os.listdir(root)}
    assert found == {i: [r.report_name] for i, r in summary.items()}
    answers = {r.request_id: r.books for r in catalog_plan.export_books(Lake(spark, sf001)).where("status = 'ok'").collect()}
    assert set(summary) <= set(answers)
    for i, row in summary.items():
        [rows] = sheets(f"{root}/request_id={i}/{row.report_name}")
        assert rows == [sinks.BOOK_REPORT_HEADERS, *[[None if v is None else str(v) for v in book] for book in answers[i]]]
