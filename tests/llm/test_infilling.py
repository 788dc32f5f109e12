"""Fill-in-the-middle examples against cutting each text in plain Python."""

from __future__ import annotations

import hashlib

import plain_rules as plain
import pytest
from made_up import prose, rows_of

from pyspark.sql import functions as F
from shelfsync.llm import infilling


@pytest.mark.parametrize("frame_units", [3, 1000])
def test_examples_of_odd_rows(docs, empty, tmp_path, frame_units):
    more = docs.select("text").distinct().crossJoin(docs.sparkSession.range(50, 62)).select(F.col("id").alias("doc_id"), "text", F.lit(1).alias("frames"))
    rows = docs.select("doc_id", "text", F.lit(1).alias("frames")).unionByName(more)
    made = infilling.fill_in_middle(infilling.store_frames(rows, str(tmp_path), frame_units=frame_units))
    found = made.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256", infilling.restored(F.col("output"), F.col("form")).alias("again"))
    wanted = []
    for r in rows.collect():
        example = plain.infilling(r["doc_id"], r["text"])
        wanted.append((r["doc_id"], *example, hashlib.sha256(example[-1].encode()).hexdigest(), r["text"] or ""))
    assert rows_of(found) == sorted(wanted, key=repr)
    assert {r[2] for r in wanted} == {"plain", "psm", "spm"}
    assert infilling.infilling_report(empty).count() == 0


def test_a_stretch_opens_only_its_frames():
    text = f"  {prose(1, 90)}\n "
    frames, units = infilling.frames_of(text.encode(), 10)
    whole = plain.UNIT.findall(text)
    assert units == [10, 20, 30, 40, 50, 60, 70, 80, 90, 91]
    for start, end in ((0, 91), (0, 0), (13, 47), (20, 30), (25, 25), (89, 91)):
        needed = [f if units[i] > start and (units[i - 1] if i else 0) < end else b"never read" for i, f in enumerate(frames)]
        assert b"".join(infilling.stretch(needed, units, start, end)).decode() == "".join(whole[start:end])
