"""The streaming jobs over a table that is one file or a folder of part files, with default settings."""

from __future__ import annotations

import os

import pytest
from rows import as_rows

from shelfsync.jobs import backfill, catalog, gaps, quality, streams


@pytest.fixture(scope="module")
def in_parts(spark, odd, tmp_path_factory):
    """The odd tables, with the streamed ones as folders of part files."""
    root = str(tmp_path_factory.mktemp("parts"))
    for name in os.listdir(odd):
        source = os.path.join(odd, name)
        if name in ("questions.parquet", "api_requests.parquet"):
            spark.read.parquet(source).repartition(3).write.parquet(os.path.join(root, name))
        else:
            os.symlink(source, os.path.join(root, name))
    return root


@pytest.mark.parametrize(
    ("streamed", "batch"),
    [
        (streams.stream_ingest_questions, quality.ingest_questions),
        (streams.stream_backfill_labels, backfill.backfill_labels),
        (streams.stream_validate_requests, catalog.validate_book_requests),
        (streams.stream_gap_watch, gaps.find_index_gaps),
    ],
)
def test_streams_give_the_batch_result(spark, odd, in_parts, streamed, batch):
    wanted = as_rows(batch(spark, odd).collect())
    assert as_rows(streamed(spark, in_parts).collect()) == wanted
    assert as_rows(streamed(spark, odd).collect()) == wanted
