"""Document lengths in flat token files, found by a scan for the end-of-document id.

The files of a folder, in the order of their names, hold one stream of ids and nothing else, and a
document may cross from one file into the next. Files are cut into blocks, which the tasks share; in each
one vector comparison finds every end id. A block doesn't know where its first document began. That follows
from a prefix scan over the blocks, each of which is a row with its number of ids and its last end:
first inside each file, then over one row for each file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsync.llm.ranges import Opener, byte_ranges, open_file, part_files
from shelfsync.session import new_run_id, work_path
from shelfsync.sources.snapshots import materialize

BLOCK_IDS = 1_000_000


def _find_ends(files: DataFrame, end_id: int, width: int, block_ids: int, opener: Opener) -> DataFrame:
    """(file, block, n_ids, ends): the places of the end ids in each block, counted from its start."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                with opener(part.file) as file:
                    file.seek(part.offset)
                    ids = np.frombuffer(file.read(part.length), f"<u{width}")
                yield pd.DataFrame({"file": [part.file], "block": [part.block], "n_ids": [len(ids)], "ends": [np.flatnonzero(ids == end_id)]})

    return byte_ranges(files, block_ids * width).mapInPandas(scan, "file string, block int, n_ids long, ends array<long>")


def count_tokens(spark: SparkSession, path: str, end_id: int, width: int = 4, block_ids: int = BLOCK_IDS, opener: Opener = open_file) -> DataFrame:
    """Every document of the token files in ``path``: (document, start, n_tokens, closed).

    ``document`` counts from 0 in the order of the stream, ``start`` is the number of ids before it,
    and ``n_tokens`` includes its end id. Ids after the last end id are a document too, with
    ``closed`` false. Ids are little-endian and ``width`` bytes wide. Empty files hold nothing. Each task reads only its own blocks through
    ``opener``, so files may have any size.
    """
    found = materialize(_find_ends(part_files(spark, path), end_id, width, block_ids, opener), work_path(spark, "token_counts", new_run_id(), "ends"))

    in_file = Window.partitionBy("file").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    started = found.withColumn("first", F.sum("n_ids").over(in_file) - F.col("n_ids"))
    last = F.when(F.size("ends") > 0, F.col("first") + F.element_at("ends", -1) + 1)
    blocks = started.withColumn("last", F.when(F.size("ends") > 0, last)).select(
        "*", F.max("last").over(earlier).alias("since"), F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents")
    )

    by_file = found.groupBy("file").agg(F.sum("n_ids").alias("ids"), F.sum(F.size("ends")).alias("closed"))
    by_file = by_file.join(blocks.groupBy("file").agg(F.max("last").alias("file_last")), "file")
    over_files = Window.orderBy("file")
    before = over_files.rowsBetween(Window.unboundedPreceding, -1)
    placed = by_file.withColumn("file_first", F.sum("ids").over(over_files) - F.col("ids")).select(
        "file",
        "file_first",
        F.coalesce(F.max(F.col("file_first") + F.col("file_last")).over(before), F.lit(0)).alias("file_since"),
        F.coalesce(F.sum("closed").over(before), F.lit(0)).alias("file_documents"),
        (F.col("file_first") + F.col("ids")).alias("file_end"),
        (F.col("file_first") + F.col("file_last")).alias("closed_until"),
        "closed",
    )

    joined = blocks.join(placed, "file").withColumn("open", F.coalesce(F.col("file_first") + F.col("since"), "file_since"))
    offset = F.col("file_first") + F.col("first")
    each = F.transform(
        "ends",
        lambda end, i: F.struct(
            (F.col("file_documents") + F.col("documents") + i).alias("document"),
            F.when(i == 0, F.col("open")).otherwise(offset + F.get("ends", i - 1) + 1).alias("start"),
            (offset + end + 1).alias("end"),
        ),
    )
    closed = joined.select(F.explode(each).alias("d")).select("d.document", "d.start", (F.col("d.end") - F.col("d.start")).alias("n_tokens"), F.lit(True).alias("closed"))
    ends = placed.agg(F.sum("closed").alias("document"), F.coalesce(F.max("closed_until"), F.lit(0)).alias("start"), F.max("file_end").alias("end"))
    rest = ends.where("end > start").select("document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed"))
    return closed.unionByName(rest)
