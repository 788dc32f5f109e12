"""Parts of large binary files, read inside Spark tasks without loading the whole files."""

from __future__ import annotations

from collections.abc import Callable
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Opener = Callable[[str], BinaryIO]
# Bytes that a task reads, once there are more than every core's share.
TASK_BYTES = 128_000_000
# Names of schemes in Hadoop and in pyarrow.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file(path: str) -> BinaryIO:
    """Open a file for seeking and reading by the path that Spark gives it.

    Object stores and HDFS are reached through pyarrow, with the credentials that it finds on the
    executor. Functions that take an ``opener`` accept another one for other file systems.
    """
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return open("/" + rest.lstrip("/"), "rb")
    from pyarrow.fs import FileSystem

    system, name = FileSystem.from_uri(f"{_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}")
    return system.open_input_file(name)


def part_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, length): the part files in a folder and their bytes; their content isn't read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select(F.col("path").alias("file"), "length")


def byte_ranges(files: DataFrame, size: int) -> DataFrame:
    """``files``, (file, length), cut into ranges of at most ``size`` bytes: (file, block, offset, length).

    The ranges are dealt evenly over the tasks, so that many tasks share a large file.
    """
    filled = files.where("length > 0")
    offsets = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long"))
    cut = filled.select("file", F.col("length").alias("whole"), F.posexplode(offsets).alias("block", "offset"))
    ranges, total = filled.agg(F.coalesce(F.sum(F.ceil(F.col("length") / size)), F.lit(0)), F.coalesce(F.sum("length"), F.lit(0))).first()
    tasks = min(int(ranges), max(files.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES))
    return cut.select("file", "block", "offset", F.least(F.lit(size), F.col("whole") - F.col("offset")).alias("length")).repartition(max(1, tasks))
