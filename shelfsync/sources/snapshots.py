"""Versioned outputs that are replaced without ever being half visible.

Each run writes a new ``version=<ordered id>`` folder below an output root. A version is complete
when Spark's job commit has written its ``_SUCCESS`` marker; the current output is the newest
complete version. Readers of an output therefore see the previous result until the new one is
whole, and nothing is deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "version="
# Texts take about half the room that they take with Spark's default.
COMPRESSION = "zstd"


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as Hadoop's own object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version() -> str:
    """A version id that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of the complete versions below ``root``, oldest first."""
    fs, pattern = hadoop_path(spark, f"{root.rstrip('/')}/{VERSION_PREFIX}*/_SUCCESS")
    statuses = fs.globStatus(pattern) or []
    return sorted(str(status.getPath().getParent().toString()) for status in statuses)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version below ``root``, or None."""
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def bytes_of(df: DataFrame) -> int:
    """The size of the files that ``df`` reads; 0 if it reads none."""
    sizes = (fs.getFileStatus(path).getLen() for fs, path in (hadoop_path(df.sparkSession, file) for file in df.inputFiles()))
    return sum(sizes)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def publish(df: DataFrame, root: str, fmt: str = "parquet", partition_by: str | None = None, **options: str) -> str:
    """Write ``df`` as a new version below ``root`` and return its path."""
    path = f"{root.rstrip('/')}/{VERSION_PREFIX}{new_version()}"
    writer = df.write.format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", COMPRESSION)
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return path


def read_current(spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet", **options: str) -> DataFrame:
    """The current version below ``root``; an empty frame of ``schema`` when none exists."""
    path = current_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt).schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def new_part_path(root: str, name: str = "part") -> str:
    """A fresh folder below ``root`` for one append of an append-only store."""
    return f"{root.rstrip('/')}/{name}={new_version()}"


def read_store(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every complete part of an append-only parquet store, or an empty frame."""
    fs, pattern = hadoop_path(spark, f"{root.rstrip('/')}/*/_SUCCESS")
    statuses = fs.globStatus(pattern) or []
    paths = sorted(str(status.getPath().getParent().toString()) for status in statuses)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def append_store(df: DataFrame, root: str, name: str = "part") -> str:
    """Append ``df`` to an append-only store as one committed part and return the part path."""
    path = new_part_path(root, name)
    df.write.parquet(path)
    return path


def materialize(df: DataFrame, root: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once as a new version below ``root`` and return the written copy.

    Later actions read the copy instead of recomputing ``df``, and its lineage starts at the
    files, so a lost executor recomputes nothing before this point.
    """
    path = publish(df, root, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
