"""Typed access to the catalog, index export, label history and request log.

``Lake`` reads each table with its declared schema from ``<root>/<name>.parquet``. Tables can
also be supplied as DataFrames, which is how tests and streaming batches bind their own data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; the schema is never inferred."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Lake:
    """The tables of one snapshot of the catalog, index, history and request log."""

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(schemas.TABLES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self.spark = spark
        self.root = root
        self._frames = dict(frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not supplied and no root is set")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    @property
    def courses(self) -> DataFrame:
        return self.table("courses")

    @property
    def publishers(self) -> DataFrame:
        return self.table("publishers")

    @property
    def books(self) -> DataFrame:
        return self.table("books")

    @property
    def ebook_settings(self) -> DataFrame:
        return self.table("ebook_settings")

    @property
    def book_details(self) -> DataFrame:
        return self.table("book_details")

    @property
    def tests(self) -> DataFrame:
        return self.table("tests")

    @property
    def legacy_books(self) -> DataFrame:
        return self.table("legacy_books")

    @property
    def questions(self) -> DataFrame:
        return self.table("questions")

    @property
    def outcome_history(self) -> DataFrame:
        return self.table("outcome_history")

    @property
    def api_requests(self) -> DataFrame:
        return self.table("api_requests")


def lake_from_jdbc(
    spark: SparkSession,
    url: str,
    tables: dict[str, tuple[str, str, int, int, int]],
    properties: dict[str, str] | None = None,
    **frames: DataFrame,
) -> Lake:
    """A lake whose relational tables are read over JDBC in parallel key ranges.

    ``tables`` maps a table name to (source table, partition column, lower bound, upper bound,
    partitions). Each read is cast to the declared schema; tables not listed can be supplied as
    DataFrames (for example the index export).
    """
    from shelfsync.sources import jdbc

    read = {
        name: jdbc.conform(jdbc.scan_table(spark, url, source, column, low, high, parts, properties), name)
        for name, (source, column, low, high, parts) in tables.items()
    }
    return Lake(spark, None, **read, **frames)
