"""Relational sources over JDBC.

A catalog table is read in parallel slices of its numeric key, so each executor task issues one
range query; filters and column selections that Catalyst pushes down reach the database.
Credentials and the URL are caller-supplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync import schemas


def scan_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table in ``num_partitions`` key ranges of ``partition_column``."""
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(properties or {}),
    )


def scan_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of one query (a single partition; prefer ``scan_table`` for big tables)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a scanned table to the declared schema of ``name`` (by column name)."""
    schema = schemas.TABLES[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
