"""Rows in a form that can be compared: sorted tuples, with floats rounded and NaN as None."""

from __future__ import annotations

import math

import duckdb


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_rows(records) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list]:
    from shelfsync import schemas

    con = duckdb.connect()
    for table in schemas.TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    result = con.sql(sql)
    return result.columns, as_rows(result.fetchall())
