"""Builders of small typed frames for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from claimwright.sources.tables import SCHEMAS

AS_OF = dt.date(2022, 1, 21)


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
