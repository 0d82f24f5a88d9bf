"""Readers for the telemetry tables, always with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paddock.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema.

    Parquet scans push filters and column projections down, so callers only
    pay for the fields they use.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).lap_packets``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


class SessionTables(Tables):
    """The tables of another :class:`Tables`, of which ``keep`` picks some sessions.

    Nothing in a report crosses sessions, so picking them at the source saves
    the work on all others.
    """

    def __init__(self, tables: Tables, keep: Callable[[DataFrame], DataFrame]):
        super().__init__(tables.spark, tables.root)
        self._tables, self._keep = tables, keep

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = getattr(self._tables, name)
        return self._keep(df) if "session_uid" in df.columns else df
