"""Declared-schema access to a folder of stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:
``rate_boards``, ``currency_dim``, ``rate_facts`` and ``rate_payloads``. Every
read declares its schema, so no job depends on schema inference and a column
that drifts in type fails loudly at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fxspark.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the table folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class TableSet:
    """The stored tables of one folder, read lazily with declared schemas."""

    spark: SparkSession
    root: str

    @property
    def boards(self) -> DataFrame:
        return read_table(self.spark, self.root, "rate_boards")

    @property
    def holidays(self) -> DataFrame:
        return read_table(self.spark, self.root, "board_holidays")

    @property
    def dim(self) -> DataFrame:
        return read_table(self.spark, self.root, "currency_dim")

    @property
    def facts(self) -> DataFrame:
        return read_table(self.spark, self.root, "rate_facts")

    @property
    def payloads(self) -> DataFrame:
        return read_table(self.spark, self.root, "rate_payloads")
