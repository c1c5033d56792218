"""Access to the stored text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxspark.sources.scratch import stored
from fxspark.sources.tables import table_path

__all__ = ["read_corpus", "stored"]


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the table folder ``root`` with its stored schema."""
    return spark.read.parquet(table_path(root, name))
