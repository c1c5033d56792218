"""Token totals by source, language and tokenizer version, kept up to date by signed changes."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxspark.llm.storage import stored
from fxspark.llm.tokens import ColumnEncoder, tokenizer_file

GROUP = ["source", "lang", "tokenizer"]
DELTA = "source string, lang string, tokenizer string, documents bigint, tokens bigint, batch string, attempt string, parts bigint"


def _counts(batches: Iterator[pa.RecordBatch], path: str | None) -> Iterator[pa.RecordBatch]:
    file = Path(tokenizer_file(path))
    version = f"{file.stem}-{hashlib.sha256(file.read_bytes()).hexdigest()[:8]}"
    encoder = ColumnEncoder(str(file))
    for batch in batches:
        for row, end, _, offsets in encoder.encode(batch.column(3)):
            part = batch.slice(row, end - row)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], pa.array([version] * (end - row), pa.string()), pa.array(np.diff(offsets))],
                ["doc_id", "source", "lang", "tokenizer", "tokens"],
            )


def count_tokens(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document: ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens``.

    ``tokenizer`` names the vocabulary file by its stem and a digest of its
    contents, so counts of another version never mix. Null and empty texts have
    no tokens.
    """
    rows = documents.select("doc_id", F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    kind = rows.select("doc_id").schema.simpleString()[7:-1]
    return rows.mapInArrow(
        lambda batches: _counts(batches, tokenizer), f"{kind}, source string, lang string, tokenizer string, tokens bigint"
    )


def commit_changes(path: str, batch: str, added: DataFrame | None = None, removed: DataFrame | None = None) -> None:
    """Add one batch of changes to the rollup table at ``path``.

    ``added`` and ``removed`` are rows of ``count_tokens``: a new document is
    added, a deleted one removed, and a revised one removed with its old count
    and added with its new one. A batch may be committed again after a failure
    or by mistake: every attempt is marked, and totals take one whole attempt
    of each batch. A commit only appends files.
    """
    signed = [
        rows.select(*GROUP, F.lit(sign).cast("bigint").alias("documents"), (F.col("tokens") * sign).alias("tokens"))
        for rows, sign in ((added, 1), (removed, -1))
        if rows is not None
    ]
    if not signed:
        return
    changes = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
    delta = stored(changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")), "delta")
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    delta.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt), "parts": F.lit(delta.count())}).write.mode(
        "append"
    ).parquet(path)


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens of every source, language and tokenizer version over all committed batches.

    A null source or language is a group of its own. Groups whose documents
    have all been removed are left out.
    """
    deltas = spark.read.schema(DELTA).parquet(path)
    whole = deltas.groupBy("batch", "attempt").agg(F.count("*").alias("found"), F.first("parts").alias("parts"))
    first = Window.partitionBy("batch").orderBy("attempt")
    chosen = whole.where("found = parts").withColumn("n", F.row_number().over(first)).where("n = 1")
    return (
        deltas.join(chosen.select("batch", "attempt"), ["batch", "attempt"], "left_semi")
        .groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents <> 0 OR tokens <> 0")
    )
