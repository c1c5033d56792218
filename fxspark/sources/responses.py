"""Downloaded response files, one per response, as landed rows.

A file lies in a folder for the day it was requested for and is named for its
board and its arrival number: ``request_date=2026-12-01/<board_id>-<ingest_seq>.json``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.schemas import RATE_PAYLOADS
from fxspark.sources.scratch import stored

_NAME = r"^([0-9]+)-([0-9]+)\."
_DAY = "request_date="
#: Files that one task reads.
FILES_PER_TASK = 2_000
#: Files whose texts are held at once.
FILES_AT_ONCE = 100


def _file_system(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder, and its path there."""
    if "://" in folder:
        return pa.fs.FileSystem.from_uri(folder)
    return pa.fs.LocalFileSystem(), folder.removeprefix("file:")


def _opens_without_spark(folder: str) -> bool:
    try:
        return bool(_file_system(folder))
    except (pa.ArrowInvalid, OSError):
        return False


def _list(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Name, time and path of the files in each date's folder; empty ones are left out."""
    files, _ = _file_system(folder)
    for batch in batches:
        for row in batch.to_pylist():
            found = [x for x in files.get_file_info(pa.fs.FileSelector(row["path"])) if x.is_file and x.size]
            modified = pa.array([x.mtime_ns // 1_000_000 for x in found], pa.timestamp("ms", "UTC"))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["request_date"]] * len(found), pa.date32()),
                    pa.array([x.base_name for x in found], pa.string()),
                    modified.cast(pa.timestamp("us", "UTC")),
                    pa.array([x.path for x in found], pa.string()),
                ],
                ["request_date", "name", "modified", "path"],
            )


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Replace each path, the last column, by what the file holds."""
    files, _ = _file_system(folder)
    for batch in batches:
        for row in range(0, batch.num_rows, FILES_AT_ONCE):
            part = batch.slice(row, FILES_AT_ONCE)
            bodies = []
            for path in part.column("path").to_pylist():
                with files.open_input_stream(path) as source:
                    bodies.append(source.read())
            yield part.drop_columns(["path"]).append_column("value", pa.array(bodies, pa.binary()))


def _all_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of all dates. Tasks list and read them, so the driver knows the dates' folders only."""
    files, path = _file_system(folder)
    found = [x for x in files.get_file_info(pa.fs.FileSelector(path)) if not x.is_file and x.base_name.startswith(_DAY)]
    listed = stored(
        spark.createDataFrame([(x.base_name.removeprefix(_DAY), x.path) for x in found], "day string, path string")
        .select(F.expr("CAST(nullif(day, '__HIVE_DEFAULT_PARTITION__') AS DATE)").alias("request_date"), "path")
        .mapInArrow(lambda batches: _list(batches, folder), "request_date date, name string, modified timestamp, path string"),
        "files",
    )
    return (
        listed.repartition(max(1, -(-listed.count() // FILES_PER_TASK)))
        .mapInArrow(
            lambda batches: _read(batches, folder), "request_date date, name string, modified timestamp, value binary"
        )
        .withColumn("value", F.col("value").cast("string"))
    )


def read_response_files(
    spark: SparkSession,
    folder: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Response files requested for ``start`` to ``end``, both inclusive and optional.

    A file is one response, whatever line breaks it holds; only the folders of
    the chosen dates are read. The rows have the shape of ``rate_payloads``, with
    the file's own time as ``landed_at``, so every job on landed responses takes
    them. With ``stream`` files are read as they arrive, once each. Files whose
    name has another form are skipped. Without dates or ``stream``, tasks list
    the files too, as an archive may hold too many for the driver.
    """
    if start is None and end is None and not stream and _opens_without_spark(folder):
        files = _all_files(spark, folder)
    else:
        reader = (spark.readStream if stream else spark.read).schema("value string, request_date date")
        if stream and max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        files = reader.option("wholetext", "true").format("text").load(folder)
        if start is not None:
            files = files.where(F.col("request_date") >= F.lit(start))
        if end is not None:
            files = files.where(F.col("request_date") <= F.lit(end))
        metadata = F.col("_metadata.file_name").alias("name"), F.col("_metadata.file_modification_time").alias("modified")
        files = files.select("request_date", *metadata, "value")
    rows = files.select(
        F.regexp_extract("name", _NAME, 2).try_cast("bigint").alias("ingest_seq"),
        F.regexp_extract("name", _NAME, 1).try_cast("bigint").alias("board_id"),
        "request_date",
        F.col("modified").alias("landed_at"),
        F.col("value").alias("body"),
    )
    return rows.where("ingest_seq IS NOT NULL").select(*RATE_PAYLOADS.fieldNames())
