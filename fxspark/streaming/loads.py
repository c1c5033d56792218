"""Streaming forms of the load: merge each micro-batch, keep the latest rates.

The landing folder receives Parquet files of landed responses (the
``rate_payloads`` shape). Progress lives in the query's checkpoint location,
so a stopped job restarts where it left off; a micro-batch replayed after a
crash merges to the same result because every merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxspark.operators.dedup import latest_by
from fxspark.operators.ingest import parse_quotes
from fxspark.plans.loads import merge_batch
from fxspark.plans.warehouse import Warehouse
from fxspark.schemas import RATE_PAYLOADS, SERIES

LATEST_COLUMNS = ["board_id", "currency_code", "rate_date", "rate", "rate_per_unit", "diff", "ingest_seq"]


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a stream, in file arrival order, with a declared schema."""
    reader = spark.readStream.schema(RATE_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_daily_load_stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    export: bool = False,
) -> StreamingQuery:
    """Merge every micro-batch of a landing folder of Parquet files (see :func:`start_load_stream`)."""
    landed = read_landing(spark, landing_dir, max_files_per_trigger)
    return start_load_stream(landed, warehouse, checkpoint_location, available_now, export)


def start_load_stream(
    landed: DataFrame, warehouse: Warehouse, checkpoint_location: str, available_now: bool = True, export: bool = False
) -> StreamingQuery:
    """Merge every micro-batch of landed responses into the warehouse.

    ``landed`` is a stream of rows in the ``rate_payloads`` shape, from Parquet
    files or response files. Each micro-batch is parsed, its rejects quarantined, and merged dimension
    first, then facts, all taking effect together. With ``available_now`` the query processes what has
    landed and stops; call ``warehouse.update_export()`` once after that.
    ``export`` updates the export after every micro-batch instead.
    """

    def merge_micro_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(warehouse, batch, export=export)

    writer = landed.writeStream.foreachBatch(merge_micro_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_rate_state(quotes: DataFrame) -> DataFrame:
    """Per board currency, the quote with the newest ``rate_date``; on one date the
    last landed (greatest ``ingest_seq``, then ``position``) wins."""
    rows = quotes.select(*LATEST_COLUMNS, "position")
    return latest_by(rows, SERIES, order=("rate_date", "ingest_seq", "position"))


def start_latest_rate_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the latest published rate of every board currency.

    A streaming aggregation keeps one state row per board currency. Each
    trigger writes its updated rows to its own ``batch_id`` partition of the
    table at ``table_path``, replacing that partition if the trigger is
    replayed, so the sink is exactly-once; :func:`read_latest_rates` resolves
    the partitions to one row per key.
    """
    quotes = parse_quotes(read_landing(spark, landing_dir, max_files_per_trigger))
    state = latest_rate_state(quotes)

    def write_updates(updates: DataFrame, batch_id: int) -> None:
        (
            updates.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path)
        )

    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_rates(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest rate of every board currency from the stream's table."""
    rows = spark.read.parquet(table_path)
    return latest_rate_state(rows).select(*LATEST_COLUMNS)
