"""Last-arrival deduplication of quotes and repair of repeated fact rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.schemas import DIM_ATTRS, DIM_KEY, FACT_KEY, FACT_VALUES, RATE_FACTS, SERIES

ARRIVAL = ("ingest_seq", "position")

# Facts compress to about ten bytes a row but take several hundred in a sort or
# hash table, so partitions are sized by rows rather than by shuffled bytes.
FACTS_PER_TASK = 500_000


def fact_tasks(facts: DataFrame) -> int:
    """How many tasks to deal ``facts`` to, so that one holds a bounded number of rows.

    Counts the rows, which for stored tables only reads file footers.
    """
    return max(facts.sparkSession.sparkContext.defaultParallelism, -(-facts.count() // FACTS_PER_TASK))


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[str] = ARRIVAL) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Planned as a partial aggregate on each input partition followed by a final
    aggregate after the shuffle, so copies of one key collapse before they are
    sent anywhere and a hot key never lands whole in one task.
    """
    rest = [c for c in df.columns if c not in key]
    winner = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*key).agg(winner.alias("_winner")).select(*key, *[F.col(f"_winner.{c}").alias(c) for c in rest])


def distinct_facts(facts: DataFrame, tasks: int | None = None) -> DataFrame:
    """Stored facts with repeated rows counted once.

    Rows with equal keys are copies, so one of each key stays. Rows are dealt
    by series, which later joins and windows over a series reuse, to ``tasks``
    tasks or as many as the rows need. Give ``tasks`` where ``facts`` are
    costly to count.
    """
    tasks = tasks or fact_tasks(facts)
    return facts.select(*RATE_FACTS.fieldNames()).repartition(tasks, *SERIES).dropDuplicates(FACT_KEY)


def dedup_batch_quotes(quotes: DataFrame) -> DataFrame:
    """One quote per (board_id, rate_date, currency_code): the last landed one.

    The winner has the greatest ``ingest_seq`` and, within it, the greatest
    array ``position``; re-polls and corrections resolve by arrival, never by
    value or request date. Codes compare exactly as stripped.
    """
    cols = [*FACT_KEY, *DIM_ATTRS[:-1], "nominal", *FACT_VALUES, *ARRIVAL]
    return latest_by(quotes.select(*cols), FACT_KEY)


def dedup_currencies(quotes: DataFrame) -> DataFrame:
    """One dimension row per (board_id, currency_code) from the last landed quote.

    The winner is chosen by arrival whatever its ``rate_date``, so a late
    backfilled quote of an old day can win.
    """
    winners = latest_by(quotes.select(*DIM_KEY, *DIM_ATTRS, *ARRIVAL), DIM_KEY)
    return winners.select(*DIM_KEY, *DIM_ATTRS)


def batch_facts(quotes: DataFrame) -> DataFrame:
    """Fact rows of a quote batch with their lineage (winning delivery and position)."""
    return dedup_batch_quotes(quotes).select(*FACT_KEY, *FACT_VALUES, *ARRIVAL)


def batch_dimension(quotes: DataFrame) -> DataFrame:
    """Dimension rows of a quote batch with their lineage."""
    return latest_by(quotes.select(*DIM_KEY, *DIM_ATTRS, *ARRIVAL), DIM_KEY)
