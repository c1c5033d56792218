"""A Parquet star-schema warehouse with idempotent merges that take effect at once.

Tables below one root folder, each partitioned by its last column:

* ``currency_dim``  dimension, hashed by board into buckets
* ``rate_facts``    facts, by publication month (or by day, with ``fact_period="day"``)
* ``quarantine``    rejected elements with their reason, by request month
* ``series_days``   published days of every series, by month
* ``serving/rate_month=<yyyy-MM>/``  the exported change view, a plain Parquet folder

A merge reads only the partitions its batch touches, resolves each key by
lineage (see :mod:`fxspark.operators.merge`) and writes them beside the old
ones. One small pointer file then switches all tables of a load together (see
:mod:`fxspark.sources.versions`): a load that stops at any point before leaves
the tables as they were, and a rerun gives the same result. The pointer also
says which version the export shows, so an export that was cut short, or never
begun, is completed by the next load. Writers must not run concurrently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fxspark.operators import day_index, merge
from fxspark.operators.dedup import batch_dimension, batch_facts, fact_tasks
from fxspark.operators.selection import days_until
from fxspark.operators.view import rates_with_change, view_by_month
from fxspark.schemas import CURRENCY_DIM, DIM_KEY, FACT_KEY, QUARANTINE, RATE_FACTS, SERIES_DAYS, WAREHOUSE_DIM, WAREHOUSE_FACTS
from fxspark.sources.scratch import stored as stored_table
from fxspark.sources.serving import read_serving_exact, write_serving
from fxspark.sources.versions import Staged, TableSpec, VersionedTables

DIM_BUCKETS = 32

DIM = TableSpec("currency_dim", WAREHOUSE_DIM)
FACTS = TableSpec("rate_facts", WAREHOUSE_FACTS)
REJECTS = TableSpec("quarantine", QUARANTINE)
DAYS = TableSpec("series_days", SERIES_DAYS)

# Fact partition granularities and the folder value each date maps to.
PERIOD_FORMATS = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}


def period_of(period: str, col: str = "rate_date"):
    """Partition value of a date for the fact granularity ``period``."""
    return F.date_format(F.col(col), PERIOD_FORMATS[period])


def board_bucket(col: str = "board_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(DIM_BUCKETS)).cast("int")


@dataclass(frozen=True)
class BatchStats:
    """What a merge needs to know about its batch before planning the joins."""

    partitions: list
    rows: int
    first_seq: int | None

    def newer_than(self, stored: DataFrame) -> bool:
        """Whether every batch row landed after every stored row of ``stored``.

        Reads only the stored ``ingest_seq`` column of the touched partitions.
        """
        last = stored.agg(F.max("ingest_seq")).first()[0]
        return last is None or (self.first_seq is not None and self.first_seq > last)


def batch_stats(batch: DataFrame, partition: str) -> BatchStats:
    """The partition values a batch touches (sorted), its row count and its first
    delivery, in one pass.

    The values are bounded by the partitioning (calendar months or hash
    buckets), so collecting them is safe whatever the batch size.
    """
    counts = batch.groupBy(partition).agg(F.count(F.lit(1)).alias("n"), F.min("ingest_seq").alias("s")).collect()
    seqs = [r["s"] for r in counts if r["s"] is not None]
    return BatchStats(sorted(r[0] for r in counts), sum(r["n"] for r in counts), min(seqs) if seqs else None)


@dataclass(frozen=True)
class Written:
    """Rows that a load inserted or overwrote in each table."""

    currencies: int = 0
    facts: int = 0
    rejects: int = 0


@dataclass(frozen=True)
class Warehouse:
    """The warehouse rooted at ``root``, at its newest or at a given ``version``.

    ``fact_period`` sets the fact partitioning: ``month`` keeps few folders;
    ``day`` makes a daily load rewrite only the days it touches, which pays
    off when a month holds terabytes. A warehouse keeps the granularity it was
    created with.
    """

    spark: SparkSession
    root: str
    fact_period: str = "month"
    version: int | None = None

    @property
    def tables(self) -> VersionedTables:
        return VersionedTables(self.spark, self.root, self.version)

    @property
    def serving_path(self) -> str:
        return f"{self.root}/serving"

    def at(self, version: int) -> "Warehouse":
        """The tables as an earlier load left them."""
        return Warehouse(self.spark, self.root, self.fact_period, version)

    # -- reading ---------------------------------------------------------
    def dim_rows(self) -> DataFrame:
        """The dimension with lineage and bucket columns."""
        return self.tables.read(DIM)

    def fact_rows(self) -> DataFrame:
        """The facts with lineage and period columns."""
        return self.tables.read(FACTS)

    def dim(self) -> DataFrame:
        """The dimension in its stored-table shape."""
        return self.dim_rows().select(*CURRENCY_DIM.fieldNames())

    def facts(self) -> DataFrame:
        """The facts in their stored-table shape."""
        return self.fact_rows().select(*RATE_FACTS.fieldNames())

    def facts_of_months(self, months: list[str]) -> DataFrame:
        """The facts of some months (``yyyy-MM``); only their folders are read."""
        rows = self.fact_rows().where(F.substring("rate_period", 1, 7).isin(months))
        return rows.select(*RATE_FACTS.fieldNames())

    def quarantine(self) -> DataFrame:
        return self.tables.read(REJECTS).drop("request_month")

    def series_days(self) -> DataFrame:
        """Which days each series was published on (see :mod:`fxspark.operators.day_index`)."""
        return self.tables.read(DAYS)

    def view(self) -> DataFrame:
        """The change view over the current tables (fact keys are unique here)."""
        return rates_with_change(self.facts(), self.dim(), facts_unique=True)

    def serving(self) -> DataFrame:
        """The serving export as written, exact types."""
        return read_serving_exact(self.spark, self.serving_path)

    # -- creating ----------------------------------------------------------
    def init(self) -> "Warehouse":
        """Create the tables when absent and register the change view; repeatable."""
        self.tables.create()
        self.register_views()
        return self

    def inventory(self) -> DataFrame:
        """One row per table and the change view: name, location and row count."""
        tables = [
            ("currency_dim", f"{self.root}/currency_dim", self.dim()),
            ("rate_facts", f"{self.root}/rate_facts", self.facts()),
            ("quarantine", f"{self.root}/quarantine", self.quarantine()),
            ("v_rates_with_change", None, self.view()),
        ]
        rows = [(name, path, df.count()) for name, path, df in tables]
        return self.spark.createDataFrame(rows, "table_name string, location string, rows bigint")

    def register_views(self) -> None:
        """Expose the tables and the change view, as they are now, to ``spark.sql``."""
        self.dim().createOrReplaceTempView("currency_dim")
        self.facts().createOrReplaceTempView("rate_facts")
        self.view().createOrReplaceTempView("v_rates_with_change")

    def import_tables(self, facts: DataFrame, dim: DataFrame, repair: bool = True) -> None:
        """Seed an empty warehouse from stored tables; repeated fact rows are
        repaired on the way in unless ``repair`` is False.

        The shuffle that brings copies together also brings each period's rows
        to few tasks, so they are written from there.
        """
        f = merge.with_lineage(facts.select(*RATE_FACTS.fieldNames())).withColumn("rate_period", period_of(self.fact_period))
        if repair:
            key = ["rate_period", *DIM_KEY]
            rows = f.repartitionByRange(fact_tasks(facts), *key).dropDuplicates([*key, "rate_date"])
            staged = self.tables.stage(FACTS, rows)
        else:
            staged = self._regrouped(FACTS, f)
        d = merge.with_lineage(dim.select(*CURRENCY_DIM.fieldNames()).distinct())
        days = day_index.build_day_index(facts)
        self.tables.commit(
            staged,
            self._regrouped(DIM, d.withColumn("board_bucket", board_bucket())),
            self._regrouped(DAYS, days),
        )

    def _regrouped(self, table: TableSpec, rows: DataFrame) -> Staged:
        # After a hash shuffle every task holds rows of every partition value; the
        # rebalance hint lets adaptive execution regroup them, so that a large
        # month is split over several files and small months share none.
        return self.tables.stage(table, rows.hint("rebalance", table.partition))

    # -- merging -----------------------------------------------------------
    def _merge(self, table: TableSpec, batch: DataFrame, key: list[str]) -> tuple[Staged, int]:
        """Stage the partitions that ``batch`` (one row per key) touches; also the batch rows that won.

        The batch is written first, grouped by partition, so the planner knows
        its size and each merged partition gains one file at most. Stored rows
        are not shuffled when the batch is small enough to be broadcast.
        """
        batch = stored_table(batch.hint("rebalance", table.partition), f"{table.name}-batch")
        stats = batch_stats(batch, table.partition)
        if not stats.partitions:
            return Staged(table.name, "", []), 0
        stored = self.tables.read(table).where(F.col(table.partition).isin(stats.partitions))
        merged = merge.merge_latest(stored, batch, key, stats.newer_than(stored), mark="_new")
        written = Observation()
        merged = merged.observe(written, F.count_if("_new").alias("rows"))
        return self.tables.stage(table, merged, stats.partitions), written.get["rows"]

    def _merge_currencies(self, quotes: DataFrame) -> tuple[Staged, int]:
        return self._merge(DIM, batch_dimension(quotes).withColumn("board_bucket", board_bucket()), DIM_KEY)

    def _merge_rates(self, quotes: DataFrame) -> tuple[Staged, Staged, int]:
        """Stage the facts, and the published days they add."""
        facts = batch_facts(quotes).withColumn("rate_period", period_of(self.fact_period))
        staged, rows = self._merge(FACTS, facts, FACT_KEY)
        if not staged.partitions:
            return staged, staged, 0
        days = stored_table(day_index.build_day_index(quotes), "day-batch")
        months = sorted({value[:7] for value in staged.partitions})
        stored = self.series_days().where(F.col("rate_month").isin(months))
        return staged, self._regrouped(DAYS, day_index.merge_day_index(stored, days)), rows

    def _merge_rejects(self, rejects: DataFrame) -> tuple[Staged, int]:
        batch = rejects.withColumn("request_month", day_index.month_of("request_date")).select(*QUARANTINE.fieldNames())
        return self._merge(REJECTS, batch.dropDuplicates(["ingest_seq", "position"]), ["ingest_seq", "position"])

    def upsert_currencies(self, quotes: DataFrame) -> int:
        """Merge the batch's last-landed currency rows; returns the rows written."""
        staged, rows = self._merge_currencies(quotes)
        self.tables.commit(staged)
        return rows

    def upsert_rates(self, quotes: DataFrame) -> int:
        """Merge the batch's winning quotes into the facts; returns the rows written.

        Only months (or days) that receive a batch row are read and rewritten.
        """
        facts, days, rows = self._merge_rates(quotes)
        self.tables.commit(facts, days)
        return rows

    def write_quarantine(self, rejects: DataFrame) -> int:
        """Merge rejected elements by (ingest_seq, position); returns the rows written.

        An element always fails for the same reason, so a replayed batch
        rewrites its rows with the same values.
        """
        staged, rows = self._merge_rejects(rejects)
        self.tables.commit(staged)
        return rows

    def store_rates(self, quotes: DataFrame, rejects: DataFrame | None = None) -> Written:
        """Store typed quotes, dimension first, and rejected elements, all taking effect together."""
        quarantined, n_rejects = self._merge_rejects(rejects) if rejects is not None else (None, 0)
        dimension, n_currencies = self._merge_currencies(quotes)
        facts, days, n_facts = self._merge_rates(quotes)
        self.tables.commit(*[x for x in (quarantined, dimension, facts, days) if x is not None])
        return Written(n_currencies, n_facts, n_rejects)

    def repair_facts(self) -> None:
        """Rewrite the facts so that repeated rows appear once."""
        rows = self.fact_rows()
        self.tables.commit(self._regrouped(FACTS, rows.groupBy(*rows.columns).count().drop("count")))

    def is_empty(self) -> bool:
        return self.fact_rows().isEmpty()

    # -- exporting ---------------------------------------------------------
    def export_serving(self) -> DataFrame:
        """Overwrite the serving folder with the full change view; returns it read back."""
        version = self.tables.state().version
        self.tables.mark_exported(None)
        facts = self.facts()
        view = view_by_month(facts, self.dim(), fact_tasks(facts), lambda rows: stored_table(rows, "months"))
        write_serving(view, self.serving_path)
        self.tables.mark_exported(version)
        return self.serving()

    def update_export(self) -> bool:
        """Bring the export up to date with the tables; returns whether it had to change.

        Without a complete export, everything is exported.
        """
        exported = self.tables.state().exported
        if exported is None:
            self.export_serving()
            return True
        months = self._months_to_check(exported)
        # With most months in question, comparing them costs more than writing them.
        if 2 * len(months) > len(self.tables.state().current.get(DAYS.name, {})):
            self.export_serving()
            return True
        return not self._refresh_months(months).isEmpty()

    def refresh_export(self) -> DataFrame:
        """Rewrite the months of the export that differ from the tables, and report every month.

        One row per month in the export: ``month`` (its first day), ``exported``
        rows, and how many of them were ``added`` or ``changed``. Files of months
        without either stay as they were. Raises if there is no complete export.
        """
        exported = self.tables.state().exported
        if exported is None:
            raise ValueError("no complete export to refresh; call export_serving first")
        changes = self._refresh_months(self._months_to_check(exported))
        months = self.serving().groupBy(day_index.month_of().alias("rate_month")).agg(F.count("*").alias("exported"))
        return months.join(changes, "rate_month", "left").select(
            F.to_date(F.concat("rate_month", F.lit("-01"))).alias("month"),
            "exported",
            *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("added", "changed")],
        )

    def recent_view(self, period: str = "30 days") -> DataFrame:
        """The change view of each board's trailing period, from the months that hold it.

        Reads the day index first, then only the folders with facts in the
        period or with the observation before it.
        """
        newest = day_index.newest_dates(self.series_days())
        days = stored_table(days_until(newest, period), "recent-days")
        months = [row[0] for row in days.select(day_index.month_of()).distinct().collect()]
        return self._view_of_months(months).join(days, ["board_id", "rate_date"], "left_semi")

    def _months_to_check(self, exported: int) -> list[str]:
        """Months whose view rows may differ from those at version ``exported``.

        A changed fact changes its own row and the next observation's, which may
        lie in a later month. A changed name or nominal changes the whole series.
        """
        before = self.at(exported)
        if not any(self.tables.changed_partitions(table, before.tables) for table in (FACTS, DIM)):
            return []
        periods = self.tables.changed_partitions(FACTS, before.tables)
        buckets = [int(x) for x in self.tables.changed_partitions(DIM, before.tables)]
        names = [*DIM_KEY, "name_en", "name_ru", "nominal"]
        renamed = merge.bag_difference(
            *[w.dim_rows().where(F.col("board_bucket").isin(buckets)).select(*names) for w in (self, before)], DIM_KEY
        )
        facts = merge.bag_difference(
            *[w.fact_rows().where(F.col("rate_period").isin(periods)).select(*RATE_FACTS.fieldNames()) for w in (self, before)],
            FACT_KEY,
        )
        last_changed = stored_table(
            facts.groupBy(*DIM_KEY, day_index.month_of().alias("rate_month")).agg(F.max("rate_date").alias("changed_date")),
            "changed-months",
        )
        index = day_index.with_neighbours(self.series_days())
        touched = index.join(last_changed, [*DIM_KEY, "rate_month"])
        later = touched.where("changed_date >= last_date AND next_month IS NOT NULL").select("next_month")
        series = index.join(renamed, DIM_KEY, "left_semi").select("rate_month")
        months = last_changed.select("rate_month").union(later).union(series).distinct()
        return sorted(row[0] for row in months.collect())

    def _view_of_months(self, months: list[str]) -> DataFrame:
        """The change view of some months, from their facts and the observation before each series' first."""
        index = day_index.with_neighbours(self.series_days()).where(F.col("rate_month").isin(months))
        before = index.select(*DIM_KEY, F.col("prev_date").alias("rate_date")).where(
            F.col("rate_date").isNotNull() & ~day_index.month_of().isin(months)
        )
        before = stored_table(before, "observations-before")
        older = [row[0] for row in before.select(day_index.month_of()).distinct().collect()]
        earlier = self.facts_of_months(older).join(before, FACT_KEY, "left_semi")
        facts = self.facts_of_months(months).unionByName(earlier.select(*RATE_FACTS.fieldNames()))
        return rates_with_change(facts, self.dim(), facts_unique=True).where(day_index.month_of().isin(months))

    def _refresh_months(self, months: list[str]) -> DataFrame:
        """Rewrite those of ``months`` whose export differs; returns their ``added`` and ``changed`` rows."""
        version = self.tables.state().version
        if not months:
            self.tables.mark_exported(version)
            return self.spark.createDataFrame([], "rate_month string, added bigint, changed bigint")
        after = stored_table(self._view_of_months(months), "export-after")
        before = self.serving().where(day_index.month_of().isin(months))
        rows = merge.bag_difference(after, before, FACT_KEY).groupBy(*FACT_KEY).agg(
            F.max(F.col("n") > 0).alias("now"), F.max(F.col("n") < 0).alias("then")
        )
        changes = stored_table(
            rows.groupBy(day_index.month_of().alias("rate_month")).agg(
                F.count_if(F.expr("now AND NOT then")).alias("added"), F.count_if(F.expr("now AND then")).alias("changed")
            ),
            "export-changes",
        )
        differing = [row[0] for row in changes.select("rate_month").collect()]
        if differing:
            write_serving(after.where(day_index.month_of().isin(differing)), self.serving_path, only_these_months=True)
        self.tables.mark_exported(version)
        return changes
