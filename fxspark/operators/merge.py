"""Merges of a quote batch into the stored star schema, as DataFrames.

Each stored row and each batch row carries its lineage, the landed response
(``ingest_seq``) and array ``position`` it came from; rows imported from an
existing warehouse have none. Per key the row with the latest lineage wins and
a batch row beats a stored row of equal lineage, so merging the same batch
twice, or micro-batches in arrival order, gives the same table as one merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.operators.dedup import distinct_facts, fact_tasks
from fxspark.schemas import DIM_ATTRS, DIM_KEY, FACT_KEY, FACT_VALUES

_NO_SEQ = -(2**63)


def with_lineage(df: DataFrame) -> DataFrame:
    """Add null lineage columns to rows that have none."""
    out = df
    if "ingest_seq" not in df.columns:
        out = out.withColumn("ingest_seq", F.lit(None).cast("bigint"))
    if "position" not in df.columns:
        out = out.withColumn("position", F.lit(None).cast("int"))
    return out


def lineage_order(prefix: str = ""):
    """Comparable lineage of a row: (ingest_seq, position), missing lineage lowest."""
    return F.struct(
        F.coalesce(F.col(f"{prefix}ingest_seq"), F.lit(_NO_SEQ)).alias("seq"),
        F.coalesce(F.col(f"{prefix}position"), F.lit(-1)).alias("pos"),
    )


def merge_latest(
    stored: DataFrame,
    batch: DataFrame,
    key: list[str],
    batch_is_newer: bool = False,
    mark: str | None = None,
) -> DataFrame:
    """Stored rows merged with batch rows, one row per key by latest lineage.

    ``stored`` holds at most one row per key (a warehouse table); ``batch``
    exactly one. A batch row wins unless the stored row of its key has a
    strictly later lineage (an out-of-order or replayed delivery).

    The planner picks the joins by size: it broadcasts a small batch, and the
    stored rows are then scanned twice and never shuffled.
    ``batch_is_newer`` (every batch row landed after every stored row, as the
    caller has checked) skips the search for stored winners: one scan.
    ``mark`` adds a column that is true for rows of the batch.
    """
    cols = stored.columns

    s = with_lineage(stored).select(*cols)
    b = with_lineage(batch).select(*cols)
    if batch_is_newer:
        b_keep = b
    else:
        b_lineage = b.select(*key, *[F.col(c).alias(f"_b_{c}") for c in ("ingest_seq", "position")])
        stored_wins = (
            s.join(b_lineage, key, "inner")
            .filter(lineage_order() > lineage_order("_b_"))
            .select(*key)
        )
        b_keep = b.join(stored_wins, key, "left_anti")
    s_keep = s.join(b_keep.select(*key), key, "left_anti")
    if mark:
        s_keep, b_keep = s_keep.withColumn(mark, F.lit(False)), b_keep.withColumn(mark, F.lit(True))
    return s_keep.unionByName(b_keep)


def bag_difference(after: DataFrame, before: DataFrame, key: list[str]) -> DataFrame:
    """Keys of rows that occur more (``n`` above 0) or less often (below 0) in ``after``; nulls are equal.

    One row per key and distinct content. Only the key and a 64-bit digest of the
    other columns are shuffled, which is much less than a row with its names.
    """
    values = [F.col(name) for name in after.columns if name not in key]
    # A null leaves the digest as it is, so where the nulls are counts too.
    nulls = F.concat(*[F.when(value.isNull(), "1").otherwise("0") for value in values])
    digest = F.xxhash64(*values, nulls).alias("digest")
    signed = after.select(*key, digest, F.lit(1).alias("n")).unionByName(before.select(*key, digest, F.lit(-1).alias("n")))
    return signed.groupBy(*key, "digest").agg(F.sum("n").alias("n")).where("n <> 0").drop("digest")


def merge_dimension(
    stored_dim: DataFrame, batch_dim: DataFrame, batch_is_newer: bool = False
) -> DataFrame:
    """The dimension after merging a batch: new keys inserted, existing ones overwritten."""
    cols = [*DIM_KEY, *DIM_ATTRS, "ingest_seq", "position"]
    return merge_latest(
        with_lineage(stored_dim).select(*cols), batch_dim.select(*cols), DIM_KEY, batch_is_newer
    )


def merge_facts(
    stored_facts: DataFrame,
    batch_facts: DataFrame,
    stored_unique: bool = False,
    batch_is_newer: bool = False,
) -> DataFrame:
    """The fact table after merging batch winners; stored repeats count once.

    ``stored_unique`` skips the repair of repeated stored rows for a table
    whose key is unique by construction.
    """
    cols = [*FACT_KEY, *FACT_VALUES, "ingest_seq", "position"]
    stored = with_lineage(stored_facts).select(*cols)
    if not stored_unique:
        stored = stored.distinct()
    return merge_latest(stored, batch_facts.select(*cols), FACT_KEY, batch_is_newer)


def nominal_changes(stored_dim: DataFrame, batch_dim: DataFrame) -> DataFrame:
    """Board currencies whose nominal a merge of ``batch_dim`` would change.

    Only keys of the batch can change, so the stored dimension is joined to
    the batch winners alone rather than to the whole merged table.
    """
    old = stored_dim.select(*DIM_KEY, F.col("nominal").alias("old_nominal")).distinct()
    new = batch_dim.select(*DIM_KEY, F.col("nominal").alias("new_nominal"))
    joined = old.join(new, DIM_KEY, "inner")
    return joined.filter(~F.col("old_nominal").eqNullSafe(F.col("new_nominal"))).select(
        *DIM_KEY, "old_nominal", "new_nominal"
    )


def correction_audit(stored_facts: DataFrame, batch_winners: DataFrame) -> DataFrame:
    """Stored facts that a batch overwrites with different values."""
    old = stored_facts.select(*FACT_KEY, *[F.col(c).alias(f"old_{c}") for c in FACT_VALUES]).distinct()
    new = batch_winners.select(*FACT_KEY, *[F.col(c).alias(f"new_{c}") for c in FACT_VALUES], "ingest_seq")
    joined = old.join(new, FACT_KEY, "inner")
    changed = F.lit(False)
    for c in FACT_VALUES:
        changed = changed | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return joined.filter(changed).select(
        *FACT_KEY,
        "old_rate",
        "new_rate",
        "old_rate_per_unit",
        "new_rate_per_unit",
        "old_diff",
        "new_diff",
        "ingest_seq",
    )


def touched_series(batch_facts: DataFrame, batch_dim: DataFrame) -> DataFrame:
    """Series a batch can change: those it quotes and those whose dimension row it sets."""
    return batch_facts.select(*DIM_KEY).unionByName(batch_dim.select(*DIM_KEY)).distinct()


def affected_view_rows(
    facts: DataFrame, dim: DataFrame, batch_facts: DataFrame, batch_dim: DataFrame, view_fn
) -> DataFrame:
    """View rows that merging the batch adds or changes.

    A merge only changes series the batch touches, and a series' changes are
    computed from its own history, so both views are built for those series
    alone: stored tables are semi-joined to the touched series before the
    windows run. Both views are dealt to as many tasks as the stored facts need.
    """
    tasks = fact_tasks(facts)
    series = touched_series(batch_facts, batch_dim)
    facts_t = distinct_facts(facts.join(series, DIM_KEY, "left_semi"), tasks)
    dim_t = dim.join(series, DIM_KEY, "left_semi")
    before = view_fn(facts_t, dim_t, facts_unique=True)
    merged = merge_facts(facts_t, batch_facts, stored_unique=True)
    after = view_fn(merged, merge_dimension(dim_t, batch_dim), tasks=tasks)
    return affected_rows(before, after, ["board_id", "currency_code", "rate_date"])


def affected_rows(before_view: DataFrame, after_view: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``after_view`` absent from ``before_view`` ('new') or differing in
    any column, nulls equal ('changed')."""
    values = [c for c in after_view.columns if c not in key]
    before = before_view.select(*key, *[F.col(c).alias(f"_b_{c}") for c in values]).withColumn("_in_before", F.lit(True))
    joined = after_view.join(before, key, "left")
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    kind = F.when(F.col("_in_before").isNull(), F.lit("new")).when(differs, F.lit("changed"))
    return joined.withColumn("change_kind", kind).filter(F.col("change_kind").isNotNull()).select(
        *after_view.columns, "change_kind"
    )

