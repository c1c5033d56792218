"""How closely the currencies of a board move together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CORRELATION_SCHEMA = "board_id bigint, currency_a string, currency_b string, days bigint, correlation double"


def pair_correlations(values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each column of ``values`` (dates by series, NaN where missing), common dates and correlation with later ones.

    Each pair is centred on its own common dates, so a date that only one of
    them has cannot disturb the rest. NaN where either does not vary.
    """
    present = ~np.isnan(values)
    filled = np.where(present, values, 0.0)
    for a in range(values.shape[1] - 1):
        both = present[:, a, None] & present[:, a + 1 :]
        days = both.sum(axis=0)
        one, other = np.where(both, filled[:, a, None], 0.0), np.where(both, filled[:, a + 1 :], 0.0)
        some = np.maximum(days, 1)
        d_one = np.where(both, one - one.sum(axis=0) / some, 0.0)
        d_other = np.where(both, other - other.sum(axis=0) / some, 0.0)
        varies = np.ones(len(days), bool)
        for x in (one, other):
            varies &= np.where(both, x, -np.inf).max(axis=0) > np.where(both, x, np.inf).min(axis=0)
        with np.errstate(invalid="ignore", divide="ignore"):
            spread = np.sqrt((d_one**2).sum(axis=0)) * np.sqrt((d_other**2).sum(axis=0))
            r = np.clip((d_one * d_other).sum(axis=0) / spread, -1, 1)
        yield a, days, np.where(varies, r, np.nan)


def _board(rows: pa.Table) -> pa.Table:
    codes = pc.unique(rows["currency_code"]).sort()
    dates, day = np.unique(rows["rate_date"].cast(pa.int32()).to_numpy(), return_inverse=True)
    values = np.full((len(dates), len(codes)), np.nan)
    values[day, pc.index_in(rows["currency_code"], codes).to_numpy()] = rows["pct_change"].to_numpy()
    out = []
    for a, days, r in pair_correlations(values):
        shared = np.flatnonzero(days)
        out.append((np.full(len(shared), a), shared + a + 1, days[shared], r[shared]))
    first, second, days, r = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 4
    return pa.table(
        {
            "board_id": pa.array(np.full(len(first), rows["board_id"][0].as_py()), pa.int64()),
            "currency_a": codes.take(pa.array(first)),
            "currency_b": codes.take(pa.array(second)),
            "days": pa.array(days, pa.int64()),
            "correlation": pa.array(r, pa.float64(), from_pandas=True),
        }
    )


def currency_correlation(trailing_rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Pearson's correlation of daily changes for every two currencies of a board.

    ``trailing_rows`` are change-view rows of a bounded period. One row per pair
    that shares a date, ``currency_a`` before ``currency_b``, with the number of
    shared ``days``; the correlation is null if either does not vary on them.

    A board's changes are laid out once as a table of dates by currencies, which
    the currency list and the calendar keep small, and its pairs are worked out
    in blocks from that; the rows are never joined with themselves. Boards are
    dealt to ``tasks`` tasks, by default as Spark sees fit.
    """
    rows = trailing_rows.where("pct_change IS NOT NULL").select(
        "board_id", "currency_code", "rate_date", F.col("pct_change").cast("double").alias("pct_change")
    )
    rows = rows.repartition(tasks, "board_id") if tasks else rows
    return rows.groupBy("board_id").applyInArrow(_board, CORRELATION_SCHEMA)
