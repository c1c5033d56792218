"""Refresh every dashboard visual from the serving export in one job.

The dashboard reads the exported change view, never the warehouse, and never
recomputes the stored daily change. Each visual is written as its own Parquet
folder beside the export so the report tool only downloads files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.operators import analytics, selection
from fxspark.plans.warehouse import Warehouse
from fxspark.schemas import HEADLINE_CODES


def visuals(
    serving: DataFrame,
    codes: Sequence[str] = tuple(HEADLINE_CODES),
    start: dt.date | str = selection.DEFAULT_RANGE[0],
    end: dt.date | str = selection.DEFAULT_RANGE[1],
) -> dict[str, DataFrame]:
    """The dashboard's visuals under the current slicers (codes and date range)."""
    chosen = selection.filter_selection(serving, codes, start, end)
    newest = serving.groupBy("board_id").agg(F.max("rate_date").alias("rate_date"))
    latest = serving.join(newest, ["board_id", "rate_date"], "left_semi")
    measures = analytics.latest_measures(serving)
    return {
        "kpi_cards": analytics.kpi_cards(measures, codes),
        "hero_series": analytics.hero_series(serving),
        "top_movers": analytics.top_movers(latest),
        "rate_history": analytics.rate_history(chosen),
        "indexed_selected": analytics.indexed_selected(chosen),
        "period_change_selected": analytics.period_change_selected(chosen),
    }


def refresh_dashboard(warehouse: Warehouse, **slicers) -> DataFrame:
    """Export the view, write every visual, and return rows per visual and board."""
    serving = warehouse.export_serving()
    summaries = []
    for name, df in visuals(serving, **slicers).items():
        path = f"{warehouse.root}/dashboard/{name}"
        df.write.mode("overwrite").parquet(path)
        written = warehouse.spark.read.parquet(path)
        summaries.append(
            written.groupBy("board_id").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("visual"), "board_id", "rows"
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
