"""Display helpers for dashboard cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Card colours: rising, falling, and flat or unknown change.
COLOR_UP = "#2ECC71"
COLOR_DOWN = "#E15554"
COLOR_FLAT = "#F2A93B"


def change_color(pct_change: Column) -> Column:
    """Green when the change is positive, red when negative, amber when zero or null."""
    return (
        F.when(pct_change > 0, F.lit(COLOR_UP))
        .when(pct_change < 0, F.lit(COLOR_DOWN))
        .otherwise(F.lit(COLOR_FLAT))
    )
