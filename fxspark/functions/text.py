"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters with the Unicode White_Space property (tabs,
# spaces, no-break spaces, ideographic spaces, line separators, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(col: Column) -> Column:
    """Remove Unicode white space at both ends; case and inner text are kept."""
    return F.regexp_replace(col, _EDGE_SPACE, "")
