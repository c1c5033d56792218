"""Column expressions shared by the operators; all are Spark built-ins."""

from fxspark.functions.decimals import exact_div_round, exact_quotient_double
from fxspark.functions.display import change_color
from fxspark.functions.json import json_kind, with_json_array
from fxspark.functions.text import strip_unicode

__all__ = [
    "change_color",
    "exact_div_round",
    "exact_quotient_double",
    "with_json_array",
    "json_kind",
    "strip_unicode",
]
