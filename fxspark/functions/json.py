"""JSON payload helpers built on Spark's VARIANT type."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A string that follows the body in the wrapping array. No body can hold it and end the array early, as it is new in each process.
_END = f"end of body {uuid.uuid4().hex}"


def with_json_array(df: DataFrame, body: str, out: str, text_keys: Iterable[str] = ()) -> DataFrame:
    """Add ``out``, the top-level array of the JSON text in column ``body``, as ``array<variant>``.

    Only a body that is, in its entirety, one JSON array yields a value: null,
    empty, truncated, HTML, object, string and scalar bodies and those with
    trailing text yield null, ``[]`` an empty array. A number under one of
    ``text_keys`` is read as the text it is written with. Of a key that an
    object repeats, the last value counts; the session setting for this is
    switched on here.

    The steps are separate projections, so each text is parsed once.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(body)
    if keys := "|".join(text_keys):
        number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
        text = F.regexp_replace(text, rf'"({keys})"(\s*:\s*)({number})(?=\s*[,}}])', '"$1"$2"$3"')
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    staged = df.withColumn("_wrapped", F.try_variant_get(parsed, "$", "array<variant>"))
    whole = (F.size("_wrapped") == 2) & (F.try_variant_get(F.get("_wrapped", F.lit(1)), "$", "string") == _END)
    inner = F.when(whole, F.try_variant_get(F.get("_wrapped", F.lit(0)), "$", "array<variant>"))
    return staged.withColumn(out, inner).drop("_wrapped")


def json_kind(element: Column) -> Column:
    """JSON kind of a variant value: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(element)
    head = F.substring_index(schema, "<", 1)
    return (
        F.when(head == "OBJECT", F.lit("object"))
        .when(head == "ARRAY", F.lit("array"))
        .when(head == "STRING", F.lit("string"))
        .when(head == "BOOLEAN", F.lit("boolean"))
        .when(head == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )
