"""Which fields the payloads of a topic log carry."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidewater.functions.payload import VALID, payload_classification

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", float: "number", type(None): "null"}


def field_types(text: str) -> list[tuple[str, str]]:
    """Every distinct (path, JSON type) inside one payload, at any depth.

    Paths join field names with dots; ``[]`` stands for the elements of a
    list.  The payload itself has no entry.
    """
    found = set()
    pending = [(None, json.loads(text, parse_int=float, strict=False))]
    while pending:
        path, value = pending.pop()
        if isinstance(value, dict):
            inner = [(name if path is None else f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path}[]", child) for child in value]
        else:
            continue
        found.update((name.encode("utf-8", "replace").decode(), _TYPES[type(child)]) for name, child in inner)
        pending += inner
    return sorted(found)


@F.pandas_udf(ArrayType(StructType().add("path", "string").add("json_type", "string")))
def _field_types(text: pd.Series) -> pd.Series:
    return text.map(field_types)


def payload_schema(log: DataFrame) -> DataFrame:
    """Fields of each topic's payloads with their types and first and last appearance.

    Built-in functions walk JSON to a fixed depth only, so a vectorised
    function lists the fields of a payload.  Copies of a message are dropped
    after that, which keeps payloads out of the shuffle.
    """
    valid = log.where(payload_classification(F.col("value"))["status"] == VALID)
    messages = valid.select(
        "topic", "partition", "offset", "timestamp", _field_types(F.col("value").cast("string")).alias("fields")
    ).distinct()
    return (
        messages.select("topic", "timestamp", F.explode("fields").alias("field"))
        .groupBy("topic", "field.path", "field.json_type")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
