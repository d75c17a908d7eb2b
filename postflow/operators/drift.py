"""Fields of JSON messages that appear, vanish or change type from day to day."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package

#: Path of a whole message.
WHOLE = ""
TYPES = {str: "string", int: "integer", float: "decimal", bool: "boolean", dict: "object", list: "array"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# How a number is written tells its type; its value, which may be of any length, is not needed.
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_no_constant)


def message_fields(text: str | None) -> set[tuple[str, str | None]]:
    """Each path of a JSON object with its type, None for null; nothing for other texts.

    Of a repeated key the last value counts.  Texts nested too deeply for the parser count as unreadable.
    """
    try:
        message = _DECODER.decode(text or "")
    except (ValueError, RecursionError):
        return set()
    if not isinstance(message, dict):
        return set()
    found, left = set(), [(WHOLE, message)]
    while left:
        path, value = left.pop()
        found.add((path, TYPES.get(type(value))))
        if isinstance(value, dict):
            left += [(f"{path}/{key.replace('~', '~0').replace('/', '~1')}", v) for key, v in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}/*", v) for v in value]
    return found


def _fields_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for (topic, day), texts in batch.groupby(["topic", "day"], dropna=False)["text"]:
            found = set().union(*map(message_fields, texts))
            # A key may hold half a surrogate pair, which no UTF-8 text can.
            rows = [(topic, day, path.encode("utf-8", "replace").decode(), kind) for path, kind in found]
            yield pd.DataFrame(rows, columns=["topic", "day", "path", "type"])


def field_types(messages: DataFrame) -> DataFrame:
    """The sorted types of each path by ``topic`` and ``day``, from the column ``text``.

    Every batch of messages is reduced to its distinct paths before the shuffle.
    """
    ship_package(messages.sparkSession)
    fields = messages.select("topic", "day", "text").mapInPandas(_fields_of_batches, "topic string, day date, path string, type string")
    return fields.groupBy("topic", "day", "path").agg(F.sort_array(F.collect_set("type")).alias("types"))


def changed_fields(fields: DataFrame) -> DataFrame:
    """Paths of ``field_types`` whose types differ from those of the topic's previous day with messages."""
    # Every message has the path of the whole, so that its rows are the days with messages.
    order = Window.partitionBy("topic").orderBy("day")
    days = fields.where(F.col("path") == WHOLE).select(
        "topic", "day", F.lag("day").over(order).alias("_before"), F.lead("day").over(order).alias("_next")
    )
    dated = fields.join(days, ["topic", "day"])
    nothing = F.lit(None).cast("array<string>")
    later = dated.where("_before IS NOT NULL").select("topic", "day", "path", nothing.alias("b"), F.col("types").alias("a"))
    earlier = dated.where("_next IS NOT NULL").select("topic", F.col("_next").alias("day"), "path", F.col("types").alias("b"), nothing.alias("a"))
    both = later.union(earlier).groupBy("topic", "day", "path").agg(F.max("b").alias("types_before"), F.max("a").alias("types_after"))
    change = F.when(F.col("types_before").isNull(), "new").when(F.col("types_after").isNull(), "lost").otherwise("retyped")
    differ = ~F.col("types_before").eqNullSafe(F.col("types_after"))
    return both.where(differ).select("topic", "day", "path", change.alias("change"), "types_before", "types_after")
