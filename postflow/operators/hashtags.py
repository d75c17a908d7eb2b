"""Frequent items in one bounded-memory pass (Misra-Gries summaries).

Each task folds its rows into at most ``k`` counters: counts of a batch
are added, and when more than ``k`` items hold counters, the (k+1)-th
largest count is subtracted from all and items at zero or below are
dropped.  No more than a (k+1)-th of the rows seen is ever subtracted, so
adding up the summaries of all tasks gives estimates that fall short of the
true counts by at most N/(k+1) in total, N being the number of rows.  Where rows
hold several items each, a task keeps that many times more counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package


def _reduce(counts: dict[str, int], k: int, most: int) -> tuple[dict[str, int], int]:
    """``counts`` less what brings them down to ``k`` items, but at most ``most``; and that number."""
    if len(counts) <= k:
        return counts, 0
    cut = min(sorted(counts.values(), reverse=True)[k], most)
    return {item: c - cut for item, c in counts.items() if c > cut}, cut


def _summaries(column: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, int] = {}
        rows = lost = 0
        for pdf in batches:
            rows += len(pdf)
            items = pdf[column].explode().dropna()
            for item, c in items.value_counts().items():
                counts[item] = counts.get(item, 0) + int(c)
            counts, cut = _reduce(counts, k, rows // (k + 1) - lost)
            lost += cut
        items = [*counts.keys(), None]
        yield pd.DataFrame({"item": items, "count": [*counts.values(), rows]})

    return run


def frequent_items(df: DataFrame, column: str, k: int = 5000) -> DataFrame:
    """``(item, count, rows)`` estimates for the items of an array column.

    ``rows`` is the number of input rows, counted in the same pass.  Every
    item whose true count exceeds N/(k+1) appears, and no estimate is above
    the truth or more than N/(k+1) below it, N being the rows.
    """
    ship_package(df.sparkSession)
    parts = df.select(column).mapInPandas(_summaries(column, k), "item string, count bigint")
    merged = parts.groupBy("item").agg(F.sum("count").cast("bigint").alias("count"))
    # One row per kept item plus the row total; the table holds at most k
    # rows per task, so a window over all of it stays small.
    everything = Window.partitionBy()
    total = F.max(F.when(F.col("item").isNull(), F.col("count"))).over(everything)
    return merged.withColumn("rows", total).where(F.col("item").isNotNull())
