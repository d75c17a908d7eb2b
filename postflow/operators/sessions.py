"""Gap-based sessions in two levels, so a very busy key is split across tasks.

Level one builds sessions inside (key, time slice) groups: one author who
writes a large share of all posts spreads over as many tasks as the slices
it touches.  Level two chains the resulting fragments per key -- far fewer
rows than events, at most the sessions plus the slices touched -- merging a
fragment into the previous one when the gap between them is under the
session gap.  The result is exactly the sessions of the whole event list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def _breaks(df: DataFrame, w: Window, start: str, prev_end: str, gap_ms: int, out: str) -> DataFrame:
    # A distance that is too long for a number is a gap too.
    is_new = F.coalesce(F.try_subtract(F.col(start), F.col(prev_end)) >= F.lit(gap_ms), F.lit(True))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(F.when(is_new, 1).otherwise(0)).over(running))


def sessions(events: DataFrame, key: str, time_ms: str, count_col: str, gap_ms: int, slice_ms: int = HOUR_MS) -> DataFrame:
    """``(key, start_ms, end_ms, count)`` per session; events chain when their gap is under ``gap_ms``.

    ``end_ms`` is the last event time; ``count`` counts distinct non-NULL ``count_col``.
    """
    # Values with several times are rare; they alone are kept by name until a session is complete.
    alone = F.when(F.col(count_col).isNull(), F.col(time_ms)).alias("_alone")
    times = events.groupBy(key, count_col, alone).agg(F.collect_set(time_ms).alias("_times"))
    ev = times.select(key, count_col, (F.size("_times") > 1).alias("_again"), F.explode("_times").alias(time_ms))
    ev = ev.withColumn("_slice", F.floor(F.col(time_ms) / F.lit(slice_ms)))
    w1 = Window.partitionBy(key, "_slice").orderBy(time_ms)
    ev = ev.withColumn("_prev", F.lag(time_ms).over(w1))
    ev = _breaks(ev, w1, time_ms, "_prev", gap_ms, "_frag")
    frags = ev.groupBy(key, "_slice", "_frag").agg(
        F.min(time_ms).alias("_start"), F.max(time_ms).alias("_end"),
        F.count(F.when(~F.col("_again"), F.col(count_col))).alias("_n"), F.collect_set(F.when(F.col("_again"), F.col(count_col))).alias("_repeated")
    )
    w2 = Window.partitionBy(key).orderBy("_start")
    frags = frags.withColumn("_prev_end", F.lag("_end").over(w2))
    frags = _breaks(frags, w2, "_start", "_prev_end", gap_ms, "_session")
    return frags.groupBy(key, "_session").agg(
        F.min("_start").alias("start_ms"), F.max("_end").alias("end_ms"), (F.sum("_n") + F.size(F.array_distinct(F.flatten(F.collect_list("_repeated"))))).alias("count")
    ).drop("_session")
