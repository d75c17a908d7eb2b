"""Dense sequence keys 0, 1, 2, ... in creation order, computed in parallel.

A global ``row_number`` would move every row into one task.  Instead the
rows are range-partitioned and sorted by (createdAt, id), each row is tagged
with its partition and its position inside it, the result is checkpointed so
that those tags stay fixed, and the per-partition counts -- one small row
per partition -- give every partition its starting key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .scoring import fits

# Partition counts are broadcast back; there is one row per partition.
MAX_PARTITIONS = 1_000_000


def with_sequence(df: DataFrame, order: list, out: str = "seq") -> DataFrame:
    """Add a dense 0-based key following ``order`` (a list of sort columns)."""
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # The tags depend on how this run partitioned the rows, so they are
    # written out once; a lost executor then reads them back unchanged.
    fixed = sorted_rows.checkpoint(eager=True)
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    if not fits(counts, MAX_PARTITIONS):
        raise ValueError("too many partitions to number")
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = counts.select("_part", (F.sum("_n").over(w) - F.col("_n")).alias("_start"))
    pos = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = fixed.join(F.broadcast(starts), "_part").withColumn(out, F.col("_start") + pos)
    return numbered.drop("_part", "_mid", "_start")
