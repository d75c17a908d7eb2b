"""The influence of the nodes of a graph: the solution of the random surfer's equation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

DAMPING = 0.85
#: The ranking is done when no sum of changes over all nodes is larger.
TOLERANCE = 1e-11
#: Steps of one job; between jobs the ranks are written down, which also cuts their lineage.
STEPS_AT_ONCE = 5


def influence(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``name``, ``mentioned_by`` (links to it) and ``influence``, which sum to 1, for all ends of distinct ``links`` ``a``, ``b``.

    The influence r solves r(v) = (1 - d)/n + d * (sum of r(u)/out(u) over
    links u to v + r of all nodes without links from them / n).  Leaving out
    the last term only scales the solution, so steps pass influence along links
    alone and the result is scaled to 1 at the end.  Each step passes on what
    the step before added; the rest shrinks by the damping at least.
    """
    ensure_checkpoint_dir(links.sparkSession)
    out = links.groupBy("a").agg(F.count("*").alias("out"))
    weighted = links.join(out, "a").select("a", "b", (damping / F.col("out")).alias("weight")).checkpoint()
    into = links.groupBy(F.col("b").alias("name")).agg(F.count("*").alias("mentioned_by"))
    names = links.select(F.col("a").alias("name")).distinct().join(into, "name", "full_outer")
    ranks = names.select("name", F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by"), F.lit(1.0).alias("total"), F.lit(1.0).alias("added"))
    while True:
        for _ in range(STEPS_AT_ONCE):
            passed = weighted.join(ranks.select(F.col("name").alias("a"), "added"), "a").groupBy(F.col("b").alias("name"))
            passed = passed.agg(F.sum(F.col("weight") * F.col("added")).alias("new"))
            new = F.coalesce("new", F.lit(0.0))
            ranks = ranks.drop("added").join(passed, "name", "left").select("name", "mentioned_by", (F.col("total") + new).alias("total"), new.alias("added"))
        ranks = ranks.checkpoint()
        total, left = ranks.agg(F.sum("total"), F.sum("added")).first()
        if not total or left / total <= tolerance:
            return ranks.select("name", "mentioned_by", (F.col("total") / F.lit(total)).alias("influence"))
