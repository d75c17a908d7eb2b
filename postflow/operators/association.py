"""Words that go with a group of posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _part(observed: Column, row: Column, column: Column, total: Column) -> Column:
    expected = row.cast("double") * column / total
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def likelihood_ratio(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Evidence that two properties of ``total`` things depend on each other.

    ``first`` and ``second`` things have one of them, ``both`` have the two.
    """
    neither = total - first - second + both
    return 2 * (
        _part(both, first, second, total)
        + _part(first - both, first, total - second, total)
        + _part(second - both, total - first, second, total)
        + _part(neither, total - first, total - second, total)
    )


def strongest_words(posts: DataFrame, hits: DataFrame, known: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` words that go most with each ``term_id``.

    ``posts`` and ``hits`` have the distinct ``words`` of a post, ``hits`` once for each
    term that the post matches.  ``known`` has the words of each term itself, which are left out.
    Counts are combined in every task, so a very common word or term is no burden.
    """
    held = posts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("_held"))
    total = posts.agg(F.count(F.lit(1)).alias("_total"))
    matching = hits.groupBy("term_id").agg(F.count(F.lit(1)).alias("_matching"))
    both = hits.select("term_id", F.explode("words").alias("word")).groupBy("term_id", "word").agg(F.count(F.lit(1)).alias("posts"))
    new = both.join(known, ["term_id", "word"], "left_anti").join(matching, "term_id").join(held, "word").crossJoin(F.broadcast(total))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    more = new.where(exact("posts") * exact("_total") > exact("_held") * exact("_matching"))
    strength = F.round(likelihood_ratio(F.col("posts"), F.col("_matching"), F.col("_held"), F.col("_total")), 6)
    best = Window.partitionBy("term_id").orderBy(F.desc("strength"), "word")
    ranked = more.withColumn("strength", strength).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return ranked.select("term_id", "rank", "word", "posts", "strength")
