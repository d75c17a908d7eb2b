"""Jobs over who mentions whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import influence
from ..sources import tables

#: An account name after an @ that does not follow a letter, digit or underscore.
MENTION = r"(?<![\p{L}\p{N}_])@([A-Za-z0-9_]+)"


def mention_links(posts: DataFrame) -> DataFrame:
    """Each author ``a`` with each other account ``b`` that their posts mention, once, in lower case."""
    named = F.explode(F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(MENTION), F.lit(1)), F.lower)))
    links = posts.where("user.screenName <> ''").select(F.lower("user.screenName").alias("a"), named.alias("b"))
    return links.where("a <> b").distinct()


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts by how much the discussion refers to them, mentions by influential authors counting for more."""
    return influence(mention_links(tables.posts(spark, folder)))
