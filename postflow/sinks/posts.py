"""A stored table of posts that forgets what its authors withdraw.

Posts are appended to the day on which their record arrived.  Two small
tables beside them keep what was withdrawn: ids of deleted posts, and for each
author the last post whose location is to be blanked.  A notice rewrites only
the days that hold posts it names, so that the data are gone from the table's
files; a post that arrives after its notice is dropped or blanked before it is
stored.  The order in which posts and notices arrive makes no difference, and
adding either again changes nothing.

Use one writer at a time.  Spark writes the new files of a day aside and
replaces the old ones when all are complete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.records import LATEST_ORDER, latest_per_post

POSTS = "id bigint, createdAt bigint, text string, screen_name string, location string, user_id bigint, timestamp timestamp, partition int, offset bigint, topic string, day date"
DELETED = "id bigint"
BLANKED = "user_id bigint, up_to bigint"
COLUMNS = ["id", "createdAt", "text", "screen_name", "location"]


@dataclass(frozen=True)
class PostStore:
    """The table under ``folder``, which is created with the first row."""

    spark: SparkSession
    folder: str

    def _table(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        there = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        if not there.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(there):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _records(self) -> DataFrame:
        return self._table("posts", POSTS)

    def _allowed(self, posts: DataFrame) -> DataFrame:
        """``posts`` less the deleted ones, with withdrawn locations blanked."""
        blanked = self._table("blanked", BLANKED).groupBy("user_id").agg(F.max("up_to").alias("_up_to"))
        kept = posts.join(self._table("deleted", DELETED).distinct(), "id", "left_anti").join(blanked, "user_id", "left")
        location = F.when(F.col("_up_to").isNull() | (F.col("id") > F.col("_up_to")), F.col("location"))
        return kept.withColumn("location", location).select(posts.columns)

    def add(self, posts: DataFrame) -> None:
        """Store post records; rows without an id are left out."""
        rows = posts.where(F.col("id").isNotNull()).withColumn("day", F.to_date("timestamp"))
        rows = self._allowed(rows.select(self._records().columns))
        rows.write.mode("append").partitionBy("day").parquet(f"{self.folder}/posts")

    def withdraw(self, deleted: DataFrame, blanked: DataFrame) -> None:
        """Remove the posts ``deleted`` (``id``), and the locations of posts up to ``up_to`` by each ``user_id`` of ``blanked``.

        The notices are stored first: if the job stops before the posts are
        rewritten, running it again completes them.
        """
        deleted.distinct().write.mode("append").parquet(f"{self.folder}/deleted")
        blanked.groupBy("user_id").agg(F.max("up_to").alias("up_to")).write.mode("append").parquet(f"{self.folder}/blanked")
        stored = self._records()
        located = stored.where(F.col("location").isNotNull()).join(blanked, "user_id").where("id <= up_to")
        days = stored.join(deleted, "id", "left_semi").select("day").union(located.select("day")).distinct()
        # A row without an id stands for each day, as Spark leaves a day alone for which it writes nothing.
        marks = days.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in stored.schema if f.name != "day"), "day")
        rows = self._allowed(stored.where(F.col("id").isNotNull()).join(days, "day", "left_semi").select(stored.columns))
        writer = rows.unionByName(marks).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day").parquet(f"{self.folder}/posts")

    def read(self) -> DataFrame:
        """Each stored post once, from its latest record."""
        return latest_per_post(self._records().select(*COLUMNS, *LATEST_ORDER), COLUMNS)
