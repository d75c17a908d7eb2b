"""Keep the search index up to date with the post feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import work_dir
from ..sinks.search import SearchIndex
from ..sources import tables
from ..sources.feed import read_post_feed_stream
from .jobs import BOUNDED, EVERY_5_SECONDS, _finish


def start_indexing(posts: DataFrame, index: SearchIndex, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the posts of a stream to ``index``; a batch that runs again after a crash changes nothing."""
    writer = posts.writeStream.foreachBatch(lambda batch, batch_id: index.add(batch))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or EVERY_5_SECONDS)).start()


def ranked_post_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten posts that fit each active tracked phrase best, from an index built as the posts land."""
    run = work_dir(spark, "search")
    index = SearchIndex(spark, f"{run}/index")
    _finish(start_indexing(read_post_feed_stream(spark, folder, "posts.parquet"), index, f"{run}/checkpoint", BOUNDED))
    return index.search(tables.track_terms(spark, folder).where(F.col("active")))
