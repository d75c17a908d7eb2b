"""Record-level operators: decode, validate and parse topic records into posts.

The parse is narrow (no shuffle).  Jobs that need one row per record drop
copies only after projecting to the columns they use, and jobs that need one
row per post pick the latest record of each id with a single aggregation
whose partial step runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import payload as P
from ..functions.text import decode_utf8
from ..schema import POST_COLUMNS, RECORD_KEY

# Order that picks the latest record of a post; topic breaks exact ties.
LATEST_ORDER = ["timestamp", "partition", "offset", "topic"]


def keep_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` holds, with ``cond`` evaluated once, above ``df``.

    A plain filter on a column derived from the parsed payload would be
    pushed below the projections that parse it, with the parse copied into
    the predicate once per field it reads.  A generator is evaluated on the
    rows it receives, so the payload is still parsed once per record.
    """
    mark = "_keep_row"
    return df.select("*", F.explode(F.when(cond, F.array(F.lit(True)))).alias(mark)).drop(mark)


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``value_text``: the payload as UTF-8 text, invalid bytes as U+FFFD."""
    return records.withColumn("value_text", decode_utf8("value"))


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``value_text``, the parsed payload ``_doc`` and the rejection ``reason``.

    ``reason`` is NULL for an accepted record.
    """
    # The parse has a projection of its own, so that it runs once though its result is read several times.
    parsed = decode_records(records).withColumn("_pair", P.parse_with_end("value_text"))
    out = parsed.withColumn("_doc", P.value_before_end("_pair")).drop("_pair")
    typed = out.withColumns(
        {
            "_created_type": P.variant_type(F.col("_doc"), "$.createdAt"),
            "_text_type": P.variant_type(F.col("_doc"), "$.text"),
        }
    )
    reason = P.reject_reason_of_types("value", "value_text", F.col("_doc"), F.col("_created_type"), F.col("_text_type"))
    return typed.withColumn("reason", reason).drop("_created_type", "_text_type")


def parse_records(records: DataFrame, keep: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Accepted records as posts: the record columns in ``keep`` plus the post fields.

    ``keep`` defaults to the record key and timestamp.  Rejected records
    produce no row here; ``rejected_records`` sets them aside.  With
    ``strict`` a rejected record fails the job instead, naming its position
    and reason.
    """
    keep = keep if keep is not None else RECORD_KEY + ["timestamp"]
    checked = validate_records(records)
    if strict:
        failure = F.raise_error(
            F.concat_ws(" ", F.lit("rejected record"), "topic", F.col("partition").cast("string"),
                        F.col("offset").cast("string"), F.col("reason"))
        )
        checked = checked.withColumn("reason", F.when(F.col("reason").isNotNull(), failure.cast("string")))
    return posts_from_validated(checked, keep)


def posts_from_validated(checked: DataFrame, keep: list[str]) -> DataFrame:
    """Posts of the accepted rows of ``validate_records`` output."""
    post = F.explode(F.when(F.col("reason").isNull(), F.array(P.post_struct(F.col("_doc"), validated=True)))).alias("_post")
    return checked.select(*keep, post).select(*keep, *[F.col(f"_post.{c}").alias(c) for c in POST_COLUMNS])


def rejected_records(records: DataFrame) -> DataFrame:
    """Rejected records with their reason and decoded value, one row per record."""
    checked = keep_rows(validate_records(records), F.col("reason").isNotNull())
    out = checked.select(*RECORD_KEY, "reason", F.col("value_text").alias("value"))
    return out.dropDuplicates(RECORD_KEY)


def latest_per_post(posts: DataFrame, columns: list[str]) -> DataFrame:
    """One row per non-NULL post id: the listed columns of its latest record.

    The latest record has the greatest (timestamp, partition, offset).  Copies
    of a record are identical, so they need no separate removal.  ``max_by``
    is combined map-side, so a post sent many times costs one partial row per
    task before the shuffle by id.
    """
    order = F.struct(*[F.col(c) for c in LATEST_ORDER])
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_latest")
    agg = posts.where(F.col("id").isNotNull()).groupBy("id").agg(picked)
    return agg.select("id", *[F.col(f"_latest.{c}").alias(c) for c in columns if c != "id"])


def latest_posts(records: DataFrame, columns: list[str]) -> DataFrame:
    """Parse records, then keep the latest accepted record of every post id."""
    parsed = parse_records(records, keep=LATEST_ORDER)
    return latest_per_post(parsed, columns)


def lower_tags(tags: Column | str = "hashtagEntities") -> Column:
    """Distinct lower-cased hashtag texts of a post (full Unicode lower-casing).

    Entries without text are skipped; NULL entities give NULL.
    """
    c = F.col(tags) if isinstance(tags, str) else tags
    lowered = F.transform(c, lambda h: F.lower(h["text"]))
    return F.array_distinct(F.filter(lowered, lambda t: t.isNotNull()))
