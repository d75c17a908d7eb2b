"""Column functions that turn topic payloads into posts and posts into payloads.

A payload is accepted when its UTF-8 text (invalid bytes as U+FFFD) is a
JSON object whose ``createdAt`` is an integer and whose ``text`` is a
string.  Everything else is rejected with a reason:

* ``empty``   -- the value is NULL or has zero bytes;
* ``corrupt`` -- not valid JSON, not an object, ``createdAt`` present but
  not an integer, or ``text`` present but neither a string nor null;
* ``missing`` -- ``createdAt`` or ``text`` absent or null.

Payloads are parsed once into a ``VARIANT``; each field is then read with a
type check, so a mistyped field reads as NULL without rejecting the post.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .text import as_column

REASON_EMPTY = "empty"
REASON_CORRUPT = "corrupt"
REASON_MISSING = "missing"

_INTEGER = "BIGINT"
_STRING = "STRING"
_NULL = "VOID"


def parse_with_end(text: Column | str) -> Column:
    """JSON text parsed as the first item of an array that has an end mark after it."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.concat(F.lit("["), as_column(text), F.lit(',"end"]')))


def value_before_end(pair: Column | str) -> Column:
    """The value of ``parse_with_end``; NULL when the text is not one JSON value."""
    p = as_column(pair)
    whole = F.try_variant_get(p, "$[1]", "string").eqNullSafe("end") & F.variant_get(p, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(p, "$[0]", "variant"))


def parse_json(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL when it is not one valid JSON value.

    The parser stops after the first value.  Read as the first of two array
    items, the text must end where its value ends.  Of a repeated key the last
    value counts.
    """
    return value_before_end(parse_with_end(text))


def variant_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path``: BIGINT, STRING, VOID (JSON null), OBJECT<...>..."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_json_object(text: Column | str) -> Column:
    """True when JSON text starts with ``{``, i.e. a valid document is an object."""
    return F.ltrim(as_column(text), F.lit(" \t\n\r")).startswith("{")


def typed_field(v: Column, path: str, spark_type: str) -> Column:
    """The value at ``path`` when its JSON type fits ``spark_type``, else NULL."""
    kind = variant_type(v, path)
    if spark_type in ("bigint", "int"):
        ok = kind == F.lit(_INTEGER)
    elif spark_type == "string":
        ok = kind == F.lit(_STRING)
    elif spark_type == "boolean":
        ok = kind == F.lit("BOOLEAN")
    else:
        raise ValueError(spark_type)
    return F.when(ok, F.try_variant_get(v, path, spark_type))


def integer_of(v: Column, path: str) -> Column:
    """The integer at ``path``, written as a number or as text; NULL for anything else."""
    text = typed_field(v, path, "string")
    return F.coalesce(typed_field(v, path, "bigint"), F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint")))


def reject_reason(raw: Column | str, text: Column | str, v: Column) -> Column:
    """Why a payload cannot become a post, or NULL when it is accepted.

    ``raw`` is the record value, ``text`` its decoded form and ``v`` the
    parsed VARIANT of ``text``.
    """
    return reject_reason_of_types(raw, text, v, variant_type(v, "$.createdAt"), variant_type(v, "$.text"))


def reject_reason_of_types(raw: Column | str, text: Column | str, v: Column, created: Column, body: Column) -> Column:
    """``reject_reason`` with the JSON types of ``createdAt`` and ``text`` given."""
    raw_c, text_c = as_column(raw), as_column(text)
    created_missing = created.isNull() | (created == F.lit(_NULL))
    body_missing = body.isNull() | (body == F.lit(_NULL))
    return (
        F.when(raw_c.isNull() | (F.length(raw_c) == 0), F.lit(REASON_EMPTY))
        .when(v.isNull() | ~is_json_object(text_c), F.lit(REASON_CORRUPT))
        .when(~created_missing & (created != F.lit(_INTEGER)), F.lit(REASON_CORRUPT))
        .when(~body_missing & (body != F.lit(_STRING)), F.lit(REASON_CORRUPT))
        .when(created_missing | body_missing, F.lit(REASON_MISSING))
    )


def is_object_at(v: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON object.

    Casting to an empty struct succeeds for any object and fails for
    anything else, without describing the object's fields.
    """
    return F.try_variant_get(v, path, "struct<>").isNotNull()


def hashtag_texts(v: Column, path: str) -> Column:
    """The hashtags at ``path`` in payload order; a text that is not a string reads as NULL."""
    tags = F.try_variant_get(v, path, "array<struct<text:variant>>")
    return F.transform(tags, lambda tag: F.when(tag.isNotNull(), F.struct(typed_field(tag["text"], "$", "string").alias("text"))))


def post_struct(v: Column, validated: bool = False) -> Column:
    """The post-schema fields of a parsed payload as one struct.

    ``user`` is NULL when absent, null or not an object, and a struct of
    NULLs for ``{}``; ``hashtagEntities`` keeps payload order.  With
    ``validated`` the payload has passed ``reject_reason``, so ``createdAt``
    and ``text`` are known to be an integer and a string and are read
    without checking their types again.
    """
    user_is_object = is_object_at(v, "$.user")
    user = F.when(
        user_is_object,
        F.struct(
            typed_field(v, "$.user.screenName", "string").alias("screenName"),
            typed_field(v, "$.user.location", "string").alias("location"),
        ),
    )
    return F.struct(
        typed_field(v, "$.id", "bigint").alias("id"),
        (F.try_variant_get(v, "$.createdAt", "bigint") if validated else typed_field(v, "$.createdAt", "bigint")).alias("createdAt"),
        (F.try_variant_get(v, "$.text", "string") if validated else typed_field(v, "$.text", "string")).alias("text"),
        typed_field(v, "$.lang", "string").alias("lang"),
        typed_field(v, "$.source", "string").alias("source"),
        typed_field(v, "$.retweetCount", "int").alias("retweetCount"),
        user.alias("user"),
        hashtag_texts(v, "$.hashtagEntities").alias("hashtagEntities"),
    )


def post_to_json(cols: list[str]) -> Column:
    """One JSON object of the given post columns, NULLs written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


#: A number outside of strings, after all that lies between it and the number before.
_NUMBERS = r'''(?s)\G((?:[^"0-9\-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'''
#: Begins the text of a number that was put in quotes; Unicode reserves it for uses inside a program.
_NUMBER_MARK = "\ufdd0"


def quote_numbers(text: Column | str) -> Column:
    """JSON text with its numbers as marked strings, since parsers change how a number is written."""
    return F.regexp_replace(as_column(text), _NUMBERS, f'$1"{_NUMBER_MARK}$2"')


def as_written(value: Column) -> Column:
    """A value read from ``quote_numbers`` text, its numbers as they were in the source."""
    inside = F.regexp_replace(value, f'"{_NUMBER_MARK}([^"]*)"', "$1")
    return F.when(value.startswith(_NUMBER_MARK), F.substring(value, 2, 2**31 - 1)).otherwise(inside)


def json_string_map(text: Column | str) -> Column:
    """Top-level keys of a JSON object as a string map; the last repeat of a key wins.

    Strings give their text, numbers and booleans their JSON text, nested
    objects and arrays compact JSON, and JSON null a NULL value.  Anything
    that is not one valid JSON object gives NULL.
    """
    t = as_column(text)
    entries = F.map_entries(F.from_json(quote_numbers(t), "map<string,string>"))
    last_only = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]
        ),
    )
    fields = F.transform_values(F.map_from_entries(last_only), lambda _, v: as_written(v))
    return F.when(is_json_object(t) & parse_json(t).isNotNull(), fields)
