"""Staging rows to typed, deduplicated posts and their entities.

All operators are DataFrame -> DataFrame functions built from native
expressions; the payload is parsed once per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions import json as J
from postlake.functions.convert import (
    ID_PATTERN,
    fold_tag,
    parse_created_at,
    to_count,
    to_flag,
    to_id,
    ts_literal,
)

# How each field of a payload is read, with the flattened column it feeds. A
# present value that does not convert makes the row invalid, except where noted.
FIELDS = [
    ("$.id_str", "post_id", "id"),
    ("$.created_at", "created_at", "time"),
    ("$.retweet_count", "repost_count", "count"),
    ("$.favorite_count", "favorite_count", "count"),
    ("$.contains_video", "has_video", "flag"),
    ("$.contains_photo", "has_image", "flag"),
    ("$.quoted_status_id_str", "quoted_post_id", "id"),
    ("$.in_reply_to_user_id", "reply_to_user_id", "id"),
    ("$.user.id_str", "user_id", "id"),
    ("$.user.verified", "verified", "flag"),
    ("$.text", "text", "text"),
    ("$.user.name", "user_name", "text"),
    ("$.user.screen_name", "screen_name", "text"),
    ("$.user.profile_image_url", "profile_image_url", "text"),
]
UNCHECKED = ["screen_name", "profile_image_url"]
CONVERT = {"id": to_id, "time": parse_created_at, "count": to_count, "flag": to_flag}
# All values that flattening reads, located in one pass over the payload.
LAYOUT = ("struct<id_str variant, created_at variant, retweet_count variant, favorite_count variant, contains_video variant, "
          "contains_photo variant, quoted_status_id_str variant, in_reply_to_user_id variant, text variant, "
          "user struct<id_str variant, verified variant, name variant, screen_name variant, profile_image_url variant>, "
          "entities struct<hashtags array<variant>, symbols array<variant>, user_mentions array<struct<id_str variant>>, "
          "urls array<struct<url string, expanded_url string>>>>")

FLAT_COLUMNS = [
    "staging_id", "valid", "post_id", "created_at", "text", "repost_count",
    "favorite_count", "has_video", "has_image", "quoted_post_id", "reply_to_user_id",
    "user_id", "user_name", "screen_name", "profile_image_url", "verified",
    "hashtags", "symbols", "mentions", "urls",
]

ENTITIES = ["hashtags", "symbols", "mentions", "urls"]

# What deduplicating authors and projecting posts read besides the two keys.
AUTHOR_COLUMNS = ["user_id", "user_name", "screen_name", "profile_image_url", "verified"]
POST_COLUMNS = ["user_id", "created_at", "text", "repost_count", "favorite_count", "has_video",
                "has_image", "quoted_post_id", "reply_to_user_id"]

REQUIRED = ["post_id", "user_id", "user_name", "text", "created_at"]


def pending_rows(staging: DataFrame) -> DataFrame:
    """Staging rows without a processed time, whatever the flag says."""
    return staging.where(F.col("processed_at").isNull())


def _converted(value: Column, kind: str) -> Column:
    """One located value as the column type that ``kind`` asks for."""
    if kind == "text":
        return J.string_of(value)
    text = F.try_variant_get(value, "$", "string")
    return CONVERT[kind](text if kind == "time" else F.when(J.has_exact_text(F.schema_of_variant(value)), text))


def flatten_wide(rows: DataFrame, keep: list[str] | None = None,
                 doc_check: bool = False) -> DataFrame:
    """Parse each row's ``payload`` into the flattened post columns plus the
    bookkeeping columns ``bad_hashtags``, ``bad_symbols`` and ``failed_paths``.

    ``keep`` names input columns carried through unchanged (``staging_id``
    always is).  ``doc_check`` adds ``is_object``: whether the payload parsed
    to a JSON object."""
    keep = [c for c in (keep or []) if c != "staging_id"]

    # Each step runs inside a generator (inline of a one-element array): a
    # later filter on the flattened columns cannot be pushed below it, so the
    # payload is parsed and each field converted exactly once per row.
    def step(df: DataFrame, *fields: Column) -> DataFrame:
        return df.select("staging_id", *keep, F.inline(F.array(F.struct(*fields))))

    parsed = step(rows, J.parse_payload("payload").alias("_v"))
    located = step(parsed, F.col("_v").isNotNull().alias("_parsed"), F.try_variant_get("_v", "$", LAYOUT).alias("_at"),
                   *([J.is_object("_v").alias("is_object")] if doc_check else []))

    def value(path: str) -> Column:
        return F.col("_at" + path[1:])

    def present(path: str) -> Column:
        return value(path).isNotNull() & ~F.is_variant_null(value(path))

    def elements(path: str) -> Column:
        return F.coalesce(value(path), F.array())

    def exact(e: Column) -> Column:
        return F.when(J.has_exact_text(F.schema_of_variant(e)), F.try_variant_get(e, "$", "string"))

    checked = [(path, name) for path, name, _ in FIELDS if name not in UNCHECKED]
    flat = step(
        located, F.col("_parsed"),
        *[_converted(value(path), kind).alias(name) for path, name, kind in FIELDS],
        *[present(path).alias(f"_has_{name}") for path, name in checked],
        F.transform(elements("$.entities.hashtags"), J.string_of).alias("_tags"),
        F.transform(elements("$.entities.symbols"), J.string_of).alias("_symbols"),
        F.transform(elements("$.entities.user_mentions"), lambda e: exact(e["id_str"])).alias("mentions"),
        elements("$.entities.urls").alias("urls"),
        *([F.col("is_object")] if doc_check else []))
    failed = [(path, F.col(f"_has_{name}") & F.col(name).isNull()) for path, name in checked]
    valid = F.col("_parsed")
    for c in REQUIRED:
        valid = valid & F.col(c).isNotNull()
    for _, fails in failed:
        valid = valid & ~fails
    return flat.select(
        "staging_id", *keep, valid.alias("valid"),
        *[c for c in FLAT_COLUMNS if c not in ["staging_id", "valid", *ENTITIES]],
        F.array_compact("_tags").alias("hashtags"), F.array_compact("_symbols").alias("symbols"), "mentions", "urls",
        (F.size("_tags") - F.size(F.array_compact("_tags"))).alias("bad_hashtags"),
        (F.size("_symbols") - F.size(F.array_compact("_symbols"))).alias("bad_symbols"),
        F.array_compact(F.array(*[F.when(fails, F.lit(path)) for path, fails in failed])).alias("failed_paths"),
        *(["is_object"] if doc_check else []),
    )


def flatten_posts(rows: DataFrame) -> DataFrame:
    """Typed post, author and entity columns of each row's JSON payload, with
    ``valid`` marking rows that may be loaded."""
    return flatten_wide(rows).select(*FLAT_COLUMNS)


def with_post_key(staging: DataFrame) -> DataFrame:
    """Adds ``post_id``: the payload's ``id_str`` as an exact id, NULL when the
    payload does not parse, repeats a key or holds no plain-digit id."""
    parsed = staging.select("*", F.inline(F.array(F.struct(J.parse_payload("payload").alias("_v")))))
    return parsed.withColumn("post_id", to_id(J.exact_text("_v", "$.id_str"))).drop("_v")


def post_and_author(staging: DataFrame) -> DataFrame:
    """``staging_id, post_id, user_id`` of every row, valid or not, as
    flattening converts them, without the cost of the other fields."""
    parsed = staging.select("staging_id", F.inline(F.array(F.struct(J.parse_payload("payload").alias("_v")))))
    return parsed.select("staging_id", to_id(J.exact_text("_v", "$.id_str")).alias("post_id"),
                         to_id(J.exact_text("_v", "$.user.id_str")).alias("user_id"))


def dedupe_posts(flat: DataFrame, within: list[str] | None = None) -> DataFrame:
    """One whole row per ``post_id``: the copy with the lowest ``staging_id``
    (per group of ``within`` columns when given).

    An aggregation with map-side partial aggregation, so a post captured
    many times, or a hot key, never lands whole on one task."""
    within = within or []
    cols = ["staging_id"] + [c for c in flat.columns
                             if c not in ["staging_id", "post_id"] + within]
    return (flat.groupBy(*within, "post_id")
            .agg(F.min(F.struct(*cols)).alias("_r"))
            .select(*within, "post_id", "_r.*")
            .select(*flat.columns))


def dedupe_users(survivors: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One author row per ``user_id`` taken from the lowest ``staging_id``
    (after the ``order`` columns when given)."""
    order = order or []
    return (survivors.groupBy("user_id")
            .agg(F.min(F.struct(*order, "staging_id", "user_name", "screen_name",
                                "profile_image_url", "verified")).alias("_r"))
            .select("user_id", "_r.user_name", "_r.screen_name", "_r.profile_image_url",
                    "_r.verified", "_r.staging_id", *[F.col(f"_r.{c}") for c in order]))


def _now_col(now: _dt.datetime | str | Column) -> Column:
    return now if isinstance(now, Column) else ts_literal(now)


def _batch_cols(df: DataFrame) -> list[str]:
    return ["_batch"] if "_batch" in df.columns else []


def project_users(users: DataFrame, now: _dt.datetime | str | Column) -> DataFrame:
    """Authors onto the users schema, stamped with the load time."""
    return users.select(
        "user_id",
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        "user_name", "screen_name", "profile_image_url", "verified",
        _now_col(now).alias("ingested_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        *_batch_cols(users),
    )


def project_posts(survivors: DataFrame, now: _dt.datetime | str | Column) -> DataFrame:
    """Surviving posts onto the posts schema, stamped with the load time."""
    return survivors.select(
        "post_id", "user_id", "created_at", "text",
        F.lit(None).cast("string").alias("sentiment"),
        "repost_count", "favorite_count", "has_video", "has_image",
        "quoted_post_id", "reply_to_user_id",
        _now_col(now).alias("ingested_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        *_batch_cols(survivors),
    )


def explode_hashtags(survivors: DataFrame) -> DataFrame:
    """(post_id, tag) per string hashtag element, repeats kept."""
    return survivors.select("post_id", F.explode("hashtags").alias("tag"))


def explode_symbols(survivors: DataFrame) -> DataFrame:
    """(post_id, tag) per string ticker symbol element, repeats kept."""
    return survivors.select("post_id", F.explode("symbols").alias("tag"))


def explode_urls(survivors: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """(post_id, url, expanded_url) per URL element with a url, with the ``carry``
    columns of the post."""
    return (survivors.select(*(carry or []), "post_id", F.inline("urls"))
            .where(F.col("url").isNotNull()))


def explode_mentions(survivors: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Author-to-mentioned-user edge per mention with a plain-digit id, with the
    ``carry`` columns of the post."""
    carry = carry or []
    return (survivors.select(*carry, "post_id", F.col("user_id").alias("source_user_id"),
                             F.explode("mentions").alias("_m"))
            .select(*carry, "post_id", "source_user_id", to_id(F.col("_m")).alias("target_user_id"))
            .where(F.col("target_user_id").isNotNull()))


def earliest(rows: DataFrame, keys: list[str], first: list[str], values: list[str]) -> DataFrame:
    """One row per key: the smallest ``values`` among its rows with the smallest
    ``first`` columns."""
    columns = [*first, *values]
    if not columns:
        return rows.select(*keys).distinct()
    return (rows.groupBy(*keys).agg(F.min(F.struct(*columns)).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}") for c in columns]))


def distinct_entities(survivors: DataFrame) -> DataFrame:
    """Entities repeated within a post removed, per kind: hashtags and
    symbols by folded text, URLs exactly, mentions by target id.  All four
    kinds come out of one generator pass over the posts."""
    def kinded(col, kind, value):
        return F.transform(col, lambda e: F.struct(F.lit(kind).alias("kind"), value(e).alias("value")))
    ents = F.concat(
        kinded("hashtags", "hashtag", fold_tag),
        kinded("symbols", "symbol", fold_tag),
        kinded(F.filter("urls", lambda u: u["url"].isNotNull()), "url", lambda u: u["url"]),
        kinded(F.filter("mentions", lambda m: m.rlike(ID_PATTERN)), "mention",
               lambda m: to_id(m).cast("string")),
    )
    return survivors.select("post_id", F.inline(ents)).select("kind", "post_id", "value").distinct()


def tagged_elements(survivors: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Hashtags (kind 0) and symbols (kind 1) of each post with their fold,
    in one generator pass."""
    carry = carry or []
    both = F.concat(
        F.transform("hashtags", lambda t: F.struct(F.lit(0).alias("kind"), t.alias("tag"))),
        F.transform("symbols", lambda t: F.struct(F.lit(1).alias("kind"), t.alias("tag"))))
    return (survivors.select(*carry, "post_id", F.inline(both))
            .withColumn("tag_key", fold_tag(F.col("tag"))))


def union_tags(survivors: DataFrame, first: list[str] | None = None) -> DataFrame:
    """One tag per post and folded text: a hashtag's spelling if the post
    has one, else a symbol's; the binary minimum among candidates. ``first`` names
    columns whose smallest values decide before that."""
    first = first or []
    return (earliest(tagged_elements(survivors, first), ["post_id", "tag_key"], first, ["kind", "tag"])
            .select(*first, "post_id", "tag"))


def project_wide_posts(posts: DataFrame, post_tags: DataFrame, post_urls: DataFrame,
                       post_mentions: DataFrame) -> DataFrame:
    """Each stored post with its entities inline as JSON text (tags by binary
    value, mention ids numerically, URLs by url); ``symbols`` stays NULL since
    stored tags do not record their kind.  ``row_id`` is added by
    :func:`postlake.operators.incremental.assign_ids`."""
    ents = (post_tags.select("post_id", F.lit(0).alias("k"), F.col("tag").alias("s"),
                             F.lit(None).cast("decimal(20,0)").alias("m"),
                             F.lit(None).cast("string").alias("e"))
            .unionByName(post_mentions.select("post_id", F.lit(1).alias("k"),
                                              F.lit(None).cast("string").alias("s"),
                                              F.col("target_user_id").alias("m"),
                                              F.lit(None).cast("string").alias("e")))
            .unionByName(post_urls.select("post_id", F.lit(2).alias("k"), F.col("url").alias("s"),
                                          F.lit(None).cast("decimal(20,0)").alias("m"),
                                          F.col("expanded_url").alias("e"))))
    agg = (ents.groupBy("post_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("k") == 0, F.col("s")))).alias("_tags"),
        F.sort_array(F.collect_list(F.when(F.col("k") == 1, F.col("m")))).alias("_mentions"),
        F.sort_array(F.collect_list(F.when(F.col("k") == 2, F.struct(
            F.col("s").alias("url"), F.col("e").alias("expanded_url"))))).alias("_urls"),
    ))
    empty = F.lit("[]")
    return (posts.select("post_id", "user_id", "created_at", "text")
            .join(agg, "post_id", "left")
            .select("post_id", "user_id", "created_at", "text",
                    F.coalesce(F.to_json("_tags"), empty).alias("hashtags"),
                    F.lit(None).cast("string").alias("symbols"),
                    F.coalesce(F.to_json(F.transform("_mentions", lambda m: m.cast("string"))),
                               empty).alias("mentions"),
                    F.coalesce(F.to_json("_urls", {"ignoreNullFields": "false"}),
                               empty).alias("urls")))
