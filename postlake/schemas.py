"""Table schemas, keys and declared string widths of the post store."""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.DecimalType(20, 0)
ID_SQL = "decimal(20,0)"
TS = T.TimestampNTZType()

STAGING = T.StructType([
    T.StructField("staging_id", T.LongType(), False),
    T.StructField("payload", T.StringType(), False),
    T.StructField("ingested_at", TS, False),
    T.StructField("processed_flag", T.BooleanType(), False),
    T.StructField("processed_at", TS, True),
])

USERS = T.StructType([
    T.StructField("user_id", ID, False),
    T.StructField("created_at", TS, True),
    T.StructField("user_name", T.StringType(), False),
    T.StructField("screen_name", T.StringType(), True),
    T.StructField("profile_image_url", T.StringType(), True),
    T.StructField("verified", T.BooleanType(), True),
    T.StructField("ingested_at", TS, False),
    T.StructField("updated_at", TS, True),
])

POSTS = T.StructType([
    T.StructField("post_id", ID, False),
    T.StructField("user_id", ID, False),
    T.StructField("created_at", TS, False),
    T.StructField("text", T.StringType(), False),
    T.StructField("sentiment", T.StringType(), True),
    T.StructField("repost_count", T.IntegerType(), True),
    T.StructField("favorite_count", T.IntegerType(), True),
    T.StructField("has_video", T.BooleanType(), True),
    T.StructField("has_image", T.BooleanType(), True),
    T.StructField("quoted_post_id", ID, True),
    T.StructField("reply_to_user_id", ID, True),
    T.StructField("ingested_at", TS, False),
    T.StructField("updated_at", TS, True),
])

POST_TAGS = T.StructType([
    T.StructField("post_id", ID, False),
    T.StructField("tag", T.StringType(), False),
])

POST_URLS = T.StructType([
    T.StructField("post_id", ID, False),
    T.StructField("url", T.StringType(), False),
    T.StructField("expanded_url", T.StringType(), True),
])

POST_MENTIONS = T.StructType([
    T.StructField("post_id", ID, False),
    T.StructField("source_user_id", ID, False),
    T.StructField("target_user_id", ID, False),
])

# Bookkeeping tables of the store: rows refused by validation, and the
# append-only log of processed stamps (staging itself is never rewritten).
REJECTS = T.StructType([
    T.StructField("staging_id", T.LongType(), False),
    T.StructField("reason", T.StringType(), False),
    T.StructField("rejected_at", TS, False),
])

PROCESSED = T.StructType([
    T.StructField("staging_id", T.LongType(), False),
    T.StructField("processed_at", TS, False),
    T.StructField("stamp_seq", T.LongType(), False),
])

TABLES = {
    "staging": STAGING,
    "users": USERS,
    "posts": POSTS,
    "post_tags": POST_TAGS,
    "post_urls": POST_URLS,
    "post_mentions": POST_MENTIONS,
    "rejects": REJECTS,
    "processed": PROCESSED,
}

# The five target tables, in the order a load writes them.
TARGETS = ["users", "posts", "post_tags", "post_urls", "post_mentions"]

KEYS = {
    "users": ["user_id"],
    "posts": ["post_id"],
    "post_tags": ["post_id", "tag"],
    "post_urls": ["post_id", "url"],
    "post_mentions": ["post_id", "source_user_id", "target_user_id"],
    "rejects": ["staging_id", "reason"],
}

# Declared column widths of the store, in characters.
WIDTHS = {
    "user_name": 20,
    "screen_name": 20,
    "profile_image_url": 300,
    "tag": 140,
    "url": 30,
    "expanded_url": 2000,
}

# Columns a flattened post must have to be loadable.
REQUIRED = ["post_id", "user_id", "user_name", "text", "created_at"]

# Id columns of each table; the given tables may store them as bigint.
ID_COLUMNS = {
    "users": ["user_id"],
    "posts": ["post_id", "user_id", "quoted_post_id", "reply_to_user_id"],
    "post_tags": ["post_id"],
    "post_urls": ["post_id"],
    "post_mentions": ["post_id", "source_user_id", "target_user_id"],
}
