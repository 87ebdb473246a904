"""Read-only jobs over staging: flattening, deduplication, unnesting,
projections and value conversions.  Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions import json as J
from postlake.functions.convert import (
    parse_created_at as _parse_created_at,
    flag_ok,
    to_count as _to_count,
    to_flag as _to_flag,
    to_id as _to_id,
    ts_literal,
)
from postlake.operators import normalize as N
from postlake.plans.common import RUN_TIME, flat_pending, pending, staging, survivors


def pending_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows not yet processed, unparsed."""
    return pending(spark, tables_dir).select("staging_id", "payload", "ingested_at")


def flatten_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed columns of every pending row, with its validity."""
    return N.flatten_posts(pending(spark, tables_dir).select("staging_id", "payload"))


def with_post_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact numeric post id of every staging row."""
    return N.with_post_key(staging(spark, tables_dir)).select("staging_id", "post_id")


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging with its processed flag derived from the processed time."""
    st = N.with_post_key(staging(spark, tables_dir))
    return st.select("staging_id", "ingested_at", "processed_at",
                     F.col("processed_at").isNotNull().alias("processed_flag"), "post_id")


def dedupe_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post among valid pending rows, lowest staging id."""
    return survivors(spark, tables_dir, "user_id", "user_name", "created_at", "text",
                     "repost_count", "favorite_count")


def dedupe_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One author row per user among the surviving posts."""
    return N.dedupe_users(survivors(spark, tables_dir, *N.AUTHOR_COLUMNS))


def project_users(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """The batch's authors on the users schema."""
    return N.project_users(dedupe_users(spark, tables_dir), now)


def project_posts(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """The batch's surviving posts on the posts schema."""
    return N.project_posts(survivors(spark, tables_dir, *N.POST_COLUMNS), now)


def explode_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.explode_urls(survivors(spark, tables_dir, "urls"))


def explode_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.explode_hashtags(survivors(spark, tables_dir, "hashtags"))


def explode_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.explode_symbols(survivors(spark, tables_dir, "symbols"))


def explode_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.explode_mentions(survivors(spark, tables_dir, "user_id", "mentions"))


def distinct_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.distinct_entities(
        survivors(spark, tables_dir, "hashtags", "symbols", "urls", "mentions"))


def union_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.union_tags(survivors(spark, tables_dir, "hashtags", "symbols"))


def _raw(spark, tables_dir, path):
    st = staging(spark, tables_dir)
    return st.select("staging_id", J.json_scalar(J.parse_payload("payload"), path, "payload").alias("raw"))


def json_scalar(spark: SparkSession, tables_dir: str, path: str = "$.retweet_count") -> DataFrame:
    """The scalar at ``path`` of every staging payload, as text."""
    return _raw(spark, tables_dir, path)


def json_fragment(spark: SparkSession, tables_dir: str,
                  path: str = "$.entities.hashtags") -> DataFrame:
    """The array or object at ``path`` of every staging payload, as JSON."""
    st = staging(spark, tables_dir)
    return st.select("staging_id",
                     J.json_fragment(J.parse_payload("payload"), path).alias("fragment"))


def to_id(spark: SparkSession, tables_dir: str, path: str = "$.user.id_str") -> DataFrame:
    return _raw(spark, tables_dir, path).withColumn("id", _to_id(F.col("raw")))


def to_flag(spark: SparkSession, tables_dir: str, path: str = "$.contains_video") -> DataFrame:
    raw = F.col("raw")
    return _raw(spark, tables_dir, path).select("staging_id", "raw", _to_flag(raw).alias("flag"),
                                                flag_ok(raw).alias("ok"))


def to_count(spark: SparkSession, tables_dir: str, path: str = "$.favorite_count") -> DataFrame:
    return _raw(spark, tables_dir, path).withColumn("count", _to_count(F.col("raw")))


def parse_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_raw(spark, tables_dir, "$.created_at")
            .withColumn("created_at", _parse_created_at(F.col("raw"))))


def stamp_time(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """One audit time, fixed for the run, on every pending row."""
    return pending(spark, tables_dir).select("staging_id", ts_literal(now).alias("stamped_at"))


def staging_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: copies staged, first staging id, first and last arrival,
    copies still pending."""
    st = N.with_post_key(staging(spark, tables_dir)).where(F.col("post_id").isNotNull())
    return st.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("staging_id").alias("first_staging_id"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.when(F.col("processed_at").isNull(), F.lit(1))).alias("n_pending"),
    )


def top_pending_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folded tag, the number of distinct valid pending posts carrying
    it."""
    surv = survivors(spark, tables_dir, "hashtags", "symbols")
    tags = N.tagged_elements(surv).select("post_id", "tag_key").distinct()
    return tags.groupBy("tag_key").agg(F.count(F.lit(1)).alias("n_posts"))
