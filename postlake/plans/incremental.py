"""Read-only previews of what a load would add: the pending batch against
the stored tables.  Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators import incremental as I
from postlake.operators import normalize as N
from postlake.plans.common import RUN_TIME, flat_pending, survivors
from postlake.runtime import materialize
from postlake.sources.tables import read_table


def new_users(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """Authors of the batch not stored yet."""
    users = N.dedupe_users(survivors(spark, tables_dir, *N.AUTHOR_COLUMNS))
    return (I.new_users(users, read_table(spark, tables_dir, "users"), now)
            .select("user_id", "user_name", "screen_name", "profile_image_url", "verified",
                    "ingested_at"))


def new_posts(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """Surviving posts not stored yet."""
    return (I.new_posts(survivors(spark, tables_dir, *N.POST_COLUMNS),
                        read_table(spark, tables_dir, "posts"), now)
            .select("post_id", "user_id", "created_at", "repost_count", "favorite_count",
                    "ingested_at"))


def new_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.new_urls(survivors(spark, tables_dir, "urls"), read_table(spark, tables_dir, "post_urls"))


def new_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.new_hashtags(survivors(spark, tables_dir, "hashtags"),
                          read_table(spark, tables_dir, "post_tags"))


def new_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    surv = survivors(spark, tables_dir, "hashtags", "symbols")
    stored = read_table(spark, tables_dir, "post_tags")
    return I.new_symbols(surv, stored, I.new_hashtags(surv, stored))


def new_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.new_mentions(survivors(spark, tables_dir, "user_id", "mentions"),
                          read_table(spark, tables_dir, "post_mentions"))


def staging_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pending row's load outcome: rejected, loaded (a new post),
    known (the post is stored) or duplicate (another copy survives)."""
    # Written once, ids only, so that no payload is parsed twice.
    flat = materialize(flat_pending(spark, tables_dir)
                       .select("staging_id", F.when(F.col("valid"), F.col("post_id")).alias("post_id")))
    valid = flat.where(F.col("post_id").isNotNull())
    firsts = valid.groupBy("post_id").agg(F.min("staging_id").alias("_first"))
    stored = read_table(spark, tables_dir, "posts").select("post_id", F.lit(True).alias("_stored"))
    posts = firsts.join(stored, "post_id", "left")
    outcome = (F.when(F.col("staging_id") > F.col("_first"), F.lit("duplicate"))
               .when(F.col("_stored"), F.lit("known")).otherwise(F.lit("loaded")))
    return (valid.join(posts, "post_id").select("staging_id", "post_id", outcome.alias("outcome"))
            .unionAll(flat.where(F.col("post_id").isNull())
                      .select("staging_id", "post_id", F.lit("rejected").alias("outcome"))))
