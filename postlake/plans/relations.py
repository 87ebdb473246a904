"""Jobs over the stored posts' quotes, tags, mentions and authors.  Each takes
``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import history as H
from postlake.operators import mentions as M
from postlake.operators import relations as R
from postlake.runtime import materialize
from postlake.sources.tables import read_table


def quote_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored post traced back to the one that began its thread."""
    return R.quote_threads(read_table(spark, tables_dir, "posts"))


def related_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tickers and topics are discussed together, and how far that
    exceeds chance."""
    return R.related_tags(read_table(spark, tables_dir, "post_tags"))


def rank_mentioned_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by the attention that mentions give them, where a mention by a
    much-mentioned user counts for more."""
    return M.rank(read_table(spark, tables_dir, "post_mentions"))


def mention_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the users around each user mention one another, which gives
    away circles that promote a stock together."""
    return M.triangles(read_table(spark, tables_dir, "post_mentions"))


def author_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile that each author had, since when, and the stored posts made
    under it."""
    shown = H.captures(read_table(spark, tables_dir, "staging"), "user_id", *H.PROFILE)
    periods = materialize(H.profile_periods(shown))
    return H.count_by_period(periods, read_table(spark, tables_dir, "posts")).select(
        "user_id", "valid_from", "valid_to", *H.PROFILE, "posts")


def reach_at_same_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reposts and favourites of every post one day after posting, so that posts
    can be compared; stored counts are as old as their first capture."""
    shown = H.captures(read_table(spark, tables_dir, "staging"), "post_id", "created_at", *H.COUNTS)
    return H.counts_at_age(materialize(shown)).toDF("post_id", "reposts", "favorites")
