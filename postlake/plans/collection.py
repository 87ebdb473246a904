"""Watchlist search, id shards, day windows and result pages, read-only.
Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.convert import to_id
from postlake.operators import search as X
from postlake.plans.common import RUN_TIME, staging
from postlake.sources.tables import read_table


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid staged posts, processed or not, one per post."""
    return X.archive(staging(spark, tables_dir))


def matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.match_watchlist(archive(spark, tables_dir), read_table(spark, tables_dir, "watch_terms"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.id_shards(read_table(spark, tables_dir, "search_heads"))


def search_archive(spark: SparkSession, tables_dir: str, term: str = "$VANT",
                   lo=None, hi=None) -> DataFrame:
    """Archived posts matching one term within optional id bounds."""
    return X.search_posts(archive(spark, tables_dir), term, lo, hi)


def match_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived post against every watchlist term, once per match."""
    return matches(spark, tables_dir)


def watchlist_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and UTC day: matched posts and distinct authors."""
    return (matches(spark, tables_dir)
            .groupBy("term", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.countDistinct("user_id").alias("n_authors")))


def id_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal descending id shards per term."""
    return shards(spark, tables_dir)


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watchlist match with the shard of its term holding it."""
    return X.assign_shards(matches(spark, tables_dir), shards(spark, tables_dir))


def shard_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per term and shard, empty shards included."""
    return X.shard_coverage(matches(spark, tables_dir), shards(spark, tables_dir))


def watchlist_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.watchlist_terms(read_table(spark, tables_dir, "watch_terms"))


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.date_spine(read_table(spark, tables_dir, "day_ranges"))


def day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.day_windows(read_table(spark, tables_dir, "day_ranges")).select("term", "day", "query")


def cursor_max_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.newest_ids(read_table(spark, tables_dir, "search_heads"))


def collect_day_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived posts per term and collection day window."""
    windows = X.day_windows(read_table(spark, tables_dir, "day_ranges"))
    terms = (windows.select("term").distinct()
             .select("term", F.substring("term", 1, 1).alias("prefix"),
                     F.expr("substring(term, 2)").alias("symbol")))
    m = X.match_watchlist(archive(spark, tables_dir), terms)
    return X.match_day_windows(m, windows)


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.distinct_pages(read_table(spark, tables_dir, "result_pages"))


def page_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First id, last id and size of every result page."""
    return X.page_cursors(pages(spark, tables_dir))


def accept_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages kept per run and shard until the first empty or out-of-shard
    page."""
    return X.accept_pages(X.page_cursors(pages(spark, tables_dir)), shards(spark, tables_dir))


def unpack_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every page, with its position."""
    recs = X.unpack_pages(pages(spark, tables_dir))
    return recs.select("run_id", "term", "shard", "page_no", "position",
                       to_id(F.col("record.id_str")).alias("post_id"),
                       to_id(F.col("record.user.id_str")).alias("user_id"),
                       F.col("record.created_at").alias("created_at_text"))


def stage_records(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """Every unpacked record as a pending JSON staging row."""
    recs = X.unpack_pages(pages(spark, tables_dir))
    return X.stage_records(recs, now).select(
        "run_id", "shard", "page_no", "position", "payload", "ingested_at",
        "processed_flag", "processed_at")
