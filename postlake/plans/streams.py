"""Streaming jobs that read the tables of ``tables_dir`` in place.  Each drains
what is available (``availableNow``), so it can run on a schedule or stay up as
a continuous query, and returns the state it leaves behind.  ``max_files``
bounds the files of a micro-batch; by default one takes all there are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.plans.common import RUN_TIME, working_store
from postlake.runtime import new_work_dir
from postlake.sources.tables import read_table, stream_path
from postlake.streaming import streams as S


def stream_load_staging(spark: SparkSession, tables_dir: str, now=RUN_TIME,
                        max_files: int | None = None) -> DataFrame:
    """Load staging as a stream, micro-batch by micro-batch; the keys of the
    posts table afterwards."""
    store = working_store(spark, tables_dir, "stream-load")
    S.stream_load(store, stream_path(tables_dir, "staging"), new_work_dir(spark, "stream-load-ckpt"),
                  now, max_files)
    return store.read("posts").select("post_id")


def stream_load_restart(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """Load staging as a stream that stops after its first micro-batch, land the
    newly arrived rows while it is down, and restart it from its checkpoint;
    the posts afterwards with their load times."""
    store = working_store(spark, tables_dir, "stream-restart")
    # Rows that land later go to the store's own folder, which the stream reads too.
    source = [stream_path(tables_dir, "staging"), store.path("staging")]
    checkpoint = new_work_dir(spark, "stream-restart-ckpt")
    S.stream_load(store, source, checkpoint, now, one_batch=True)
    arrived = read_table(spark, tables_dir, "staging_arrivals")
    store.append_staging(arrived.join(store.read("staging").select("staging_id"), "staging_id", "left_anti"))
    S.stream_load(store, source, checkpoint, now)
    return store.read("posts").select("post_id", "ingested_at")


def stream_pages_to_staging(spark: SparkSession, tables_dir: str, now=RUN_TIME,
                            max_files: int | None = None) -> DataFrame:
    """Land result pages as they arrive; the landed records."""
    store = working_store(spark, tables_dir, "stream-pages")
    S.stream_pages(store, stream_path(tables_dir, "result_pages"),
                   read_table(spark, tables_dir, "search_heads"),
                   new_work_dir(spark, "stream-pages-ckpt"), now,
                   read_table(spark, tables_dir, "result_pages").schema, max_files)
    return (spark.read.parquet(store.path("landed"))
            .select("run_id", "shard", "page_no", "position", "post_id_text"))


def stream_watchlist_matches(spark: SparkSession, tables_dir: str,
                             max_files: int | None = None) -> DataFrame:
    """Watchlist (term, post) pairs emitted once each as staging arrives."""
    out = f"{new_work_dir(spark, 'stream-match')}/watch_matches"
    S.stream_matches(spark, stream_path(tables_dir, "staging"),
                     read_table(spark, tables_dir, "watch_terms"), out,
                     new_work_dir(spark, "stream-match-ckpt"), max_files)
    return spark.read.parquet(out).select("term", "post_id")


def stream_trending_tags(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Hourly posts per tag against the day before, kept up as staging arrives."""
    out = new_work_dir(spark, "stream-tags")
    S.stream_tag_posts(spark, stream_path(tables_dir, "staging"), out, new_work_dir(spark, "stream-tags-ckpt"), max_files)
    return S.trending_tags(spark.read.parquet(f"{out}/tag_posts"))
