"""Jobs that write: loads, stamps, appends, collection into staging and
layout.  Each takes ``(spark, tables_dir)``, works on a store seeded from
that folder below the shared work folder, and returns what it wrote."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions import json as J
from postlake.functions.convert import ts_literal
from postlake.operators import incremental as I
from postlake.operators import normalize as N
from postlake.operators import search as X
from postlake.plans import loader as L
from postlake.plans.common import (
    RUN_TIME,
    blank_store,
    counts_frame,
    working_store,
)
from postlake.runtime import materialize
from postlake.sources.store import Store, layout_staging as _layout
from postlake.sources.tables import read_table


def load_staged_posts(spark: SparkSession, tables_dir: str, now=RUN_TIME,
                      restamp: bool = False) -> DataFrame:
    """Replay-safe load of all pending staging rows; rows added per table."""
    store = working_store(spark, tables_dir, "load")
    return run_load(store, now, restamp)


def run_load(store: Store, now=RUN_TIME, restamp: bool = False) -> DataFrame:
    """Load the store's pending rows as one batch at ``now``."""
    res = L.load(store, L.single_batch(store.pending(), now), restamp=restamp)
    return counts_frame(store.spark, [(t, res.total(t)) for t in L.TABLE_ORDER])


def load_arrivals(spark: SparkSession, tables_dir: str, now=RUN_TIME,
                  later=RUN_TIME + _dt.timedelta(days=1)) -> DataFrame:
    """Load staging at ``now``, land the newly arrived rows, and load those
    ``later``, giving that time to older copies of their posts as well.
    Returns when every staging row was last processed."""
    store = working_store(spark, tables_dir, "arrivals")
    L.load(store, L.single_batch(store.pending(), now))
    arrived = read_table(spark, tables_dir, "staging_arrivals")
    store.append_staging(arrived.join(store.read("staging").select("staging_id"), "staging_id", "left_anti"))
    L.load(store, L.single_batch(store.pending(), later), restamp=True)
    return store.scan_staging().select("staging_id", "processed_at", "processed_flag")


def rebuild_store(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """Rebuild the five tables from scratch from every staging row,
    processed or not, leaving staging stamps untouched."""
    store = blank_store(spark, "rebuild")
    rows = read_table(spark, tables_dir, "staging").select("staging_id", "payload")
    res = L.load(store, L.single_batch(rows, now), stamp=False)
    return counts_frame(spark, [(t, res.total(t)) for t in L.TABLE_ORDER if t != "processed"])


def backfill_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work off the pending backlog as the daily schedule does: one batch per
    UTC ingest day in day order, each loaded at the midnight after its day.
    Rows added per (day, table), zeros included."""
    store = working_store(spark, tables_dir, "backfill")
    return run_backfill(store)


def run_backfill(store: Store) -> DataFrame:
    spark = store.spark
    batches = L.daily_batches(store.pending())
    days = [r[0] for r in batches.select("_batch").distinct().collect()]
    res = L.load(store, batches)
    rows = [(_dt.date(1970, 1, 1) + _dt.timedelta(days=int(b)), t, res.rows.get((b, t), 0))
            for b in sorted(days) for t in L.TABLE_ORDER]
    return spark.createDataFrame(rows, "day date, table_name string, rows_added bigint")


def reject_bad_rows(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """Run the load and return the rows it quarantined, with reasons."""
    store = working_store(spark, tables_dir, "rejects")
    L.load(store, L.single_batch(store.pending(), now))
    return store.read("rejects")


def mark_processed(spark: SparkSession, tables_dir: str, now=RUN_TIME,
                   restamp: bool = False) -> DataFrame:
    """Stamp every pending row processed at ``now`` (and, with ``restamp``,
    older copies of the batch's valid posts); the stamps are persisted."""
    store = working_store(spark, tables_dir, "stamps")
    batch = materialize(store.pending().select("staging_id", *(["payload"] if restamp else [])))
    stamped = batch.select("staging_id")
    if restamp:
        valid = N.flatten_wide(batch).where(F.col("valid")).select("post_id").distinct()
        stamped = stamped.unionByName(I.restamp_targets(store.scan_staging(), valid))
    store.stamp(stamped.distinct(), now)
    return store.scan_staging().select("staging_id", "processed_at", "processed_flag")


def append_table(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """Insert-select the batch's new users onto the users table's full
    schema and return the table after the append."""
    store = working_store(spark, tables_dir, "append")
    flat = N.flatten_wide(store.pending().select("staging_id", "payload"))
    surv = N.dedupe_posts(flat.where(F.col("valid")))
    new = materialize(I.new_users(N.dedupe_users(surv), store.read("users"), now)
                      .select("user_id", "user_name", "screen_name", "profile_image_url",
                              "verified", "ingested_at"))
    store.append("users", new)
    return store.read("users").select("user_id", "user_name", "created_at", "ingested_at",
                                      "updated_at")


def _next_staging_id(store: Store) -> int:
    return store.read("staging").agg(F.max("staging_id")).first()[0] or 0


def land_records(store: Store, records: DataFrame, order: list[str], now) -> DataFrame:
    """Stage records (``record`` struct plus ``order`` columns) as new pending
    rows with staging ids after the largest stored one, in ``order``; append
    them and return them with their ids."""
    staged = X.stage_records(records, now)
    numbered = I.assign_ids(staged, order, start=_next_staging_id(store), name="staging_id")
    store.append_staging(numbered)
    return numbered


def append_staging(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """Append every record of every result page to staging; return staging."""
    store = working_store(spark, tables_dir, "stage")
    recs = X.unpack_pages(X.distinct_pages(read_table(spark, tables_dir, "result_pages")))
    land_records(store, recs, ["run_id", "shard", "page_no", "position"], now)
    st = store.scan_staging()
    return st.select("staging_id",
                     J.json_scalar(J.parse_payload("payload"), "$.id_str", "payload").alias("post_id_text"),
                     "ingested_at", "processed_at")


def accepted_records(pages: DataFrame, heads: DataFrame) -> DataFrame:
    """Records of accepted pages (shards from the search heads)."""
    pages = X.distinct_pages(pages)
    ok = X.accept_pages(X.page_cursors(pages), X.id_shards(heads))
    kept = pages.join(ok.select("run_id", "shard", "page_no"), ["run_id", "shard", "page_no"],
                      "left_semi")
    return X.unpack_pages(kept)


def collect_pages_to_staging(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """Land the records of accepted result pages as new pending rows."""
    store = working_store(spark, tables_dir, "collect")
    recs = accepted_records(read_table(spark, tables_dir, "result_pages"),
                            read_table(spark, tables_dir, "search_heads"))
    landed = land_records(store, recs, ["run_id", "shard", "page_no", "position"], now)
    return landed.select("run_id", "shard", "page_no", "position", "staging_id",
                         F.col("record.id_str").alias("post_id_text"), "ingested_at")


def collect_from_archive(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """The whole collection run against the archive: every term and shard
    searched, each match landed as a new pending staging row holding the
    post's archived payload."""
    store = working_store(spark, tables_dir, "archive")
    st = read_table(spark, tables_dir, "staging")
    posts = X.archive(st)
    m = X.match_watchlist(posts, read_table(spark, tables_dir, "watch_terms"))
    hits = X.assign_shards(m, X.id_shards(read_table(spark, tables_dir, "search_heads")))
    payloads = (hits.join(posts.select("post_id", "staging_id"), "post_id")
                .join(st.select("staging_id", "payload"), "staging_id")
                .select("term", "shard", "post_id", "payload",
                        ts_literal(now).alias("ingested_at"),
                        F.lit(False).alias("processed_flag"),
                        F.lit(None).cast("timestamp_ntz").alias("processed_at")))
    numbered = I.assign_ids(payloads, ["term", "post_id"], start=_next_staging_id(store),
                            name="staging_id")
    store.append_staging(numbered)
    return numbered.select("term", "shard", "post_id", "ingested_at")


def layout_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite staging partitioned by ingest date, ordered by post key within
    each file, and read it back."""
    store = working_store(spark, tables_dir, "layout")
    path = store.path("staging_by_day")
    _layout(store.scan_staging(), path)
    return (spark.read.parquet(path)
            .select("staging_id", "ingest_date", "post_id", "processed_at"))


def assign_ids(spark: SparkSession, tables_dir: str, start: int = 0) -> DataFrame:
    """Surrogate row ids for the stored posts in post id order."""
    posts = read_table(spark, tables_dir, "posts").select("post_id")
    return I.assign_ids(posts, ["post_id"], start=start).select("post_id", "row_id")


def project_wide_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts with their entities inline, numbered by post id."""
    wide = N.project_wide_posts(read_table(spark, tables_dir, "posts"),
                                read_table(spark, tables_dir, "post_tags"),
                                read_table(spark, tables_dir, "post_urls"),
                                read_table(spark, tables_dir, "post_mentions"))
    return I.assign_ids(wide, ["post_id"]).select(
        "row_id", "post_id", "user_id", "created_at", "text", "hashtags", "symbols",
        "mentions", "urls")
