"""Finds the posts that paged collection lost, and lands them in staging."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.convert import to_id, ts_literal
from postlake.operators import incremental as I
from postlake.operators import search as X
from postlake.plans.common import RUN_TIME, working_store
from postlake.runtime import materialize
from postlake.sources.store import Store
from postlake.sources.tables import read_table


def recover_missed_posts(spark: SparkSession, tables_dir: str, now=RUN_TIME) -> DataFrame:
    """Land what the collection of ``result_pages`` missed; the landed rows."""
    tables = [read_table(spark, tables_dir, t) for t in ("result_pages", "search_heads", "watch_terms")]
    return recover(working_store(spark, tables_dir, "recover"), *tables, now)


def missed_matches(matches: DataFrame, pages: DataFrame, shards: DataFrame) -> DataFrame:
    """``term, post_id, shard, reason`` of the matches in ``shards`` that no
    accepted page of their term holds: ``dropped`` when another page of the term
    does, else ``unreached``. Terms without any page were not collected at all
    and are left out."""
    pages = X.distinct_pages(pages)
    ok = X.accept_pages(X.page_cursors(pages), shards).select("run_id", "term", "shard", "page_no", F.lit(True).alias("accepted"))
    records = X.unpack_pages(pages).select("run_id", "term", "shard", "page_no", to_id(F.col("record.id_str")).alias("post_id"))
    seen = (records.where(F.col("post_id").isNotNull()).join(ok, ["run_id", "term", "shard", "page_no"], "left")
            .groupBy("term", "post_id").agg(F.coalesce(F.max("accepted"), F.lit(False)).alias("accepted")))
    wanted = X.assign_shards(matches, shards).join(pages.select("term").distinct(), "term", "left_semi")
    reason = F.when(F.col("accepted").isNull(), "unreached").otherwise("dropped")
    return (wanted.join(seen, ["term", "post_id"], "left").where(~F.coalesce("accepted", F.lit(False)))
            .select("term", "post_id", "shard", reason.alias("reason")))


def recover(store: Store, pages: DataFrame, heads: DataFrame, terms: DataFrame, now) -> DataFrame:
    """Land one new pending staging row for each missed match, holding the post's
    archived payload; returns ``term, post_id, shard, reason`` of the rows landed.

    Rows are recorded in the store's ``recovered`` table, with their staging ids,
    before they go to staging. A stopped run is completed by the next one, and a
    match that was recovered once is not landed again."""
    staging = store.read("staging")
    archive = materialize(X.archive(staging))
    missed = missed_matches(X.match_watchlist(archive, terms), pages, X.id_shards(heads))
    log = store.path("recovered")
    start = staging.agg(F.max("staging_id")).first()[0] or 0
    try:
        known = store.spark.read.parquet(log)
        missed = missed.join(known.select("term", "post_id"), ["term", "post_id"], "left_anti")
        start = max(start, known.agg(F.max("staging_id")).first()[0] or 0)
    except AnalysisException:  # nothing recovered yet
        pass
    copies = archive.select("post_id", F.col("staging_id").alias("copy"))
    payloads = staging.select(F.col("staging_id").alias("copy"), "payload")
    rows = missed.join(copies, "post_id").join(payloads, "copy").select(
        "term", "post_id", "shard", "reason", "payload", ts_literal(now).alias("ingested_at"),
        F.lit(False).alias("processed_flag"), F.lit(None).cast("timestamp_ntz").alias("processed_at"))
    I.assign_ids(rows, ["term", "post_id"], start=start, name="staging_id").write.mode("append").parquet(log)
    landed = materialize(store.spark.read.parquet(log).join(staging.select("staging_id"), "staging_id", "left_anti"))
    store.append_staging(landed)
    return landed.select("term", "post_id", "shard", "reason")
