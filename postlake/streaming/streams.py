"""Structured Streaming versions of the loads.

The stored tables are the state: each micro-batch is loaded with the same
anti-joins as a batch run inside ``foreachBatch``, so a replayed micro-batch
adds nothing and a restarted query continues from its checkpoint without
loss or duplicates.  No event-time watermark is used: the collector walks
backwards through history, so a copy of any age must still count, and
keeping every key in streaming state would grow without bound.
"""

from __future__ import annotations

import functools

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.functions.convert import fold_tag, seconds, whole_hour
from postlake.operators import incremental as I
from postlake.operators import normalize as N
from postlake.operators import search as X
from postlake.plans import loader as L
from postlake.runtime import broadcast_if_small, materialize
from postlake.schemas import ID, STAGING
from postlake.sources.store import Store, conform

# Copies that arrive longer after posting than this don't count towards trends.
LATE_HOURS = 24


def _files(spark: SparkSession, source: str, schema: T.StructType,
           max_files: int | None) -> DataFrame:
    """Parquet files of ``source`` as a stream."""
    stream = spark.readStream.schema(schema)
    if max_files:
        stream = stream.option("maxFilesPerTrigger", max_files)
    return stream.parquet(source)


def _run(query_builder, checkpoint: str, one_batch: bool = False):
    """Process everything available, then stop; in a single micro-batch on
    request."""
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(once=True) if one_batch else q.trigger(availableNow=True)
    handle = q.start()
    handle.awaitTermination()
    if handle.exception() is not None:
        raise handle.exception()
    return handle


def stream_load(store: Store, source: str | list[str], checkpoint: str, now,
                max_files: int | None = None, one_batch: bool = False) -> None:
    """Load staging files arriving in ``source``, one folder or several, into
    ``store`` continuously; ``one_batch`` stops after the first micro-batch.

    Rows already processed (a processed time on arrival, or a stamp in the
    store) are skipped; each micro-batch is one load at ``now``."""
    sources = [source] if isinstance(source, str) else source
    rows = functools.reduce(DataFrame.unionByName, [_files(store.spark, s, STAGING, max_files) for s in sources])

    def load_micro_batch(batch: DataFrame, epoch_id: int) -> None:
        fresh = batch.where(F.col("processed_at").isNull())
        # Stamps outside the ids of this micro-batch are not read.
        lo, hi = fresh.agg(F.min("staging_id"), F.max("staging_id")).first()
        if lo is None:
            return
        done = I.within(store.read("processed").select("staging_id"), "staging_id", (lo, hi))
        fresh = fresh.join(done, "staging_id", "left_anti")
        L.load(store, L.single_batch(fresh.select("staging_id", "payload"), now))

    _run(rows.writeStream.foreachBatch(load_micro_batch), checkpoint, one_batch)


def stream_pages(store: Store, source: str, heads: DataFrame, checkpoint: str, now,
                 page_schema, max_files: int | None = None) -> None:
    """Land result pages arriving in ``source`` into the store's staging.

    Pages are kept in an ``page_inbox`` table; after each micro-batch the
    acceptance of every (run, shard) it touched is recomputed over the inbox
    (so out-of-order arrival is handled), and records of accepted pages not
    yet landed are landed.  The ``landed`` table records each landed record
    with its staging id before staging is appended, and staging only takes
    landed rows it does not hold yet, so a restart lands nothing twice."""
    spark = store.spark
    inbox = store.path("page_inbox")
    landed = store.path("landed")
    pages = _files(spark, source, page_schema, max_files)
    shards = materialize(X.id_shards(heads))

    def land_micro_batch(batch: DataFrame, epoch_id: int) -> None:
        new_pages = batch.distinct()
        # Only the runs and shards of this batch are looked up in the inbox.
        touched = materialize(new_pages.select("run_id", "shard").distinct())
        have = _read_or_empty(spark, inbox, page_schema)
        fresh = new_pages
        if have is not None:
            have = have.join(touched, ["run_id", "shard"], "left_semi")
            fresh = fresh.exceptAll(have.select(fresh.columns))
        fresh = materialize(fresh)
        fresh.write.mode("append").parquet(inbox)
        # A replayed batch finds its pages in the inbox already, but may not have
        # landed their records, so every page of the batch counts as touched.
        all_pages = (spark.read.schema(page_schema).parquet(inbox)
                     .join(touched, ["run_id", "shard"], "left_semi").distinct())
        # A page counts once all pages before it are there: one that is still to
        # come may be the empty page that ends its shard.
        place = F.dense_rank().over(Window.partitionBy("run_id", "shard").orderBy("page_no"))
        group = all_pages.withColumn("_place", place).where("_place = page_no").drop("_place")
        ok = X.accept_pages(X.page_cursors(group), shards)
        kept = group.join(ok.select("run_id", "shard", "page_no"),
                          ["run_id", "shard", "page_no"], "left_semi")
        recs = X.unpack_pages(kept)
        prior = _read_or_empty(spark, landed, None)
        if prior is not None:
            recs = recs.join(prior.select("run_id", "shard", "page_no", "position"),
                             ["run_id", "shard", "page_no", "position"], "left_anti")
        start = max(store.read("staging").agg(F.max("staging_id")).first()[0] or 0,
                    (prior.agg(F.max("staging_id")).first()[0] or 0) if prior is not None else 0)
        staged = X.stage_records(recs, now)
        numbered = I.assign_ids(staged, ["run_id", "shard", "page_no", "position"], start=start,
                                name="staging_id")
        (numbered.select("run_id", "shard", "page_no", "position", "staging_id", "payload",
                         "ingested_at", "processed_flag", "processed_at",
                         F.col("record.id_str").alias("post_id_text"))
         .write.mode("append").parquet(landed))
        todo = (spark.read.parquet(landed)
                .join(store.read("staging").select("staging_id"), "staging_id", "left_anti"))
        store.append_staging(todo)

    _run(pages.writeStream.foreachBatch(land_micro_batch), checkpoint)


def stream_matches(spark: SparkSession, source: str, terms: DataFrame, out_path: str,
                   checkpoint: str, max_files: int | None = None) -> None:
    """Emit each (term, post_id) pair once as valid staged copies arrive.

    The output table is the state: a pair already written is dropped by an
    anti-join, also when a micro-batch is replayed after a restart."""
    rows = _files(spark, source, STAGING, max_files)
    t = materialize(terms.select("term", "prefix", "symbol"))

    def match_micro_batch(batch: DataFrame, epoch_id: int) -> None:
        flat = N.flatten_wide(batch.select("staging_id", "payload")).where(F.col("valid"))
        posts = flat.select("post_id", "hashtags", "symbols")
        tt = broadcast_if_small(t.select("term", "prefix",
                                         fold_tag(F.col("symbol")).alias("tag_key")))
        pairs = (X.prefixed_tags(posts).join(tt, ["prefix", "tag_key"])
                 .select("term", "post_id").distinct())
        prior = _read_or_empty(spark, out_path, None)
        if prior is not None:
            pairs = pairs.join(prior, ["term", "post_id"], "left_anti")
        conform(pairs, _PAIRS).write.mode("append").parquet(out_path)

    _run(rows.writeStream.foreachBatch(match_micro_batch), checkpoint)


def stream_tag_posts(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                     max_files: int | None = None) -> None:
    """Keep each tag's posts by the hour they were made in, from valid staged
    copies that arrive within ``LATE_HOURS`` of posting. Later copies go to a table
    of their own, ``late``.

    Each row is late or not by its own times alone, so a post dated far ahead can't
    shut others out, as it would by moving a watermark. The output tables are the
    state, and a micro-batch looks only at the days it has posts of."""
    rows = _files(spark, source, STAGING, max_files)
    posts_path, late_path = f"{out_path}/tag_posts", f"{out_path}/late"

    def keep_micro_batch(batch: DataFrame, epoch_id: int) -> None:
        flat = N.flatten_wide(batch.select("staging_id", "payload", "ingested_at"), keep=["ingested_at"]).where("valid")
        late = F.col("ingested_at") > F.col("created_at") + F.make_interval(hours=F.lit(LATE_HOURS))
        flat = materialize(flat.select("staging_id", "post_id", "created_at", "ingested_at", "hashtags", "symbols", late.alias("late")))
        tags = N.tagged_elements(flat.where(~F.col("late")), ["created_at"])
        new = materialize(tags.select(F.to_date("created_at").alias("day"), whole_hour(F.col("created_at")).alias("hour"),
                                      F.col("tag_key").alias("tag"), "post_id").distinct())
        keys = ["day", "hour", "tag", "post_id"]
        prior = _read_or_empty(spark, posts_path, None)
        if prior is not None:
            days = broadcast_if_small(new.select("day").distinct())
            new = new.join(prior.join(days, "day", "left_semi").select(keys), keys, "left_anti")
        new.select(keys).repartition("day", "tag").write.partitionBy("day").mode("append").parquet(posts_path)
        missed = flat.where("late").select("staging_id", "post_id", "created_at", "ingested_at")
        prior = _read_or_empty(spark, late_path, None)
        if prior is not None:
            missed = missed.join(prior.select("staging_id"), "staging_id", "left_anti")
        missed.write.mode("append").parquet(late_path)

    _run(rows.writeStream.foreachBatch(keep_micro_batch), checkpoint)


def trending_tags(tag_posts: DataFrame) -> DataFrame:
    """``hour, tag, posts, posts_before``: posts per hour and tag, and those of the
    24 hours before it."""
    counts = tag_posts.groupBy("hour", "tag").agg(F.count(F.lit(1)).alias("posts"))
    number = (seconds(F.col("hour")) / 3600).cast("long")
    # One row for each hour of a tag, however many posts it has.
    day = Window.partitionBy("tag").orderBy(number).rangeBetween(-24, -1)
    return counts.select("hour", "tag", "posts", F.coalesce(F.sum("posts").over(day), F.lit(0)).alias("posts_before"))


_PAIRS = T.StructType([T.StructField("term", T.StringType(), False),
                       T.StructField("post_id", ID, False)])


def _read_or_empty(spark: SparkSession, path: str, schema):
    """The table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None
