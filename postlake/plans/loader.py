"""The replay-safe load of staging into the five tables.

One call loads one or more *batches* of staging rows.  Each batch is what a
single run of the daily load would see, tagged by an orderable ``_batch``
value and stamped with its own ``_now``.  Batches behave as if loaded one
after another, each against the tables as the earlier ones left them:

* among a batch's valid rows one copy per post survives, the lowest
  ``staging_id``;
* a post, user, tag, URL or mention key is added by the earliest batch that
  carries it, with that batch's values, unless it is already stored;
* stored rows never change, and every batch row is stamped processed.

Because a later batch only adds keys nobody stored, this is computed in one
set-based pass (a minimum over ``(_batch, ...)`` per key) instead of a loop of
loads.  Every append is an anti-join against the stored table and the
processed stamps are written last, so a run that stops part-way is completed
by running it again, and replaying a loaded batch adds nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postlake.functions.convert import ts_literal
from postlake.operators import incremental as I
from postlake.operators import normalize as N
from postlake.operators import quality as Q
from postlake.runtime import materialize
from postlake.sources.store import Store

TABLE_ORDER = ["users", "posts", "post_tags", "post_urls", "post_mentions", "rejects",
               "processed"]


def single_batch(rows: DataFrame, now: _dt.datetime | str) -> DataFrame:
    """Tag every row as one batch loaded at ``now``."""
    return rows.withColumn("_batch", F.lit(0).cast("bigint")).withColumn("_now", ts_literal(now))


def daily_batches(rows: DataFrame) -> DataFrame:
    """One batch per UTC ingest day, loaded at the midnight after it."""
    day = F.to_date("ingested_at")
    return (rows.withColumn("_batch", F.unix_date(day).cast("bigint"))
            .withColumn("_now", F.date_add(day, 1).cast("timestamp_ntz")))


class LoadResult:
    """Rows added per batch and table."""

    def __init__(self):
        self.rows: dict[tuple[int, str], int] = {}

    def add(self, table: str, counts: list) -> None:
        for batch, n in counts:
            self.rows[(batch, table)] = self.rows.get((batch, table), 0) + n

    def total(self, table: str) -> int:
        return sum(n for (b, t), n in self.rows.items() if t == table)


def _append_counted(store: Store, table: str, rows: DataFrame, result: LoadResult,
                    days: list[int]) -> None:
    """Append new rows, counted per batch as they are written."""
    seen = Observation()
    store.append(table, rows.observe(seen, *[F.count_if(F.col("_batch") == d).alias(f"batch {d}") for d in days]))
    counts = seen.get
    result.add(table, [(d, counts[f"batch {d}"]) for d in days if counts[f"batch {d}"]])


def load(store: Store, batches: DataFrame, restamp: bool = False, on_error: str = "reject",
         stamp: bool = True) -> LoadResult:
    """Load tagged staging rows (``staging_id``, ``payload``, ``_batch``,
    ``_now``) into ``store``.

    ``on_error="fail"`` raises before any write when a row is invalid;
    ``restamp`` also stamps older processed copies of the batch's valid
    posts; ``stamp=False`` leaves the processed log untouched."""
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    result = LoadResult()
    # The batch is fixed once: later steps read this snapshot, not staging.
    flat = materialize(N.flatten_wide(batches.select("staging_id", "payload", "_batch", "_now"),
                                      keep=["_batch", "_now"]))
    # Batches are days, or a single one.
    days = [r[0] for r in flat.select("_batch").distinct().collect()]
    if not days:
        return result
    if on_error == "fail" and not flat.where(~F.col("valid")).isEmpty():
        raise ValueError("invalid staging rows in batch")
    valid = flat.where(F.col("valid"))
    survivors = materialize(N.dedupe_posts(valid, within=["_batch"]))
    b = survivors.agg(F.min("post_id"), F.max("post_id"), F.min("user_id"),
                      F.max("user_id")).first()
    bounds = None if b[0] is None else (b[0], b[1])
    ubounds = None if b[2] is None else (b[2], b[3])

    # Users: per author the earliest batch, then that batch's lowest staging id.
    authors = N.dedupe_users(survivors.select("_batch", "_now", "staging_id", "user_id",
                                              "user_name", "screen_name",
                                              "profile_image_url", "verified"),
                             order=["_batch", "_now"])
    users = I.insert_if_absent(
        N.project_users(authors, F.col("_now")),
        store.read("users"), ["user_id"], ubounds)
    _append_counted(store, "users", users, result, days)

    # Posts: the earliest batch's survivor.
    first = N.earliest(survivors, ["post_id"], ["_batch"], [c for c in survivors.columns if c not in ("post_id", "_batch")])
    posts = I.insert_if_absent(
        N.project_posts(first, F.col("_now")), store.read("posts"), ["post_id"], bounds)
    _append_counted(store, "posts", posts, result, days)

    # Children: each key is added by the earliest batch that carries it.
    tags = I.new_tags(N.union_tags(survivors, ["_batch"]), store.read("post_tags"), bounds)
    _append_counted(store, "post_tags", tags, result, days)
    urls = I.new_urls(survivors, store.read("post_urls"), bounds, ["_batch"])
    _append_counted(store, "post_urls", urls, result, days)
    mentions = I.new_mentions(survivors, store.read("post_mentions"), bounds, ["_batch"])
    _append_counted(store, "post_mentions", mentions, result, days)

    # Rejects: invalid rows and bad children of survivors, keyed by
    # (staging_id, reason) so a rerun adds nothing.
    rejects = (flat.where(~F.col("valid"))
               .select("staging_id", F.lit("row").alias("reason"), "_batch", "_now")
               .unionByName(Q.child_rejects(survivors, carry=["_batch", "_now"]))
               .withColumnRenamed("_now", "rejected_at"))
    rejects = rejects.join(store.read("rejects").select("staging_id", "reason"),
                           ["staging_id", "reason"], "left_anti")
    _append_counted(store, "rejects", rejects, result, days)

    if stamp:
        stamps = flat.select("staging_id", "_batch", F.col("_now").alias("processed_at"))
        if restamp:
            # An older copy takes the time of the last batch that has its post.
            last = (valid.groupBy("post_id").agg(F.max(F.struct("_batch", "_now")).alias("_l"))
                    .select("post_id", "_l._batch", F.col("_l._now").alias("_time")))
            old = I.restamp_targets(store.scan_staging(), last, ["_batch", "_time"])
            stamps = stamps.unionByName(old.withColumnRenamed("_time", "processed_at"))
        stamps = stamps.dropDuplicates(["staging_id"]).select("staging_id", "processed_at", "_batch")
        _append_counted(store, "processed", store.numbered_stamps(stamps), result, days)
    return result
