"""Watchlist search over the staged archive, id shards, day windows and
result pages.

The collector's remote search is restated as table operations: a term
``#x`` matches a post whose hashtags hold ``x`` and ``$x`` one whose symbols
hold ``x``, as whole values compared by folded text (no patterns, since
symbols hold dots).  Small parameter tables (terms, shards, day windows) are
broadcast only after their size is checked.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.convert import (
    cursor_max_id,
    day_query,
    fold_tag,
    to_id,
    ts_literal,
)
from postlake.operators import normalize as N
from postlake.runtime import broadcast_if_small

# Oldest post id the collector searches back to (about 2015-12-30).
FLOOR_ID = 683072231455375360
# Id shards per term.
SHARDS = 10
PREFIXES = ["#", "$"]


def archive(staging: DataFrame) -> DataFrame:
    """Every valid staging row, processed or not, one per post: the copy
    with the lowest ``staging_id``, with its hashtags and symbols."""
    flat = N.flatten_wide(staging.select("staging_id", "payload")).where(F.col("valid"))
    return N.dedupe_posts(flat.select("staging_id", "post_id", "user_id", "created_at",
                                      "hashtags", "symbols"))


def prefixed_tags(posts: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """(post_id, prefix, tag_key) per hashtag (``#``) and symbol (``$``),
    with the ``carry`` columns of the post."""
    carry = carry or []
    both = F.concat(
        F.transform("hashtags", lambda t: F.struct(F.lit("#").alias("prefix"), t.alias("tag"))),
        F.transform("symbols", lambda t: F.struct(F.lit("$").alias("prefix"), t.alias("tag"))))
    return (posts.select("post_id", *carry, F.inline(both))
            .select("post_id", *carry, "prefix", fold_tag(F.col("tag")).alias("tag_key")))


def search_posts(posts: DataFrame, term: str, lo=None, hi=None) -> DataFrame:
    """Archived posts matching one term within optional id bounds (lo
    exclusive, hi inclusive): post_id, user_id, created_at."""
    prefix, symbol = term[0], term[1:]
    cond = F.exists("hashtags" if prefix == "#" else "symbols",
                    lambda t: fold_tag(t) == fold_tag(F.lit(symbol)))
    out = posts.where(cond)
    if lo is not None:
        out = out.where(F.col("post_id") > F.lit(str(lo)).cast("decimal(20,0)"))
    if hi is not None:
        out = out.where(F.col("post_id") <= F.lit(str(hi)).cast("decimal(20,0)"))
    return out.select("post_id", "user_id", "created_at")


def watchlist_terms(watch_terms: DataFrame) -> DataFrame:
    """Every distinct symbol crossed with the prefixes ``#`` and ``$``."""
    symbols = watch_terms.select("symbol").distinct()
    prefixes = watch_terms.sparkSession.createDataFrame([(p,) for p in PREFIXES], "prefix string")
    return (symbols.crossJoin(F.broadcast(prefixes))
            .select(F.concat("prefix", "symbol").alias("term"), "prefix", "symbol"))


def match_watchlist(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per (term, post) matched: term, post_id, user_id, created_at.

    The term table is broadcast (size checked) so the archive is never
    shuffled by term, which would put a dominant symbol on one task.  The
    author and time ride along with each tag, so no join back to the posts
    is needed; the final distinct hashes on (term, post_id)."""
    t = broadcast_if_small(terms.select("term", "prefix",
                                        fold_tag(F.col("symbol")).alias("tag_key")))
    tags = prefixed_tags(posts, ["user_id", "created_at"])
    return (tags.join(t, ["prefix", "tag_key"])
            .select("term", "post_id", "user_id", "created_at")
            .dropDuplicates(["term", "post_id"]))


def newest_ids(heads: DataFrame) -> DataFrame:
    """term, cursor, newest_id from each search cursor."""
    return heads.select("term", "cursor", cursor_max_id(F.col("cursor")).alias("newest_id"))


def id_shards(heads: DataFrame, floor_id: int = FLOOR_ID, n: int = SHARDS) -> DataFrame:
    """Each term's span (floor, newest] cut into ``n`` equal descending
    shards (lo, hi]; the last reaches down to the floor.  Exact decimal
    arithmetic throughout.  Terms without a usable cursor give none."""
    if n < 1:
        raise ValueError("n must be at least 1")
    floor = F.lit(str(floor_id)).cast("decimal(20,0)")
    newest = cursor_max_id(F.col("cursor"))
    spans = (heads.select("term", newest.alias("max_id"))
             .where(F.col("max_id") > floor)
             .withColumn("_width", F.floor((F.col("max_id") - floor) / F.lit(n))
                         .cast("decimal(20,0)")))
    hi = (F.col("max_id") - F.col("shard") * F.col("_width")).cast("decimal(20,0)")
    lo = F.when(F.col("shard") == n - 1, floor).otherwise(hi - F.col("_width")).cast("decimal(20,0)")
    return (spans.select("term", "max_id", "_width",
                         F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("shard"))
            .select("term", "shard", lo.alias("lo"), hi.alias("hi"), "max_id"))


def assign_shards(matches: DataFrame, shards: DataFrame) -> DataFrame:
    """Each match labelled with the shard of its term holding it
    (lo < post_id <= hi); matches outside every shard are dropped."""
    s = broadcast_if_small(shards.select("term", "shard", "lo", "hi"))
    return (matches.join(s, (matches["term"] == s["term"]) & (matches["post_id"] > s["lo"])
                         & (matches["post_id"] <= s["hi"]))
            .select(matches["term"], "post_id", "shard"))


def shard_coverage(matches: DataFrame, shards: DataFrame) -> DataFrame:
    """Matches per shard, empty shards included."""
    counts = assign_shards(matches, shards).groupBy("term", "shard").count()
    return (shards.join(counts, ["term", "shard"], "left")
            .select("term", "shard", "lo", "hi",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n_posts")))


def date_spine(ranges: DataFrame) -> DataFrame:
    """Collection days per term: start < day <= end, each (term, day) once,
    with the window [since, until) = [day - 1, day)."""
    days = F.when(F.col("end_date") > F.col("start_date"),
                  F.sequence(F.col("end_date"), F.date_add("start_date", 1),
                             F.expr("INTERVAL -1 DAY")))
    return (ranges.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
            .select("term", F.explode(days).alias("day"))
            .distinct()
            .select("term", "day", F.date_sub("day", 1).alias("since"), F.col("day").alias("until")))


def day_windows(ranges: DataFrame) -> DataFrame:
    """Day windows with their search text."""
    return (date_spine(ranges)
            .withColumn("query", day_query(F.col("term"), F.col("since"), F.col("until"))))


def match_day_windows(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Matches whose post time falls in a window of their term:
    term, day, query, post_id.  Windows are joined on (term, day), the day a
    post time belongs to being the day after its date."""
    w = broadcast_if_small(windows.select("term", "day", "query"))
    m = matches.select("term", "post_id",
                       F.date_add(F.to_date("created_at"), 1).alias("day"))
    return m.join(w, ["term", "day"]).select("term", "day", "query", "post_id")


# -- result pages -------------------------------------------------------------

def distinct_pages(pages: DataFrame) -> DataFrame:
    """Result pages with rows repeated in all columns counted once."""
    return pages.distinct()


def page_cursors(pages: DataFrame) -> DataFrame:
    """First id, last id (by array position) and size of every page."""
    first = F.get(F.col("records"), 0)
    last = F.get(F.col("records"), F.size("records") - 1)
    return pages.select("run_id", "term", "shard", "page_no",
                        to_id(first["id_str"]).alias("first_id"),
                        to_id(last["id_str"]).alias("last_id"),
                        F.size("records").cast("int").alias("n_records"))


def accept_pages(cursors: DataFrame, shards: DataFrame) -> DataFrame:
    """Per (run_id, shard), pages in page order up to the first page that is
    empty or whose last id is outside (lo, max_id]; that page and all after
    it are dropped.  Pages of terms without shards are dropped."""
    s = broadcast_if_small(shards.select("term", "shard", "lo", "max_id"))
    ok = ((F.col("n_records") > 0) & (F.col("last_id") > F.col("lo"))
          & (F.col("last_id") <= F.col("max_id")))
    w = (Window.partitionBy("run_id", "shard").orderBy("page_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (cursors.join(s, ["term", "shard"])
            .withColumn("_ok", F.coalesce(ok, F.lit(False)))
            .withColumn("_run_ok", F.bool_and("_ok").over(w))
            .where("_run_ok")
            .select("run_id", "term", "shard", "page_no", "n_records", "last_id"))


def unpack_pages(pages: DataFrame) -> DataFrame:
    """One row per non-null record with its position in the page."""
    return (pages.select("run_id", "term", "shard", "page_no",
                         F.posexplode("records").alias("position", "record"))
            .where(F.col("record").isNotNull()))


def stage_records(records: DataFrame, now: _dt.datetime | str) -> DataFrame:
    """Each unpacked record as a pending staging row: the record as one JSON
    object with null fields kept, one ingest time for the run."""
    return records.select(
        "*",
        F.to_json("record", {"ignoreNullFields": "false"}).alias("payload"),
        ts_literal(now).alias("ingested_at"),
        F.lit(False).alias("processed_flag"),
        F.lit(None).cast("timestamp_ntz").alias("processed_at"),
    )
