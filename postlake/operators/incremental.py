"""Insert-if-absent against stored tables, processed stamps and surrogate ids.

Stored tables grow without bound while a batch stays small, so every
anti-join first narrows the stored side to the batch's id range: the range
predicate reaches the Parquet scan and skips row groups, and AQE can then
turn the join into a broadcast of whatever is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.convert import fold_tag
from postlake.operators import normalize as N


def within(existing: DataFrame, key: str, bounds: tuple | None) -> DataFrame:
    """Stored rows whose ``key`` lies in ``bounds`` (all rows when None)."""
    if bounds is None:
        return existing
    lo, hi = bounds
    return existing.where(F.col(key).between(F.lit(lo).cast(existing.schema[key].dataType),
                                             F.lit(hi).cast(existing.schema[key].dataType)))


def insert_if_absent(new: DataFrame, existing: DataFrame, keys: list[str],
                     bounds: tuple | None = None) -> DataFrame:
    """Rows of ``new`` whose ``keys`` are not stored in ``existing``.

    Rows with a NULL key are removed first, since an anti-join would keep
    them.  ``bounds`` limits the stored side to the batch's range of the
    first key."""
    for k in keys:
        new = new.where(F.col(k).isNotNull())
    stored = within(existing.select(*keys), keys[0], bounds)
    return new.join(stored, keys, "left_anti")


def new_users(users: DataFrame, stored: DataFrame, now, bounds=None) -> DataFrame:
    """Projected authors whose ``user_id`` is not stored; stored users are
    never changed."""
    return insert_if_absent(N.project_users(users, now), stored, ["user_id"], bounds)


def new_posts(survivors: DataFrame, stored: DataFrame, now, bounds=None) -> DataFrame:
    """Projected surviving posts whose ``post_id`` is not stored; counts of
    stored posts are never refreshed."""
    return insert_if_absent(N.project_posts(survivors, now), stored, ["post_id"], bounds)


def new_urls(survivors: DataFrame, stored: DataFrame, bounds=None,
             first: list[str] | None = None) -> DataFrame:
    """One row per new (post_id, url), exact comparison, with the binary
    minimum of its non-null expansions. With ``first`` columns, such as the batch,
    each key comes from its rows with the smallest values there."""
    first = first or []
    urls = (N.explode_urls(survivors, first).groupBy(*first, "post_id", "url")
            .agg(F.min("expanded_url").alias("expanded_url")))
    if first:
        urls = N.earliest(urls, ["post_id", "url"], first, ["expanded_url"])
    return insert_if_absent(urls, stored, ["post_id", "url"], bounds)


def _folded_stored(stored: DataFrame, bounds) -> DataFrame:
    return within(stored.select("post_id", fold_tag(F.col("tag")).alias("tag_key")),
                  "post_id", bounds)


def new_tags(tags: DataFrame, stored: DataFrame, bounds=None) -> DataFrame:
    """Tags, at most one per post and folded text, that the post does not have
    stored yet by folded text."""
    return (tags.withColumn("tag_key", fold_tag(F.col("tag")))
            .join(_folded_stored(stored, bounds), ["post_id", "tag_key"], "left_anti").drop("tag_key"))


def _one_spelling(tags: DataFrame) -> DataFrame:
    """The binary minimum among each tag's spellings on a post."""
    keyed = tags.withColumn("tag_key", fold_tag(F.col("tag")))
    return N.earliest(keyed, ["post_id", "tag_key"], [], ["tag"]).select("post_id", "tag")


def new_hashtags(survivors: DataFrame, stored: DataFrame, bounds=None) -> DataFrame:
    """Hashtags a post does not have yet by folded text, spelled by the
    binary minimum of the batch spellings."""
    return new_tags(_one_spelling(N.explode_hashtags(survivors)), stored, bounds)


def new_symbols(survivors: DataFrame, stored: DataFrame, hashtags_added: DataFrame,
                bounds=None) -> DataFrame:
    """Ticker symbols not yet a tag of their post, counting stored tags and
    the hashtags just added, by folded text."""
    have = stored.select("post_id", "tag")
    have = within(have, "post_id", bounds).unionByName(hashtags_added.select("post_id", "tag"))
    return new_tags(_one_spelling(N.explode_symbols(survivors)), have)


def new_mentions(survivors: DataFrame, stored: DataFrame, bounds=None,
                 first: list[str] | None = None) -> DataFrame:
    """Distinct mention edges not stored yet; self-mentions and unknown
    targets are kept. ``first`` as in :func:`new_urls`."""
    keys = ["post_id", "source_user_id", "target_user_id"]
    edges = N.earliest(N.explode_mentions(survivors, first), keys, first or [], [])
    return insert_if_absent(edges, stored, keys, bounds)


def restamp_targets(staging: DataFrame, posts: DataFrame,
                    carry: list[str] | None = None) -> DataFrame:
    """Already processed staging rows whose post is in ``posts`` (one row per
    post), with the columns ``carry`` of that row."""
    # A generator keeps the test for null apart from the key, which may have to be
    # parsed from the payload and would be for each of them.
    keyed = staging.where(F.col("processed_at").isNotNull()).select("staging_id", F.inline(F.array(F.struct("post_id"))))
    return (keyed.where(F.col("post_id").isNotNull()).join(posts, "post_id")
            .select("staging_id", *(carry or [])))


def assign_ids(df: DataFrame, order_by: list[str], start: int = 0,
               name: str = "row_id", num_partitions: int | None = None) -> DataFrame:
    """Unique ids ``start + 1, start + 2, ...`` without gaps, in the order of
    ``order_by`` (which should be unique).

    Never a global window: rows are range-partitioned and sorted, the
    partitioned data is checkpointed so that recomputation cannot move rows,
    each partition's row count is collected (one number per partition) and
    turned into offsets, and each row adds its position within the
    partition."""
    from postlake.runtime import materialize

    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    counts = sorted(ranged.groupBy("_pid").count().collect())
    offsets, acc = [], start
    for pid, c in counts:
        offsets.append((pid, acc))
        acc += c
    # One row per partition.
    offsets = F.broadcast(spark.createDataFrame(offsets, "_pid int, _offset bigint"))
    first_pos = F.shiftleft(F.col("_pid").cast("bigint"), 33)
    rid = F.col("_offset") + (F.col("_pos") - first_pos) + F.lit(1)
    return (ranged.join(offsets, "_pid").withColumn(name, rid.cast("bigint"))
            .drop("_pid", "_pos", "_offset"))
