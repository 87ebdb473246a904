"""How stored posts and their tags hang together: threads of quotes, and tags
that occur on the same posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.convert import fold_tag
from postlake.runtime import materialize


def quote_threads(posts: DataFrame) -> DataFrame:
    """Each post with the post that began its thread of quotes, its distance
    from it and the thread's size: ``post_id, root_post_id, depth,
    thread_posts``.

    A post that quotes none, or one that is not stored, begins a thread.  Posts
    whose quotes run in a circle have no beginning and get nulls.  Every round
    doubles how far each post looks back, so a chain of a million quotes takes
    twenty rounds."""
    ids = posts.select("post_id")
    state = materialize(posts.select("post_id", F.col("quoted_post_id").alias("at"), F.lit(1).cast("bigint").alias("depth"))
                        .join(ids.withColumnRenamed("post_id", "at"), "at", "left_semi"))
    left = state.count()
    while True:
        ahead = state.select(F.col("post_id").alias("at"), F.col("at").alias("next"), F.col("depth").alias("more"))
        step = materialize(state.join(ahead, "at", "left"))
        going = step.where(F.col("next").isNotNull()).count()
        # A chain has a post at every distance from its root, so when a round
        # finishes none, those still on their way go in circles.
        if going in (0, left):
            break
        left = going
        state = step.select("post_id", F.coalesce("next", "at").alias("at"),
                            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
    ended = F.col("next").isNull()
    quoting = step.select("post_id", F.when(ended, F.col("at")).alias("root_post_id"),
                          F.when(ended, F.col("depth")).cast("int").alias("depth"))
    begun = ids.join(quoting, "post_id", "left_anti").select(
        "post_id", F.col("post_id").alias("root_post_id"), F.lit(0).alias("depth"))
    traced = begun.unionByName(quoting)
    sizes = (traced.where(F.col("root_post_id").isNotNull())
             .groupBy("root_post_id").agg(F.count(F.lit(1)).alias("thread_posts")))
    return (traced.join(sizes, "root_post_id", "left")
            .select("post_id", "root_post_id", "depth", "thread_posts"))


def related_tags(post_tags: DataFrame) -> DataFrame:
    """Pairs of different tags on the same posts: ``tag_a, tag_b``, the number
    of ``posts`` with both, and ``lift``, which is above 1 when they meet more
    often than by chance.  Spellings that fold alike are one tag."""
    tags = post_tags.select("post_id", fold_tag(F.col("tag")).alias("tag")).distinct()
    total = tags.select("post_id").distinct().count()
    a = tags.withColumnRenamed("tag", "tag_a")
    b = tags.withColumnRenamed("tag", "tag_b")
    pairs = (a.join(b, "post_id").where(F.col("tag_a") < F.col("tag_b"))
             .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts")))
    uses = tags.groupBy("tag").agg(F.count(F.lit(1)).cast("double").alias("n"))
    return (pairs.join(uses.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a")), "tag_a")
            .join(uses.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b")), "tag_b")
            .select("tag_a", "tag_b", "posts",
                    (F.col("posts") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b"))).alias("lift")))
