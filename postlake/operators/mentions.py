"""Who gets attention, and who mentions whom in circles, from the edges of
``post_mentions``. Users are all that occur on either end of an edge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.runtime import materialize

# Chance that a reader follows a mention instead of turning to any user.
FOLLOW = 0.85
# Steps of the walk between two looks at how much is still missing.
STRIDE = 6


def users(mentions: DataFrame) -> DataFrame:
    ends = F.explode(F.array("source_user_id", "target_user_id"))
    return mentions.select(ends.alias("user_id")).where(F.col("user_id").isNotNull()).distinct()


def _depth(n: int, follow: float) -> int:
    """A number K such that walks weighted by their number of steps count at most
    K times as much at any user as walks counted once (see ``rank``): beyond K - 1
    steps, all walks of all ``n`` users together weigh less than one."""
    k = 0
    while n * follow ** k * ((k + 1) / (1 - follow) + follow / (1 - follow) ** 2) > 1:
        k += 1
    return k + 1


def rank(mentions: DataFrame, follow: float = FOLLOW, error: float = 1e-4) -> DataFrame:
    """``user_id, rank, mentioned_by``: the share of time that a random reader
    spends at each user, and how many others mention the user.

    The reader follows one of the user's mentions with the chance ``follow``, in
    proportion to the number of posts with it, and otherwise (or where there is none)
    turns to any user. That share is in proportion to the weight of all walks that
    end at the user, where a walk weighs ``follow`` for each step. Walks are added up
    by length. With c the weight of those of the last length, and z that of all so
    far, what is missing is at most max(c / z) * K of the whole, and at most the sum
    of c times follow / (1 - follow); the sum ends when either is below ``error``."""
    everyone = materialize(users(mentions))
    n = everyone.count()
    posts = (mentions.where("source_user_id <> target_user_id").select("post_id", "source_user_id", "target_user_id").distinct()
             .groupBy("source_user_id", "target_user_id").agg(F.count(F.lit(1)).alias("posts")))
    posts = materialize(posts)
    out = posts.groupBy("source_user_id").agg(F.sum("posts").alias("all_posts"))
    links = materialize(posts.join(out, "source_user_id").select(
        F.col("source_user_id").alias("user_id"), F.col("target_user_id").alias("to"),
        (F.lit(follow) * F.col("posts") / F.col("all_posts")).alias("share")))

    state = everyone.select("user_id", F.lit(1.0).alias("last"), F.lit(1.0).alias("total"))
    depth = _depth(n, follow)
    while True:
        for _ in range(STRIDE):
            # A much-mentioned user's walks are added up before they travel.
            moved = links.join(state.where("last > 0"), "user_id").select(
                F.col("to").alias("user_id"), (F.col("share") * F.col("last")).alias("last"))
            state = (moved.select("user_id", "last", F.col("last").alias("total"))
                     .unionAll(state.select("user_id", F.lit(0.0), "total"))
                     .groupBy("user_id").agg(F.sum("last").alias("last"), F.sum("total").alias("total")))
        state = materialize(state)
        share, rest, whole = state.agg(F.max(F.col("last") / F.col("total")), F.sum("last"), F.sum("total")).first()
        if whole is None or min(share * depth, rest * follow / (1 - follow)) < error / 2:
            break
    by = posts.groupBy(F.col("target_user_id").alias("user_id")).agg(F.count(F.lit(1)).alias("mentioned_by"))
    return (state.join(by, "user_id", "left")
            .select("user_id", (F.col("total") / F.lit(whole)).alias("rank"), F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by")))


def triangles(mentions: DataFrame) -> DataFrame:
    """``user_id, neighbours, triangles, closed_share``: users linked to each user by
    a mention either way, pairs of them that are linked too, and the share of such
    pairs among all.

    Each link points to the user with more neighbours, so nobody points to more
    users than the square root of twice the number of links. A triangle is found once,
    at its link between the two smaller users, as a user that both point to."""
    ends = F.sort_array(F.array("source_user_id", "target_user_id"))
    links = materialize(mentions.where("source_user_id <> target_user_id").select(ends[0].alias("a"), ends[1].alias("b")).distinct())
    degrees = materialize(links.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id")
                          .agg(F.count(F.lit(1)).alias("neighbours")))
    size = degrees.select(F.col("user_id"), F.struct("neighbours", "user_id").alias("size"))
    sized = (links.join(size.toDF("a", "size_a"), "a").join(size.toDF("b", "size_b"), "b"))
    small = F.col("size_a") < F.col("size_b")
    directed = materialize(sized.select(F.when(small, F.col("a")).otherwise(F.col("b")).alias("low"),
                                        F.when(small, F.col("b")).otherwise(F.col("a")).alias("high")))
    pointed = directed.groupBy("low").agg(F.collect_list("high").alias("to"))
    both = (directed.join(pointed, "low").join(pointed.toDF("high", "to_high"), "high")
            .select("low", "high", F.array_intersect("to", "to_high").alias("third")).where(F.size("third") > 0))
    found = F.size("third").cast("long")

    def corner(user: Column, n: Column) -> Column:
        return F.struct(user.alias("user_id"), n.alias("n"))

    corners = F.concat(F.array(corner(F.col("low"), found), corner(F.col("high"), found)),
                       F.transform("third", lambda u: corner(u, F.lit(1).cast("long"))))
    counts = both.select(F.inline(corners)).groupBy("user_id").agg(F.sum("n").alias("triangles"))
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return (users(mentions).join(degrees, "user_id", "left").join(counts, "user_id", "left")
            .select("user_id", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("triangles", F.lit(0)).alias("triangles"))
            .withColumn("closed_share", F.when(F.col("neighbours") > 1, F.col("triangles") / pairs)))
