"""What repeated captures tell about posts and authors over time: their newest
state, and the profiles that an author had."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.convert import seconds
from postlake.operators import normalize as N
from postlake.runtime import broadcast_if_small

PROFILE = ["user_name", "screen_name", "profile_image_url", "verified"]
COUNTS = ["repost_count", "favorite_count"]


def captures(staging: DataFrame, *columns: str) -> DataFrame:
    """Every valid staging row, processed or not, with its arrival time and the
    flattened ``columns``."""
    flat = N.flatten_wide(staging.select("staging_id", "payload", "ingested_at"), keep=["ingested_at"])
    return flat.where("valid").select("staging_id", "ingested_at", *columns)


def newest(shown: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``columns`` of each key's newest capture: the latest to arrive, then the
    highest staging id."""
    return (shown.groupBy(key).agg(F.max(F.struct("ingested_at", "staging_id", *columns)).alias("_new"))
            .select(key, *[F.col(f"_new.{c}") for c in columns]))


def changed_values(stored: DataFrame, current: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Stored rows of which some column differs from the ``current`` one:
    ``key``, the stored row's other helper columns, and for each column a struct
    ``old, new``, null where nothing changes. A null current value is no news."""
    helpers = [c for c in stored.columns if c not in [key, *columns]]
    now = current.select(key, *[F.col(c).alias(f"_now_{c}") for c in columns])

    def change(c: str) -> Column:
        differs = F.col(f"_now_{c}").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_now_{c}"))
        return F.when(differs, F.struct(F.col(c).alias("old"), F.col(f"_now_{c}").alias("new"))).alias(c)

    return (stored.join(now, key).select(key, *helpers, *map(change, columns))
            .where(F.coalesce(*[F.col(c)["new"].cast("string") for c in columns]).isNotNull()))


def profile_periods(shown: DataFrame) -> DataFrame:
    """Periods in which an author's profile stayed the same: ``user_id,
    valid_from, valid_to`` and the profile, from captures with the profile columns.

    Of captures that arrive at the same time the highest staging id counts, and
    a null stands for the last known value. Most captures repeat the one before, so
    those are dropped day by day first: what is left of even the busiest author
    is small enough to be put in order in one place."""
    order = F.col("ingested_at")
    profile = F.struct(*PROFILE)
    once = (shown.groupBy("user_id", "ingested_at").agg(F.max(F.struct("staging_id", profile.alias("seen"))).alias("_last"))
            .select("user_id", "ingested_at", "_last.seen"))
    day = Window.partitionBy("user_id", F.to_date(order)).orderBy(order)
    before = F.lag("seen").over(day)
    news = once.withColumn("_same", before.eqNullSafe(F.col("seen"))).where(~F.col("_same")).select("user_id", "ingested_at", "seen.*")

    author = Window.partitionBy("user_id").orderBy(order)
    known = author.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = news.select("user_id", "ingested_at", F.struct(*[F.last(c, ignorenulls=True).over(known).alias(c) for c in PROFILE]).alias("seen"))
    starts = (filled.withColumn("_same", F.lag("seen").over(author).eqNullSafe(F.col("seen"))).where(~F.col("_same"))
              .select("user_id", "ingested_at", "seen"))
    return starts.select("user_id", F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(author).alias("valid_to"), "seen.*")


def count_by_period(periods: DataFrame, posts: DataFrame) -> DataFrame:
    """``periods`` with the number of ``posts`` made in each; an author's first
    period also has all posts before it."""
    first = F.row_number().over(Window.partitionBy("user_id").orderBy("valid_from")) == 1
    spans = periods.select("user_id", "valid_from", "valid_to", F.when(~first, F.col("valid_from")).alias("_since"))
    made = posts.select("user_id", "created_at")
    inside = ((F.col("_since").isNull() | (F.col("created_at") >= F.col("_since")))
              & (F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to"))))
    counts = (made.join(broadcast_if_small(spans), "user_id").where(inside)
              .groupBy("user_id", "valid_from").agg(F.count(F.lit(1)).alias("posts")))
    return (periods.join(counts, ["user_id", "valid_from"], "left")
            .withColumn("posts", F.coalesce("posts", F.lit(0))))


def counts_at_age(shown: DataFrame, hours: int = 24) -> DataFrame:
    """``post_id, repost_count, favorite_count`` as they were ``hours`` after
    posting, on the straight line between the last capture before that time and the
    first one after it; null without a capture on either side, and no row without
    either count. ``shown`` has the time of posting (that of the first staged
    capture counts) and both counts; captures without a count are passed over."""
    posted = shown.groupBy("post_id").agg(F.min(F.struct("staging_id", "created_at")).alias("_first")).select(
        "post_id", (F.col("_first.created_at") + F.make_interval(hours=F.lit(hours))).alias("at"))
    dated = shown.join(posted, "post_id")
    time = F.col("ingested_at")

    def sides(c: str) -> list[Column]:
        known = F.col(c).isNotNull()
        # Of captures that arrive together, the highest staging id counts.
        before = F.max(F.when(known & (time <= F.col("at")), F.struct(time.alias("t"), F.col("staging_id"), F.col(c).alias("n"))))
        after = F.min(F.when(known & (time >= F.col("at")), F.struct(time.alias("t"), -F.col("staging_id"), F.col(c).alias("n"))))
        return [before.alias(f"_before_{c}"), after.alias(f"_after_{c}")]

    def between(c: str) -> Column:
        a, b = F.col(f"_before_{c}"), F.col(f"_after_{c}")
        span = (seconds(b["t"]) - seconds(a["t"])).cast("double")
        share = F.when(span == 0, F.lit(0.0)).otherwise((seconds(F.col("at")) - seconds(a["t"])).cast("double") / span)
        return (a["n"] + (b["n"].cast("double") - a["n"]) * share).alias(c)

    return (dated.groupBy("post_id", "at").agg(*[s for c in COUNTS for s in sides(c)])
            .select("post_id", *map(between, COUNTS)).where(F.coalesce(*COUNTS).isNotNull()))
