import datetime as dt

from pyspark.sql import functions as F

from postlake.operators import search as X
from tests.conftest import post, staging_rows


def test_id_shards_tile_the_span(spark):
    heads = spark.createDataFrame([("$A", "CUR-1-1000"), ("$B", None), ("$C", "CUR-9"),
                                   ("$D", "CUR-1-50")], "term string, cursor string")
    got = sorted((r["term"], r["shard"], int(r["lo"]), int(r["hi"]))
                 for r in X.id_shards(heads, floor_id=95, n=3).collect())
    assert got == [("$A", 0, 699, 1000), ("$A", 1, 398, 699), ("$A", 2, 95, 398)]


def test_id_shards_exact_beyond_double_precision(spark):
    heads = spark.createDataFrame([("$A", "CUR-1-715779136945887031")], "term string, cursor string")
    rows = sorted(X.id_shards(heads).collect(), key=lambda r: r["shard"])
    newest, floor = 715779136945887031, X.FLOOR_ID
    width = (newest - floor) // 10
    assert [int(r["hi"]) for r in rows] == [newest - i * width for i in range(10)]
    assert int(rows[-1]["lo"]) == floor and int(rows[0]["lo"]) == newest - width


USER = ("struct<id_str:string,name:string,screen_name:string,profile_image_url:string,"
        "verified:string>")
ENTITIES = ("struct<hashtags:array<string>,symbols:array<string>,"
            "user_mentions:array<struct<id_str:string>>,"
            "urls:array<struct<url:string,expanded_url:string>>>")
SCALARS = ["created_at", "text", "retweet_count", "favorite_count", "contains_video",
           "contains_photo", "quoted_status_id_str", "in_reply_to_user_id"]


def pages_df(spark, pages):
    """Result pages (run_id, term, shard, page_no, [record ids]) whose
    records carry only an id."""
    df = spark.createDataFrame(
        [(r, t, s, p, [str(i) for i in ids]) for r, t, s, p, ids in pages],
        "run_id bigint, term string, shard int, page_no int, ids array<string>")

    def record(x):
        return F.struct(
            x.alias("id_str"), *[F.lit(None).cast("string").alias(n) for n in SCALARS],
            F.lit(None).cast(USER).alias("user"), F.lit(None).cast(ENTITIES).alias("entities"))
    return df.select("run_id", "term", "shard", "page_no",
                     F.transform("ids", record).alias("records"))


def test_accept_pages_stops_at_first_bad_page(spark):
    shards = spark.createDataFrame([("$A", 0, 700, 1000, 1000)],
                                   "term string, shard int, lo int, hi int, max_id int") \
        .select("term", "shard", *[F.col(c).cast("decimal(20,0)").alias(c)
                                   for c in ["lo", "hi", "max_id"]])
    pages = pages_df(spark, [(1, "$A", 0, 1, [950, 900]), (1, "$A", 0, 2, [850, 800]),
                             (1, "$A", 0, 3, [750, 690]), (1, "$A", 0, 4, [710]),
                             (2, "$A", 0, 1, []), (2, "$A", 0, 2, [800]),
                             (3, "$A", 0, 1, [900, 700])])
    got = sorted((r["run_id"], r["page_no"]) for r in
                 X.accept_pages(X.page_cursors(pages), shards).collect())
    assert got == [(1, 1), (1, 2)]


def test_page_cursors_by_position_and_empty_pages(spark):
    pages = pages_df(spark, [(1, "$A", 0, 1, [5, 9, 7]), (1, "$A", 0, 2, [])])
    got = {r["page_no"]: r for r in X.page_cursors(pages).collect()}
    assert int(got[1]["first_id"]) == 5 and int(got[1]["last_id"]) == 7 and got[1]["n_records"] == 3
    assert got[2]["first_id"] is None and got[2]["n_records"] == 0


def test_date_spine_days_and_empty_ranges(spark):
    ranges = spark.createDataFrame(
        [("$A", dt.date(2016, 1, 1), dt.date(2016, 1, 4)), ("$B", dt.date(2016, 1, 2),
                                                            dt.date(2016, 1, 2)),
         ("$C", dt.date(2016, 1, 5), dt.date(2016, 1, 3)), ("$D", dt.date(2016, 1, 5), None),
         ("$A", dt.date(2016, 1, 1), dt.date(2016, 1, 4))],
        "term string, start_date date, end_date date")
    got = sorted((r["term"], r["day"].day, r["since"].day) for r in X.date_spine(ranges).collect())
    assert got == [("$A", 2, 1), ("$A", 3, 2), ("$A", 4, 3)]
    q = X.day_windows(ranges).where("day = date'2016-01-02'").first()["query"]
    assert q == "$A since:2016-01-01 until:2016-01-02"


def test_term_matching_is_whole_value_and_kind(spark):
    rows = [(1, post(1, symbols=["goog"])), (2, post(2, symbols=["GOOGL"])),
            (3, post(3, hashtags=["GOOG"])), (4, post(4, symbols=["BRK.A "])),
            (5, post(5, symbols=["BRKXA"]))]
    posts = X.archive(staging_rows(spark, rows))
    assert [int(r[0]) for r in X.search_posts(posts, "$GOOG").collect()] == [1]
    assert [int(r[0]) for r in X.search_posts(posts, "$BRK.A").collect()] == [4]
    terms = spark.createDataFrame([("$GOOG", "$", "GOOG"), ("#GOOG", "#", "GOOG")],
                                  "term string, prefix string, symbol string")
    got = sorted((r["term"], int(r["post_id"])) for r in X.match_watchlist(posts, terms).collect())
    assert got == [("#GOOG", 3), ("$GOOG", 1)]


def test_assign_shards_brute_force(spark):
    heads = spark.createDataFrame([("$A", "CUR-1-1000")], "term string, cursor string")
    shards = X.id_shards(heads, floor_id=95, n=3)
    ids = [95, 96, 398, 399, 699, 700, 1000, 1001]
    m = spark.createDataFrame([("$A", i) for i in ids], "term string, post_id bigint") \
        .withColumn("post_id", F.col("post_id").cast("decimal(20,0)"))
    got = sorted((int(r["post_id"]), r["shard"]) for r in X.assign_shards(m, shards).collect())
    bounds = [(0, 699, 1000), (1, 398, 699), (2, 95, 398)]
    expected = sorted((i, s) for i in ids for s, lo, hi in bounds if lo < i <= hi)
    assert got == expected
