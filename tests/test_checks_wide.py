import json

from postlake.operators import incremental as I
from postlake.operators import normalize as N
from postlake.operators import quality as Q
from tests.conftest import post, staging_rows


def test_project_wide_posts_inline_entities(spark):
    posts = spark.createDataFrame([(3, 7, "c"), (1, 7, "a"), (2, 8, "b")],
                                  "post_id bigint, user_id bigint, text string") \
        .selectExpr("cast(post_id as decimal(20,0)) post_id", "cast(user_id as decimal(20,0)) user_id",
                    "timestamp_ntz'2016-03-01 00:00:00' created_at", "text")
    tags = spark.createDataFrame([(1, "b"), (1, "B"), (1, "a")], "post_id bigint, tag string") \
        .selectExpr("cast(post_id as decimal(20,0)) post_id", "tag")
    urls = spark.createDataFrame([(1, "u2", None), (1, "u1", "e1")],
                                 "post_id bigint, url string, expanded_url string") \
        .selectExpr("cast(post_id as decimal(20,0)) post_id", "url", "expanded_url")
    ments = spark.createDataFrame([(1, 7, 10), (1, 7, 9)],
                                  "post_id bigint, s bigint, t bigint") \
        .selectExpr("cast(post_id as decimal(20,0)) post_id",
                    "cast(s as decimal(20,0)) source_user_id",
                    "cast(t as decimal(20,0)) target_user_id")
    wide = I.assign_ids(N.project_wide_posts(posts, tags, urls, ments), ["post_id"])
    got = {int(r["post_id"]): r for r in wide.collect()}
    assert [got[p]["row_id"] for p in (1, 2, 3)] == [1, 2, 3]
    assert json.loads(got[1]["hashtags"]) == ["B", "a", "b"]
    assert json.loads(got[1]["mentions"]) == ["9", "10"]
    assert json.loads(got[1]["urls"]) == [{"url": "u1", "expanded_url": "e1"},
                                          {"url": "u2", "expanded_url": None}]
    assert got[2]["hashtags"] == "[]" and got[2]["urls"] == "[]" and got[2]["symbols"] is None


def test_check_parse_reports_paths(spark):
    rows = staging_rows(spark, [(1, "{bad"), (2, "[1]"), (3, post(3, contains_photo="yes")),
                                (4, post(4)), (5, post(5, text=12))])
    got = sorted((r["staging_id"], r["path"]) for r in Q.check_parse(rows).collect())
    assert got == [(1, "$"), (2, "$"), (3, "$.contains_photo"), (5, "$.text")]


def test_check_unique_counts_repeats(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "a"), (2, "a")],
                               "post_id bigint, tag string")
    got = sorted((r["key_text"], r["n"]) for r in
                 Q.check_unique(df, ["post_id", "tag"], "post_tags").collect())
    assert got == [("1|a", 2), ("2|a", 3)]
