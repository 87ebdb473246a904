import json

from pyspark.sql import functions as F

from postlake.operators import normalize as N
from tests.conftest import post, staging_rows


def flat(spark, rows):
    return {r["staging_id"]: r for r in
            N.flatten_wide(staging_rows(spark, rows).select("staging_id", "payload")).collect()}


def test_fixture_post_flattens(spark):
    p = post(700000000000000001, hashtags=["earnings", "AAPL"], symbols=["AAPL"], mentions=[8],
             urls=[{"url": "https://s.example/1", "expanded_url": "https://news.example/1"}],
             in_reply_to_user_id=8)
    r = flat(spark, [(1, p)])[1]
    assert r["valid"] and str(r["post_id"]) == "700000000000000001"
    assert r["repost_count"] == 3 and r["favorite_count"] == 12
    assert r["has_video"] is False and r["has_image"] is True
    assert str(r["reply_to_user_id"]) == "8"
    assert r["hashtags"] == ["earnings", "AAPL"] and r["symbols"] == ["AAPL"]
    assert r["mentions"] == ["8"] and r["urls"][0]["url"] == "https://s.example/1"


def test_bad_rows_are_invalid_with_reasons(spark):
    rows = [
        (1, "{bad"),
        (2, post(2, created="2016-03-01 10:00:00+0200")),
        (3, post(3, contains_video="yes")),
        (4, json.dumps({"id_str": "4", "text": "x"})),
        (5, post(5).replace('"text": "Results are out"', '"text": "a", "text": "b"')),
        (6, post(6, id_str="6.0")),
        (7, post(7, retweet_count=3000000000)),
        (8, post(8, contains_video=2)),
        (9, "[1, 2]"),
    ]
    got = flat(spark, rows)
    assert not got[1]["valid"] and not got[5]["valid"] and not got[9]["valid"]
    assert got[2]["failed_paths"] == ["$.created_at"] and got[2]["created_at"] is None
    assert got[3]["failed_paths"] == ["$.contains_video"]
    assert not got[4]["valid"] and got[4]["failed_paths"] == []
    assert got[6]["failed_paths"] == ["$.id_str"]
    assert got[7]["failed_paths"] == ["$.retweet_count"] and not got[7]["valid"]
    assert got[8]["valid"] and got[8]["has_video"] is True


def test_entity_shapes(spark):
    rows = [
        (1, post(1, hashtags=["a", None])),
        (2, post(2, hashtags="scalar")),
        (3, post(3).replace('"hashtags": []', '"hashtags": null')),
        (4, post(4).replace('"hashtags": [], ', "")),
        (5, post(5, mentions=[8, 8, 7], urls=[{"url": None, "expanded_url": "x"}])),
    ]
    got = flat(spark, rows)
    assert got[1]["hashtags"] == ["a"] and got[1]["bad_hashtags"] == 1
    for k in (2, 3, 4):
        assert got[k]["valid"] and got[k]["hashtags"] == [] and got[k]["bad_hashtags"] == 0
    assert got[5]["mentions"] == ["8", "8", "7"]


def test_counts_as_number_or_text_agree(spark):
    got = flat(spark, [(1, post(1, favorite_count=12)), (2, post(2, favorite_count="12"))])
    assert got[1]["favorite_count"] == got[2]["favorite_count"] == 12


def test_dedupe_keeps_lowest_staging_id(spark):
    rows = [(2, post(1, retweet_count=9, name="Later")), (1, post(1, retweet_count=3)),
            (3, post(2, uid=7, name="Other name"))]
    f = N.flatten_wide(staging_rows(spark, rows).select("staging_id", "payload"))
    surv = {r["post_id"]: r for r in N.dedupe_posts(f.where("valid")).collect()}
    assert {int(k): v["staging_id"] for k, v in surv.items()} == {1: 1, 2: 3}
    assert surv[min(surv)]["repost_count"] == 3
    users = N.dedupe_users(N.dedupe_posts(f.where("valid"))).collect()
    assert len(users) == 1 and users[0]["user_name"] == "User 7"


def test_union_tags_prefers_hashtag_spelling(spark):
    rows = [(1, post(1, hashtags=["aapl", "Aapl"], symbols=["AAPL"])),
            (2, post(2, hashtags=["x "], symbols=["X", "y"]))]
    f = N.flatten_wide(staging_rows(spark, rows).select("staging_id", "payload"))
    got = sorted((int(r["post_id"]), r["tag"]) for r in
                 N.union_tags(N.dedupe_posts(f.where("valid"))).collect())
    assert got == [(1, "Aapl"), (2, "x "), (2, "y")]


def test_explode_mentions_keeps_self_and_repeats(spark):
    p = post(1, uid=7, mentions=[8, 8, 7, 9]).replace('{"id_str": "9"}', '{"id_str": "9.0"}')
    f = N.flatten_wide(staging_rows(spark, [(1, p)]).select("staging_id", "payload"))
    edges = [(int(r["source_user_id"]), int(r["target_user_id"])) for r in
             N.explode_mentions(N.dedupe_posts(f.where("valid"))).collect()]
    assert sorted(edges) == [(7, 7), (7, 8), (7, 8)]


def test_flatten_parses_each_payload_once(spark):
    rows = staging_rows(spark, [(1, post(1))])
    plan = (N.dedupe_posts(N.flatten_wide(rows.select("staging_id", "payload"))
                           .where(F.col("valid")))
            ._jdf.queryExecution().optimizedPlan().toString())
    assert plan.count("parseJson") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
