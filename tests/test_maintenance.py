"""Jobs that replace stored rows: what they change, what they leave, and that a
stopped run or an earlier reader sees a whole store. All rows are made up."""

import datetime as dt

import pytest

from postlake.operators import incremental as I
from postlake.operators import normalize as N
from postlake.plans.loads import run_load
from postlake.sources.store import BASE_TABLES, Store, post_key
from tests.conftest import make_store, post, staging_rows

NOW = dt.datetime(2016, 4, 3)
LATER = dt.datetime(2016, 4, 4)


def contents(store):
    return {t: sorted(map(str, store.read(t).collect())) for t in BASE_TABLES}


def loaded(spark, root, rows):
    store = make_store(spark, root, rows)
    run_load(store, NOW)
    return store


def rows():
    out = [(i, post(i % 7, uid=i % 3, retweet_count=i, hashtags=[f"t{i % 4}"], mentions=[i % 5],
                    urls=[{"url": f"u{i % 2}", "expanded_url": None}]), f"2016-03-0{1 + i % 5} 05:00:00") for i in range(1, 30)]
    return out + [(90, "{bad", "2016-03-09 05:00:00")]


def test_a_reset_empties_all_tables_only_on_request(spark, scratch):
    store = loaded(spark, scratch + "/s", rows())
    before = contents(store)
    store.create_tables()
    assert contents(store) == before
    reader = Store(spark, store.root)
    earlier = reader.read("posts")
    for _ in range(2):
        store.create_tables(reset=True)
        again = Store(spark, store.root)
        assert all(again.count(t) == 0 for t in [*BASE_TABLES, "rejects", "processed"])
    assert earlier.count() == len(before["posts"]) and reader.count("users") == len(before["users"])
    again.append_staging(staging_rows(spark, rows()))
    run_load(again, NOW)
    assert contents(again)["posts"] == before["posts"]


def test_a_stopped_reset_leaves_the_old_store(spark, scratch, monkeypatch):
    store = loaded(spark, scratch + "/s", rows())
    before = contents(store)
    monkeypatch.setattr(Store, "switch", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.create_tables(reset=True)
    assert contents(Store(spark, store.root)) == before


def test_each_payload_is_parsed_once_for_its_key(spark, capsys):
    staging_rows(spark, [(1, post(5))]).select(post_key()).explain(extended=True)
    assert capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].count("parse_json") == 1


def test_posts_and_authors_of_payloads_are_those_of_flattening(spark):
    payloads = [post(5), post(6, uid="1.0"), post(7, user=[1]), post(8, user="x"), post("9 "), post(10, text=None), "{bad", "[]",
                '{"id_str": 11, "user": {"id_str": 12}}', '{"id_str": 1.0}']
    staged = staging_rows(spark, list(enumerate(payloads)))
    found = N.post_and_author(staged).orderBy("staging_id").collect()
    assert found == N.flatten_wide(staged).select("staging_id", "post_id", "user_id").orderBy("staging_id").collect()


def test_restamping_parses_each_payload_once(spark, capsys):
    staged = staging_rows(spark, [(1, post(5), "2016-03-01 05:00:00", "2016-03-02 00:00:00")]).checkpoint().withColumn("post_id", post_key())
    found = I.restamp_targets(staged, staged.select("post_id").distinct().checkpoint())
    assert [r.staging_id for r in found.collect()] == [1]
    found.explain(extended=True)
    assert capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].count("parseJson(") == 1
