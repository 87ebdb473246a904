import datetime as dt

from pyspark.sql import functions as F

from postlake.plans import loader as L
from postlake.plans.loads import run_backfill, run_load
from tests.conftest import make_store, post, staging_rows

NOW = dt.datetime(2016, 4, 3)


def table(store, name, cols):
    return sorted(tuple(None if v is None else str(v) for v in r)
                  for r in store.read(name).select(*cols).collect())


def summary(df):
    return {r["table_name"]: r["rows_added"] for r in df.collect()}


def test_fixture_post_loads_into_empty_store(spark, scratch):
    p = post(700000000000000001, hashtags=["earnings", "AAPL"], symbols=["AAPL"], mentions=[8],
             urls=[{"url": "https://s.example/1", "expanded_url": "https://news.example/1"}])
    store = make_store(spark, scratch, [(1, p)])
    got = summary(run_load(store, NOW))
    assert got == {"users": 1, "posts": 1, "post_tags": 2, "post_urls": 1, "post_mentions": 1,
                   "rejects": 0, "processed": 1}
    assert table(store, "post_tags", ["tag"]) == [("AAPL",), ("earnings",)]
    assert store.read("posts").first()["ingested_at"] == NOW


def test_replay_adds_nothing_and_rows_are_stamped(spark, scratch):
    rows = [(1, post(1, retweet_count=3)), (2, post(1, retweet_count=9)), (3, "{bad")]
    store = make_store(spark, scratch, rows)
    first = summary(run_load(store, NOW))
    assert first["posts"] == 1 and first["rejects"] == 1 and first["processed"] == 3
    assert store.read("posts").first()["repost_count"] == 3
    again = summary(run_load(store, NOW))
    assert set(again.values()) == {0}
    stamped = {r["staging_id"]: r["processed_at"] for r in store.scan_staging().collect()}
    assert stamped == {1: NOW, 2: NOW, 3: NOW}


def test_stored_post_is_not_changed_but_gains_a_tag(spark, scratch):
    store = make_store(spark, scratch, [(1, post(1, retweet_count=3, hashtags=["a"]))])
    run_load(store, NOW)
    store.append_staging(staging_rows(spark, [(2, post(1, retweet_count=50, hashtags=["a", "b"]))]))
    got = summary(run_load(store, NOW + dt.timedelta(days=1)))
    assert got["posts"] == 0 and got["post_tags"] == 1
    assert store.read("posts").first()["repost_count"] == 3


def test_two_captures_in_one_batch_use_only_the_survivor(spark, scratch):
    rows = [(1, post(1, hashtags=["a"])), (2, post(1, hashtags=["a", "b"]))]
    store = make_store(spark, scratch, rows)
    run_load(store, NOW)
    assert table(store, "post_tags", ["tag"]) == [("a",)]


def test_child_rejects_keep_the_post(spark, scratch):
    p = post(1, hashtags=["a", None], urls=[{"url": None, "expanded_url": "x"}])
    store = make_store(spark, scratch, [(1, p)])
    got = summary(run_load(store, NOW))
    assert got["posts"] == 1 and got["post_tags"] == 1 and got["rejects"] == 2
    assert table(store, "rejects", ["staging_id", "reason"]) == [("1", "hashtag"), ("1", "url")]


def test_restamp_overwrites_older_copies(spark, scratch):
    rows = [(1, post(1), "2016-04-01 00:00:00", "2016-04-02 00:00:00"), (2, post(1))]
    store = make_store(spark, scratch, rows)
    run_load(store, NOW)
    assert {r[0]: r[1] for r in store.scan_staging().select("staging_id", "processed_at")
            .collect()}[1] == dt.datetime(2016, 4, 2)
    store2 = make_store(spark, scratch + "/b", rows)
    run_load(store2, NOW, restamp=True)
    assert {r[0]: r[1] for r in store2.scan_staging().select("staging_id", "processed_at")
            .collect()} == {1: NOW, 2: NOW}


def test_stopped_load_completes_on_rerun(spark, scratch):
    rows = [(i, post(i, uid=i % 3, hashtags=["t%d" % (i % 4)], mentions=[i + 1],
                     urls=[{"url": f"u{i}", "expanded_url": None}])) for i in range(1, 30)]
    rows.append((99, "{bad"))
    clean = make_store(spark, scratch + "/clean", rows)
    run_load(clean, NOW)
    broken = make_store(spark, scratch + "/broken", rows)
    # Stop the first run after its third append.
    calls = {"n": 0}
    original = L._append_counted

    def failing(*args):
        if calls["n"] == 3:
            raise RuntimeError("stopped")
        calls["n"] += 1
        original(*args)

    L._append_counted = failing
    try:
        try:
            run_load(broken, NOW)
        except RuntimeError:
            pass
    finally:
        L._append_counted = original
    run_load(broken, NOW)
    for name, cols in [("users", ["user_id", "user_name"]), ("posts", ["post_id", "repost_count"]),
                       ("post_tags", ["post_id", "tag"]), ("post_urls", ["post_id", "url"]),
                       ("post_mentions", ["post_id", "target_user_id"]),
                       ("rejects", ["staging_id", "reason"])]:
        assert table(broken, name, cols) == table(clean, name, cols), name


def test_backfill_equals_sequential_daily_loads(spark, scratch):
    # Copies of a few posts spread over three ingest days, with changing
    # counts, names and tags (all made up for the test).
    rows = []
    sid = 1
    for day in (1, 2, 3):
        for pid in range(1, 8):
            if (pid + day) % 3 == 0:
                continue
            tags = ["t%d" % (pid % 3)] + (["T%d" % day] if pid % 2 else [])
            rows.append((sid, post(pid, uid=pid % 4, name=f"n{day}", retweet_count=day,
                                   hashtags=tags, symbols=["S%d" % (day % 2)],
                                   mentions=[day], urls=[{"url": f"u{pid % 2}",
                                                          "expanded_url": f"e{day}"}]),
                         f"2016-03-0{day} 05:00:00"))
            sid += 1
    rows.append((sid, "{bad", "2016-03-02 06:00:00"))
    one_pass = make_store(spark, scratch + "/one", rows)
    result = {(r["day"].day, r["table_name"]): r["rows_added"]
              for r in run_backfill(one_pass).collect()}
    seq = make_store(spark, scratch + "/seq", rows)
    expected = {}
    for day in (1, 2, 3):
        batch = seq.pending().where(F.dayofmonth("ingested_at") == day)
        res = L.load(seq, L.single_batch(batch, dt.datetime(2016, 3, day + 1)))
        for t in L.TABLE_ORDER:
            expected[(day, t)] = res.total(t)
    assert result == expected
    for name in ["users", "posts", "post_tags", "post_urls", "post_mentions", "rejects"]:
        cols = one_pass.read(name).columns
        assert table(one_pass, name, cols) == table(seq, name, cols), name


def test_keys_unique_and_authors_present_after_sf_load(spark, data_dir):
    from postlake.plans.common import working_store

    store = working_store(spark, data_dir + "/sf0.001", "test-load")
    run_load(store, NOW)
    for name, keys in [("users", ["user_id"]), ("posts", ["post_id"]),
                       ("post_tags", ["post_id", "tag"]), ("post_urls", ["post_id", "url"]),
                       ("post_mentions", ["post_id", "source_user_id", "target_user_id"])]:
        df = store.read(name)
        assert df.groupBy(*keys).count().where("count > 1").count() == 0, name
    assert store.pending().count() == 0
    again = summary(run_load(store, NOW))
    assert set(again.values()) == {0}
