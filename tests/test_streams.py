import datetime as dt
import os

from postlake.plans import loader as L
from postlake.sources.store import Store
from postlake.streaming import streams as S
from tests.conftest import make_store, post, staging_rows

NOW = dt.datetime(2016, 4, 3)


def rows():
    # Copies of a few posts with changing counts, and one bad row (made up).
    out = [(i, post(1 + i % 6, uid=i % 3, retweet_count=i, hashtags=["h%d" % (i % 4)],
                    mentions=[i % 5]), "2016-04-01 00:00:00") for i in range(1, 25)]
    out.append((25, "{bad", "2016-04-01 00:00:00"))
    out.append((26, post(40), "2016-04-01 00:00:00", "2016-04-02 00:00:00"))
    return out


def split_staging(spark, root, data):
    """A store whose staging arrives as several files."""
    store = Store(spark, root)
    store.append_staging(staging_rows(spark, data).repartition(5))
    store.create_tables()
    return store


def keys(store, name, cols):
    return sorted(tuple(str(v) for v in r) for r in store.read(name).select(*cols).collect())


def test_stream_load_restart_matches_expectations(spark, scratch):
    store = split_staging(spark, scratch + "/s", rows())
    ckpt = os.path.join(scratch, "ckpt")
    original = L.load
    calls = {"n": 0}

    def stop_after_first(store_, batches, **kw):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped")
        return original(store_, batches, **kw)

    L.load = stop_after_first
    try:
        try:
            S.stream_load(store, store.path("staging"), ckpt, NOW, max_files=1)
        except Exception:
            pass
    finally:
        L.load = original
    S.stream_load(store, store.path("staging"), ckpt, NOW, max_files=1)
    post_keys = {r[0] for r in keys(store, "posts", ["post_id"])}
    assert post_keys == {str(i) for i in range(1, 7)}
    for name, cols in [("users", ["user_id"]), ("posts", ["post_id"]),
                       ("post_tags", ["post_id", "tag"]),
                       ("post_mentions", ["post_id", "source_user_id", "target_user_id"])]:
        k = keys(store, name, cols)
        assert len(k) == len(set(k)), name
    assert store.pending().count() == 0


def test_stream_matches_emits_each_pair_once(spark, scratch):
    data = [(i, post(1 + i % 3, symbols=["VANT"], hashtags=["vant "] if i % 2 else []))
            for i in range(1, 10)]
    store = split_staging(spark, scratch + "/m", data)
    terms = spark.createDataFrame([("$VANT", "$", "VANT"), ("#VANT", "#", "VANT")],
                                  "term string, prefix string, symbol string")
    out = os.path.join(scratch, "pairs")
    ckpt = os.path.join(scratch, "ckpt")
    S.stream_matches(spark, store.path("staging"), terms, out, ckpt, max_files=1)
    # New copies arrive later; a restart from the checkpoint emits no repeats.
    store.append_staging(staging_rows(spark, [(50, post(1, symbols=["vant"])),
                                              (51, post(9, hashtags=["VANT"]))]))
    S.stream_matches(spark, store.path("staging"), terms, out, ckpt, max_files=1)
    got = sorted((r["term"], int(r["post_id"])) for r in spark.read.parquet(out).collect())
    expected = {("$VANT", 1 + i % 3) for i in range(1, 10)}
    expected |= {("#VANT", 1 + i % 3) for i in range(1, 10) if i % 2}
    expected |= {("$VANT", 1), ("#VANT", 9)}
    assert got == sorted(expected)


def test_streamed_pages_land_like_the_batch_collection(spark, data_dir):
    from postlake.plans import loads, streams

    sf = os.path.join(data_dir, "sf0.01")
    cols = ["run_id", "shard", "page_no", "position", "post_id_text"]
    batch = sorted(tuple(r) for r in loads.collect_pages_to_staging(spark, sf).select(*cols)
                   .collect())
    stream = sorted(tuple(r) for r in streams.stream_pages_to_staging(spark, sf).collect())
    assert stream == batch


def test_stream_load_keys_are_stored_plus_valid_pending(spark, data_dir):
    from pyspark.sql import functions as F

    from postlake.plans import streams
    from postlake.plans.common import flat_pending
    from postlake.sources.tables import read_table

    sf = os.path.join(data_dir, "sf0.001")
    got = {int(r[0]) for r in streams.stream_load_staging(spark, sf).collect()}
    stored = {int(r[0]) for r in read_table(spark, sf, "posts").select("post_id").collect()}
    pending = {int(r[0]) for r in flat_pending(spark, sf).where(F.col("valid"))
               .select("post_id").collect()}
    assert got == stored | pending


def test_pages_land_whole_when_late_and_restarted(spark, data_dir, scratch, monkeypatch):
    from postlake.plans import loads
    from postlake.sources.tables import read_table

    sf = os.path.join(data_dir, "sf0.01")
    pages = read_table(spark, sf, "result_pages")
    inbox = os.path.join(scratch, "pages")
    for last in (True, False):  # later pages arrive before the first ones
        pages.where((pages.page_no > 1) == last).coalesce(1).write.mode("append").parquet(inbox)
    store = Store(spark, scratch + "/s")
    store.create_tables()
    run = (store, inbox, read_table(spark, sf, "search_heads"), os.path.join(scratch, "ckpt"), NOW, pages.schema)
    unpack, calls = S.X.unpack_pages, []

    def stop_once(df):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return unpack(df)

    monkeypatch.setattr(S.X, "unpack_pages", stop_once)
    try:
        S.stream_pages(*run, max_files=1)
    except Exception:
        pass
    S.stream_pages(*run, max_files=1)
    cols = ["run_id", "shard", "page_no", "position"]
    landed = sorted(map(tuple, spark.read.parquet(store.path("landed")).select(*cols).collect()))
    assert landed and len(calls) > 2
    assert landed == sorted(map(tuple, loads.collect_pages_to_staging(spark, sf).select(*cols).collect()))
    assert store.read("staging").count() == len(landed)


def test_a_restarted_stream_equals_one_that_never_stopped(spark, data_dir, scratch):
    from postlake.plans import streams
    from postlake.plans.common import working_store
    from postlake.sources.tables import read_table

    sf = os.path.join(data_dir, "sf0.001")
    got = sorted(map(tuple, streams.stream_load_restart(spark, sf).collect()))
    store = working_store(spark, sf, "whole")
    arrived = read_table(spark, sf, "staging_arrivals")
    store.append_staging(arrived.join(store.read("staging").select("staging_id"), "staging_id", "left_anti"))
    L.load(store, L.single_batch(store.pending(), NOW))
    assert got == sorted(map(tuple, store.read("posts").select("post_id", "ingested_at").collect()))
