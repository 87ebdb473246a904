"""Profiles over time, counts at equal age, hourly tags and recovered posts,
against direct computations. All posts and users are made up."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from postlake.operators import history as H
from postlake.plans import recovery
from postlake.sources.store import Store
from postlake.streaming import streams as S
from tests.conftest import make_store, post, staging_rows

START = dt.datetime(2016, 3, 1, 10)


def captures(seed=2, n=160):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        shown = {"id": i + 1, "user": rng.randrange(4), "at": START + dt.timedelta(hours=rng.randrange(90)), "post": rng.randrange(30),
                 "user_name": rng.choice(["A", "A", "A", "a "]), "screen_name": rng.choice([None, "s", "s"]),
                 "profile_image_url": None, "verified": rng.choice([None, True, True, False]),
                 "repost_count": rng.choice([None, 1, 5, 9]), "favorite_count": rng.choice([None, None, 2])}
        out.append(shown)
    return out


def frame(spark, shown):
    rows = [(c["id"], c["at"], c["post"], START + dt.timedelta(hours=c["post"]), c["user"], *[c[k] for k in [*H.PROFILE, *H.COUNTS]]) for c in shown]
    return spark.createDataFrame(rows, "staging_id long, ingested_at timestamp_ntz, post_id long, created_at timestamp_ntz, user_id long, "
                                       "user_name string, screen_name string, profile_image_url string, verified boolean, "
                                       "repost_count int, favorite_count int")


def test_profile_periods_and_their_posts(spark):
    shown = captures()
    want = {}
    for user in range(4):
        latest = {c["at"]: c for c in sorted(shown, key=lambda c: c["id"]) if c["user"] == user}
        known, periods = dict.fromkeys(H.PROFILE), []
        for at in sorted(latest):
            known = {k: known[k] if latest[at][k] is None else latest[at][k] for k in H.PROFILE}
            if not periods or periods[-1][1] != tuple(known.values()):
                periods.append((at, tuple(known.values())))
        want[user] = periods
    posts = [(k % 5, START + dt.timedelta(hours=k - 20)) for k in range(140)]
    periods = H.profile_periods(frame(spark, shown))
    found = H.count_by_period(periods, spark.createDataFrame(posts, "user_id long, created_at timestamp_ntz")).collect()
    for user, periods in want.items():
        own = sorted((r for r in found if r.user_id == user), key=lambda r: r.valid_from)
        assert [(r.valid_from, tuple(r[k] for k in H.PROFILE)) for r in own] == periods
        assert [r.valid_to for r in own] == [r.valid_from for r in own[1:]] + [None]
        for k, r in enumerate(own):
            since = dt.datetime.min if k == 0 else r.valid_from
            assert r.posts == sum(u == user and since <= at < (r.valid_to or dt.datetime.max) for u, at in posts)


def test_counts_lie_on_the_line_between_captures(spark):
    shown = captures(n=300)
    found = {r.post_id: r for r in H.counts_at_age(frame(spark, shown)).collect()}
    some = 0
    for post_id in range(30):
        target = START + dt.timedelta(hours=post_id + 24)
        for name in H.COUNTS:
            seen = {c["at"]: c[name] for c in sorted(shown, key=lambda c: c["id"]) if c["post"] == post_id and c[name] is not None}
            before, after = [t for t in seen if t <= target], [t for t in seen if t >= target]
            got = found[post_id][name] if post_id in found else None
            if not before or not after:
                assert got is None
                continue
            a, b = max(before), min(after)
            some += 1
            assert got == pytest.approx(seen[a] if a == b else seen[a] + (seen[b] - seen[a]) * ((target - a) / (b - a)))
    assert some > 20


def test_hourly_tags_do_not_depend_on_arrival(spark, scratch):
    rng = random.Random(3)
    rows = []
    for i in range(1, 90):
        pid = rng.randrange(12)
        made = START + dt.timedelta(hours=pid * 5) if pid else dt.datetime(2099, 1, 1)
        rows.append((i, post(pid, created=f"{made}+0000", hashtags=rng.sample(["Up", "up ", "DOWN"], 2), symbols=["up"] if pid % 2 else []),
                     str(made + dt.timedelta(hours=rng.choice([1, 24, 25, 60])))))
    data = staging_rows(spark, rows).withColumn("part", F.col("staging_id") % 3)
    for part in range(2):
        data.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    run = (spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", 1)
    S.stream_tag_posts(*run)
    data.where("part = 2").drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    S.stream_tag_posts(*run)
    posts, late = {}, set()
    for i, payload, at in rows:
        doc = json.loads(payload)
        made = dt.datetime.fromisoformat(doc["created_at"][:19])
        if dt.datetime.fromisoformat(at) > made + dt.timedelta(hours=24):
            late.add(i)
            continue
        for tag in {t.strip().lower() for t in doc["entities"]["hashtags"] + doc["entities"]["symbols"]}:
            posts.setdefault((made, tag), set()).add(doc["id_str"])
    found = S.trending_tags(spark.read.parquet(f"{scratch}/out/tag_posts")).collect()
    assert {(r.hour, r.tag): r.posts for r in found} == {k: len(v) for k, v in posts.items()}
    for r in found:
        assert r.posts_before == sum(len(v) for (h, t), v in posts.items()
                                     if t == r.tag and dt.timedelta(0) < r.hour - h <= dt.timedelta(hours=24))
    assert sorted(r.staging_id for r in spark.read.parquet(f"{scratch}/out/late").collect()) == sorted(late)


def test_missed_posts_land_once(spark, scratch, monkeypatch):
    top = 683072231455375360 + 1000
    ids = [top - k for k in range(6)]
    store = make_store(spark, scratch, [(k + 1, post(i, symbols=["VANT"])) for k, i in enumerate(ids)])
    terms = spark.createDataFrame([("$VANT", "$", "VANT"), ("$NONE", "$", "NONE")], "term string, prefix string, symbol string")
    heads = spark.createDataFrame([("$VANT", f"CUR-1-{top}")], "term string, cursor string")
    # The second page runs past its shard, so all that only it and later ones hold is dropped.
    pages = spark.createDataFrame([(1, "$VANT", 0, 1, [(str(ids[0]),), (str(ids[1]),)]), (1, "$VANT", 0, 2, [(str(ids[2]),), ("5",)]),
                                   (1, "$VANT", 0, 3, [(str(ids[3]),)])],
                                  "run_id long, term string, shard int, page_no int, records array<struct<id_str string>>")
    now = dt.datetime(2016, 4, 3)
    with monkeypatch.context() as patch:
        patch.setattr(Store, "append_staging", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            recovery.recover(store, pages, heads, terms, now)
    found = sorted((int(r.post_id), r.shard, r.reason) for r in recovery.recover(store, pages, heads, terms, now).collect())
    assert found == sorted([(ids[2], 0, "dropped"), (ids[3], 0, "dropped"), (ids[4], 0, "unreached"), (ids[5], 0, "unreached")])
    assert recovery.recover(store, pages, heads, terms, now).collect() == []
    staged = sorted(r.staging_id for r in store.read("staging").collect())
    assert staged == list(range(1, 11)) and store.pending().count() == 10
