"""The load and the flattening checked against a plain-Python model of the
same rules, row by row, over the sf0.01 tables."""

import datetime as dt
import decimal
import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from postlake.plans.common import working_store
from postlake.plans.loads import run_load

NOW = dt.datetime(2016, 4, 3)
ID = re.compile(r"[0-9]{1,20}")
INT = re.compile(r"-?[0-9]+")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\+0000")


class Duplicate(Exception):
    pass


def no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return dict(pairs)


def parse(text):
    try:
        return json.loads(text, object_pairs_hook=no_dupes)
    except (ValueError, Duplicate):
        return None


def text_of(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v)


def to_id(t):
    return int(t) if t is not None and ID.fullmatch(t) else None


def to_count(t):
    if t is None or not INT.fullmatch(t):
        return None
    n = int(t)
    return n if -2 ** 31 <= n < 2 ** 31 else None


def to_flag(t):
    if t is None:
        return None
    if t.lower() in ("true", "false"):
        return t.lower() == "true"
    if INT.fullmatch(t):
        return int(t) != 0
    return None


def to_time(t):
    if t is None or not TIME.fullmatch(t):
        return None
    try:
        return dt.datetime.strptime(t[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def get(doc, *path):
    for p in path:
        if not isinstance(doc, dict) or p not in doc:
            return None
        doc = doc[p]
    return doc


def flatten(payload):
    doc = parse(payload)
    if not isinstance(doc, dict):
        doc = None
    out, failed = {}, []

    def conv(name, path, fn, strict_str=False):
        v = get(doc, *path)
        if strict_str:
            c = v if isinstance(v, str) else None
        else:
            c = fn(text_of(v))
        out[name] = c
        if v is not None and c is None:
            failed.append(name)

    conv("post_id", ["id_str"], to_id)
    conv("created_at", ["created_at"], to_time)
    conv("text", ["text"], None, True)
    conv("repost_count", ["retweet_count"], to_count)
    conv("favorite_count", ["favorite_count"], to_count)
    conv("has_video", ["contains_video"], to_flag)
    conv("has_image", ["contains_photo"], to_flag)
    conv("quoted_post_id", ["quoted_status_id_str"], to_id)
    conv("reply_to_user_id", ["in_reply_to_user_id"], to_id)
    conv("user_id", ["user", "id_str"], to_id)
    conv("verified", ["user", "verified"], to_flag)
    conv("user_name", ["user", "name"], None, True)
    sn = get(doc, "user", "screen_name")
    out["screen_name"] = sn if isinstance(sn, str) else None
    for kind in ("hashtags", "symbols"):
        arr = get(doc, "entities", kind)
        arr = arr if isinstance(arr, list) else []
        out[kind] = [x for x in arr if isinstance(x, str)]
        out["bad_" + kind] = sum(1 for x in arr if not isinstance(x, str))
    ms = get(doc, "entities", "user_mentions")
    out["mentions"] = [text_of(get(m, "id_str")) if isinstance(m, dict) else None
                       for m in (ms if isinstance(ms, list) else [])]
    us = get(doc, "entities", "urls")
    out["urls"] = [(text_of(get(u, "url")), text_of(get(u, "expanded_url")))
                   if isinstance(u, dict) else (None, None)
                   for u in (us if isinstance(us, list) else [])]
    out["valid"] = (doc is not None and not failed
                    and all(out[c] is not None for c in
                            ("post_id", "user_id", "user_name", "text", "created_at")))
    return out


def fold(t):
    return t.lower().rstrip(" ")


def model_load(tables_dir):
    st = pq.read_table(os.path.join(tables_dir, "staging.parquet")).to_pylist()
    pending = [r for r in st if r["processed_at"] is None]
    flat = {r["staging_id"]: flatten(r["payload"]) for r in pending}
    surv = {}
    for sid in sorted(flat):
        f = flat[sid]
        if f["valid"] and f["post_id"] not in surv:
            surv[f["post_id"]] = (sid, f)

    def stored(name, cols):
        rows = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()
        return {tuple(r[c] for c in cols) for r in rows}

    users = {}
    for pid, (sid, f) in sorted(surv.items(), key=lambda kv: kv[1][0]):
        users.setdefault(f["user_id"], (sid, f["user_name"]))
    su = {u for (u,) in stored("users", ["user_id"])}
    new_users = {u: v[1] for u, v in users.items() if u not in su}
    sp = {p for (p,) in stored("posts", ["post_id"])}
    new_posts = {p for p in surv if p not in sp}
    tags = {}
    for pid, (sid, f) in surv.items():
        for kind, arr in ((0, f["hashtags"]), (1, f["symbols"])):
            for t in arr:
                key = (pid, fold(t))
                tags[key] = min(tags.get(key, (kind, t)), (kind, t))
    st_tags = {(p, fold(t)) for p, t in stored("post_tags", ["post_id", "tag"])}
    new_tags = {(k[0], v[1]) for k, v in tags.items() if k not in st_tags}
    st_urls = stored("post_urls", ["post_id", "url"])
    new_urls = {(pid, u) for pid, (sid, f) in surv.items() for u, _ in f["urls"]
                if u is not None and (pid, u) not in st_urls}
    st_m = stored("post_mentions", ["post_id", "source_user_id", "target_user_id"])
    new_m = {(pid, f["user_id"], int(m)) for pid, (sid, f) in surv.items()
             for m in f["mentions"] if m is not None and ID.fullmatch(m)} - st_m
    rejects = {(sid, "row") for sid, f in flat.items() if not f["valid"]}
    for pid, (sid, f) in surv.items():
        if f["bad_hashtags"]:
            rejects.add((sid, "hashtag"))
        if f["bad_symbols"]:
            rejects.add((sid, "symbol"))
        if any(m is None or not ID.fullmatch(m) for m in f["mentions"]):
            rejects.add((sid, "mention"))
        if any(u is None for u, _ in f["urls"]):
            rejects.add((sid, "url"))
    return {"users": new_users, "posts": new_posts, "post_tags": new_tags,
            "post_urls": new_urls, "post_mentions": new_m, "rejects": rejects,
            "processed": len(pending), "flat": flat}


@pytest.fixture(scope="module")
def model(data_dir):
    return model_load(os.path.join(data_dir, "sf0.01"))


def test_flatten_matches_model(spark, data_dir, model):
    from postlake.plans import batch

    rows = batch.flatten_posts(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert len(rows) == len(model["flat"])
    for r in rows:
        m = model["flat"][r["staging_id"]]
        assert r["valid"] == m["valid"], r["staging_id"]
        for c in ("post_id", "user_id", "repost_count", "favorite_count", "has_video",
                  "has_image", "created_at", "text", "user_name", "hashtags", "symbols"):
            got = int(r[c]) if c in ("post_id", "user_id") and r[c] is not None else r[c]
            assert got == m[c], (r["staging_id"], c)


def test_load_matches_model(spark, data_dir, model):
    store = working_store(spark, os.path.join(data_dir, "sf0.01"), "test-model")
    seeded = {t: store.read(t).count() for t in
              ("users", "posts", "post_tags", "post_urls", "post_mentions")}
    got = {r["table_name"]: r["rows_added"] for r in run_load(store, NOW).collect()}
    for t in ("users", "posts", "post_tags", "post_urls", "post_mentions", "rejects"):
        assert got[t] == len(model[t]), t
    assert got["processed"] == model["processed"]
    users = {int(r["user_id"]): r["user_name"] for r in store.read("users").collect()}
    for u, name in model["users"].items():
        assert users[u] == name
    tags = {(int(r["post_id"]), r["tag"]) for r in store.read("post_tags").collect()}
    assert model["post_tags"] <= tags
    assert store.read("post_tags").count() == seeded["post_tags"] + len(model["post_tags"])
    rejects = {(r["staging_id"], r["reason"]) for r in store.read("rejects").collect()}
    assert rejects == model["rejects"]


@pytest.fixture(scope="module")
def survivors(model):
    """Per post the staging id and flattened row that a load keeps."""
    kept = {}
    for sid, f in sorted(model["flat"].items()):
        if f["valid"]:
            kept.setdefault(f["post_id"], (sid, f))
    return kept


def plain(df, *cols):
    """Rows as a sorted list, with ids as integers."""
    return sorted((tuple(int(v) if isinstance(v, decimal.Decimal) else v for v in r)
                   for r in df.select(*cols).collect()), key=repr)


def test_previews_of_a_load_match_model(spark, data_dir, model):
    from postlake.plans import incremental as P

    sf = os.path.join(data_dir, "sf0.01")
    assert dict(plain(P.new_users(spark, sf), "user_id", "user_name")) == model["users"]
    assert {p for (p,) in plain(P.new_posts(spark, sf), "post_id")} == model["posts"]
    tags = plain(P.new_hashtags(spark, sf), "post_id", "tag") + plain(P.new_symbols(spark, sf), "post_id", "tag")
    assert len(tags) == len(set(tags)) and set(tags) == model["post_tags"]
    assert set(plain(P.new_urls(spark, sf), "post_id", "url")) == model["post_urls"]
    edges = plain(P.new_mentions(spark, sf), "post_id", "source_user_id", "target_user_id")
    assert len(edges) == len(set(edges)) and set(edges) == model["post_mentions"]


def test_entities_match_model(spark, data_dir, survivors):
    from postlake.plans import batch as B

    sf = os.path.join(data_dir, "sf0.01")
    each = {k: [(p, v) for p, (_, f) in survivors.items() for v in f[k]] for k in ("hashtags", "symbols", "urls", "mentions")}
    urls = [(p, *u) for p, u in each["urls"] if u[0] is not None]
    mentions = [(p, int(m)) for p, m in each["mentions"] if m is not None and ID.fullmatch(m)]
    assert plain(B.explode_hashtags(spark, sf), "post_id", "tag") == sorted(each["hashtags"], key=repr)
    assert plain(B.explode_symbols(spark, sf), "post_id", "tag") == sorted(each["symbols"], key=repr)
    assert plain(B.explode_urls(spark, sf), "post_id", "url", "expanded_url") == sorted(urls, key=repr)
    assert plain(B.explode_mentions(spark, sf), "post_id", "target_user_id") == sorted(mentions, key=repr)
    want = {("hashtag", p, fold(t)) for p, t in each["hashtags"]} | {("symbol", p, fold(t)) for p, t in each["symbols"]}
    want |= {("url", p, u) for p, u, _ in urls} | {("mention", p, str(m)) for p, m in mentions}
    assert plain(B.distinct_entities(spark, sf), "kind", "post_id", "value") == sorted(want, key=repr)
    tags = {(p, fold(t)) for k in ("hashtags", "symbols") for p, t in each[k]}
    assert dict(plain(B.top_pending_tags(spark, sf), "tag_key", "n_posts")) == Counter(t for _, t in tags)


def test_outcomes_match_model(spark, data_dir, model, survivors):
    from postlake.plans.incremental import staging_outcomes

    def outcome(sid, f):
        if not f["valid"]:
            return "rejected"
        if survivors[f["post_id"]][0] != sid:
            return "duplicate"
        return "loaded" if f["post_id"] in model["posts"] else "known"

    got = plain(staging_outcomes(spark, os.path.join(data_dir, "sf0.01")), "staging_id", "outcome")
    assert got == sorted(((sid, outcome(sid, f)) for sid, f in model["flat"].items()), key=repr)


def test_authors_and_posts_match_model(spark, data_dir, survivors):
    from postlake.plans import batch as B

    sf = os.path.join(data_dir, "sf0.01")
    cols = ["post_id", "user_id", "created_at", "text", "repost_count", "favorite_count", "has_video", "has_image",
            "quoted_post_id", "reply_to_user_id"]
    assert plain(B.project_posts(spark, sf), *cols) == sorted((tuple(f[c] for c in cols) for _, f in survivors.values()), key=repr)
    authors = {}
    for _, f in sorted(survivors.values(), key=lambda x: x[0]):
        authors.setdefault(f["user_id"], (f["user_id"], f["user_name"], f["screen_name"], f["verified"]))
    assert plain(B.project_users(spark, sf), "user_id", "user_name", "screen_name", "verified") == sorted(authors.values(), key=repr)


def test_second_load_restamps_older_copies(spark, data_dir):
    from postlake.plans.loads import load_arrivals

    sf = os.path.join(data_dir, "sf0.01")
    old = {r["staging_id"]: r for r in pq.read_table(os.path.join(sf, "staging.parquet")).to_pylist()}
    new = {r["staging_id"]: r for r in pq.read_table(os.path.join(sf, "staging_arrivals.parquet")).to_pylist()
           if r["staging_id"] not in old}
    later = NOW + dt.timedelta(days=1)
    batch = {sid: flatten(r["payload"]) for sid, r in new.items() if r["processed_at"] is None}
    again = {f["post_id"] for f in batch.values() if f["valid"]}
    want = {sid: r["processed_at"] or NOW for sid, r in (old | new).items()} | dict.fromkeys(batch, later)
    want |= {sid: later for sid, r in (old | new).items() if flatten(r["payload"])["post_id"] in again}
    got = load_arrivals(spark, sf).collect()
    assert {r["staging_id"]: r["processed_at"] for r in got} == want
    assert len(got) == len(want) and all(r["processed_flag"] for r in got)
