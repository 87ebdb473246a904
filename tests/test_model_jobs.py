"""Collection, staging and report jobs checked against a plain-Python model of
the same rules, row by row, over the sf0.01 tables."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from postlake.operators.search import FLOOR_ID
from postlake.plans import batch, checks, collection, loads, recovery, relations, streams
from postlake.schemas import WIDTHS
from tests.test_model_sf import ID, NOW, flatten, fold, get, parse, plain, text_of, to_id

REQUIRED = ("post_id", "user_id", "user_name", "text", "created_at")
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def table(sf, name):
    return pq.read_table(os.path.join(sf, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def staging(sf):
    """Every staging row with its flattened payload as ``flat``."""
    return sorted((r | {"flat": flatten(r["payload"])} for r in table(sf, "staging")), key=lambda r: r["staging_id"])


@pytest.fixture(scope="module")
def archive(staging):
    """The first valid copy of each post."""
    kept = {}
    for r in staging:
        if r["flat"]["valid"]:
            kept.setdefault(r["flat"]["post_id"], r)
    return kept


def carries(flat, term):
    return fold(term[1:]) in map(fold, flat["hashtags" if term[0] == "#" else "symbols"])


@pytest.fixture(scope="module")
def matches(sf, archive):
    return [(t["term"], p) for t in table(sf, "watch_terms") for p, r in archive.items() if carries(r["flat"], t["term"])]


@pytest.fixture(scope="module")
def shards(sf):
    """(term, shard) -> (lo, hi)"""
    found = {}
    for r in table(sf, "search_heads"):
        fields = (r["cursor"] or "").split("-")
        if len(fields) < 3 or not fields[2].isdigit() or int(fields[2]) <= FLOOR_ID:
            continue
        newest = int(fields[2])
        width = (newest - FLOOR_ID) // 10
        for i in range(10):
            hi = newest - i * width
            found[r["term"], i] = (FLOOR_ID if i == 9 else hi - width, hi)
    return found


def shard_of(shards, term, post_id):
    return next((i for i in range(10) if (s := shards.get((term, i))) and s[0] < post_id <= s[1]), None)


def test_matches_by_shard_and_day(spark, sf, archive, matches, shards):
    held = Counter((t, shard_of(shards, t, p)) for t, p in matches)
    assert plain(collection.shard_coverage(spark, sf), "term", "shard", "lo", "hi", "n_posts") == sorted(
        ((*k, *span, held[k]) for k, span in shards.items()), key=repr)
    days = defaultdict(list)
    for t, p in matches:
        days[t, archive[p]["flat"]["created_at"].date()].append(archive[p]["flat"]["user_id"])
    assert days and plain(collection.watchlist_daily_counts(spark, sf), "term", "day", "n_posts", "n_authors") == sorted(
        ((*k, len(users), len(set(users))) for k, users in days.items()), key=repr)


def test_posts_of_each_day_window(spark, sf, archive):
    days = {(r["term"], r["start_date"] + i * DAY) for r in table(sf, "day_ranges") if r["start_date"] and r["end_date"]
            for i in range(1, (r["end_date"] - r["start_date"]).days + 1)}
    by_day = defaultdict(list)
    for p, r in archive.items():
        by_day[r["flat"]["created_at"].date()].append((p, r["flat"]))
    want = [(t, d, f"{t} since:{d - DAY} until:{d}", p) for t, d in days for p, f in by_day[d - DAY] if carries(f, t)]
    assert want and plain(collection.collect_day_windows(spark, sf), "term", "day", "query", "post_id") == sorted(want, key=repr)


def test_the_archive_lands_again_by_shard(spark, sf, matches, shards):
    want = [(t, s, p, NOW) for t, p in matches if (s := shard_of(shards, t, p)) is not None]
    assert want and plain(loads.collect_from_archive(spark, sf), "term", "shard", "post_id", "ingested_at") == sorted(want, key=repr)


def test_missing_and_overlong_values(spark, sf, staging):
    pending = [r for r in staging if r["processed_at"] is None]
    want = [(r["staging_id"], c) for r in pending for c in REQUIRED if r["flat"][c] is None]
    assert want and plain(checks.check_required(spark, sf), "staging_id", "column_name") == sorted(want, key=repr)

    posts, users, tags, values = {}, {}, {}, set()
    for r in pending:
        if r["flat"]["valid"]:
            posts.setdefault(r["flat"]["post_id"], r)
    for p, r in posts.items():
        users.setdefault(r["flat"]["user_id"], r)
        for kind in ("hashtags", "symbols"):
            for t in r["flat"][kind]:
                tags[p, fold(t)] = min(tags.get((p, fold(t)), (kind, t)), (kind, t))
        for url, expanded in r["flat"]["urls"]:
            if url is not None:
                values |= {("url", p, url), ("expanded_url", p, expanded)}
    values |= {("tag", p, t) for (p, _), (_, t) in tags.items()}
    for u, r in users.items():
        image = get(parse(r["payload"]), "user", "profile_image_url")
        values |= {("user_name", u, r["flat"]["user_name"]), ("screen_name", u, r["flat"]["screen_name"]),
                   ("profile_image_url", u, image if isinstance(image, str) else None)}
    want = [(c, str(k), len(v)) for c, k, v in values if v is not None and len(v) > WIDTHS[c]]
    assert want and plain(checks.check_lengths(spark, sf), "column_name", "row_key", "length") == sorted(want, key=repr)


def key_of(row):
    doc = parse(row["payload"])
    return to_id(text_of(get(doc, "id_str"))) if isinstance(doc, dict) else None


def test_copies_and_keys_of_staged_rows(spark, sf, staging):
    keys = {r["staging_id"]: key_of(r) for r in staging}
    assert plain(batch.scan_table(spark, sf), "staging_id", "ingested_at", "processed_at", "processed_flag", "post_id") == sorted(
        ((r["staging_id"], r["ingested_at"], r["processed_at"], r["processed_at"] is not None, keys[r["staging_id"]])
         for r in staging), key=repr)
    copies = defaultdict(list)
    for r in staging:
        if keys[r["staging_id"]] is not None:
            copies[keys[r["staging_id"]]].append(r)
    want = [(p, len(c), c[0]["staging_id"], min(r["ingested_at"] for r in c), max(r["ingested_at"] for r in c),
             sum(r["processed_at"] is None for r in c)) for p, c in copies.items()]
    assert plain(batch.staging_duplicates(spark, sf), "post_id", "n_copies", "first_staging_id", "first_ingested_at",
                 "last_ingested_at", "n_pending") == sorted(want, key=repr)


@pytest.mark.parametrize("restamp", [False, True])
def test_stamps_of_a_batch(spark, sf, staging, restamp):
    batch_posts = {r["flat"]["post_id"] for r in staging if r["processed_at"] is None and r["flat"]["valid"]}
    want = [(r["staging_id"], NOW if r["processed_at"] is None or restamp and key_of(r) in batch_posts else r["processed_at"], True)
            for r in staging]
    got = loads.mark_processed(spark, sf, restamp=restamp)
    assert plain(got, "staging_id", "processed_at", "processed_flag") == sorted(want, key=repr)


def test_a_store_rebuilt_from_all_staged_rows(spark, sf, staging, archive):
    got = {r["table_name"]: r["rows_added"] for r in loads.rebuild_store(spark, sf).collect()}
    flats = {p: r["flat"] for p, r in archive.items()}
    rejects = sum(not r["flat"]["valid"] for r in staging)
    for f in flats.values():
        rejects += bool(f["bad_hashtags"]) + bool(f["bad_symbols"]) + any(u is None for u, _ in f["urls"])
        rejects += any(m is None or not ID.fullmatch(m) for m in f["mentions"])
    assert got == {
        "users": len({f["user_id"] for f in flats.values()}), "posts": len(flats),
        "post_tags": len({(p, fold(t)) for p, f in flats.items() for t in f["hashtags"] + f["symbols"]}),
        "post_urls": len({(p, u) for p, f in flats.items() for u, _ in f["urls"] if u is not None}),
        "post_mentions": len({(p, int(m)) for p, f in flats.items() for m in f["mentions"] if m is not None and ID.fullmatch(m)}),
        "rejects": rejects}


def test_new_users_join_the_stored_ones(spark, sf, staging):
    stored = {r["user_id"]: (r["user_name"], r["created_at"], r["ingested_at"], r["updated_at"]) for r in table(sf, "users")}
    posts, users = set(), {}
    for r in staging:
        f = r["flat"]
        if r["processed_at"] is None and f["valid"] and f["post_id"] not in posts:
            posts.add(f["post_id"])
            users.setdefault(f["user_id"], (f["user_name"], None, NOW, None))
    assert users.keys() - stored.keys()
    assert plain(loads.append_table(spark, sf), "user_id", "user_name", "created_at", "ingested_at", "updated_at") == sorted(
        ((u, *v) for u, v in (users | stored).items()), key=repr)


@pytest.fixture(scope="module")
def records(sf):
    """Every record of every distinct page, in the order it is staged."""
    pages = {(p["run_id"], p["shard"], p["page_no"], json.dumps(p, default=str, sort_keys=True)): p["records"] or []
             for p in table(sf, "result_pages")}
    return [(*k[:3], i, r) for k, page in sorted(pages.items(), key=lambda kv: kv[0]) for i, r in enumerate(page) if r is not None]


def test_records_become_pending_rows(spark, sf, records):
    got = sorted((tuple(r) for r in collection.stage_records(spark, sf).collect()), key=lambda r: r[:4])
    assert len(got) == len(records) > 0
    for row, (*place, record) in zip(got, records, strict=True):
        assert list(row[:4]) == place and json.loads(row[4]) == record and row[5:] == (NOW, False, None)


def test_staged_records_follow_the_stored_rows(spark, sf, staging, records):
    def id_text(payload):
        return text_of(get(parse(payload), "id_str"))

    last = staging[-1]["staging_id"]
    want = [(r["staging_id"], id_text(r["payload"]), r["ingested_at"], r["processed_at"]) for r in staging]
    want += [(last + n, r["id_str"], NOW, None) for n, (*_, r) in enumerate(records, 1)]
    assert plain(loads.append_staging(spark, sf), "staging_id", "post_id_text", "ingested_at", "processed_at") == sorted(want, key=repr)


@pytest.fixture(scope="module")
def captures(staging):
    """Valid staged rows in the order they arrived, with their author's profile."""
    found = []
    for r in sorted(staging, key=lambda r: (r["ingested_at"], r["staging_id"])):
        f = r["flat"]
        if f["valid"]:
            image = get(parse(r["payload"]), "user", "profile_image_url")
            profile = (f["user_name"], f["screen_name"], image if isinstance(image, str) else None, f["verified"])
            found.append(r | {"profile": profile})
    return found


PROFILE = ("user_name", "screen_name", "profile_image_url", "verified")


def test_profiles_over_time(spark, sf, captures):
    seen = defaultdict(dict)
    for r in captures:
        seen[r["flat"]["user_id"]][r["ingested_at"]] = r["profile"]
    made = defaultdict(list)
    for p in table(sf, "posts"):
        made[p["user_id"]].append(p["created_at"])
    want = []
    for user, shown in seen.items():
        periods, last = [], (None,) * 4
        for time, profile in shown.items():
            last = tuple(b if a is None else a for a, b in zip(profile, last, strict=True))
            if not periods or periods[-1][1] != last:
                periods.append((time, last))
        for i, (start, profile) in enumerate(periods):
            end = periods[i + 1][0] if i + 1 < len(periods) else None
            want.append((user, start, end, *profile, sum((i == 0 or t >= start) and (end is None or t < end) for t in made[user])))
    assert len(want) > len(seen)
    assert plain(relations.author_history(spark, sf), "user_id", "valid_from", "valid_to", *PROFILE, "posts") == sorted(want, key=repr)


def test_counts_one_day_after_posting(spark, sf, archive, captures):
    known = {"repost_count": defaultdict(dict), "favorite_count": defaultdict(dict)}
    for r in captures:
        for c, counts in known.items():
            if r["flat"][c] is not None:
                counts[r["flat"]["post_id"]][r["ingested_at"]] = r["flat"][c]

    def estimate(counts, at):
        before, after = max((t for t in counts if t <= at), default=None), min((t for t in counts if t >= at), default=None)
        if before is None or after is None:
            return None
        share = (at - before) / (after - before) if after > before else 0
        return counts[before] + (counts[after] - counts[before]) * share

    want = {p: tuple(estimate(c[p], r["flat"]["created_at"] + DAY) for c in known.values()) for p, r in archive.items()}
    want = {p: v for p, v in want.items() if v != (None, None)}
    got = {int(r["post_id"]): (r["reposts"], r["favorites"]) for r in relations.reach_at_same_age(spark, sf).collect()}
    assert got.keys() == want.keys() and want
    for p, values in want.items():
        assert got[p] == pytest.approx(values), p


def test_hourly_tags(spark, sf, captures):
    held = defaultdict(set)
    for r in captures:
        f = r["flat"]
        if r["ingested_at"] - f["created_at"] <= DAY:
            for t in f["hashtags"] + f["symbols"]:
                held[f["created_at"].replace(minute=0, second=0), fold(t)].add(f["post_id"])
    want = [(h, t, len(p), sum(len(held.get((h - dt.timedelta(hours=i), t), ())) for i in range(1, 25))) for (h, t), p in held.items()]
    assert want and plain(streams.stream_trending_tags(spark, sf), "hour", "tag", "posts", "posts_before") == sorted(want, key=repr)


def test_posts_that_collection_missed(spark, sf, matches, shards):
    accepted = set(plain(collection.accept_pages(spark, sf), "run_id", "shard", "page_no"))
    held = {True: set(), False: set()}
    terms = set()
    for page in table(sf, "result_pages"):
        terms.add(page["term"])
        for r in page["records"] or []:
            if r and to_id(r["id_str"]) is not None:
                held[(page["run_id"], page["shard"], page["page_no"]) in accepted].add((page["term"], to_id(r["id_str"])))
    want = [(t, p, s, "dropped" if (t, p) in held[False] else "unreached") for t, p in matches
            if t in terms and (t, p) not in held[True] and (s := shard_of(shards, t, p)) is not None]
    assert want and plain(recovery.recover_missed_posts(spark, sf), "term", "post_id", "shard", "reason") == sorted(want, key=repr)
