"""Operators that relate texts or vectors to all others, against brute force.
All rows are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from postlake.llm import backoff, graph, maxscore, repeats, similar
from postlake.llm.words import words

SCHEMA = "doc_id long, text string, name string, part int, home double"


def table(spark, docs):
    return spark.createDataFrame([(i, t, "x", 1, 2.0) for i, t in docs], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def near_copies(seed, n=500):
    rng = random.Random(seed)
    vocabulary = [f"W{i}é" for i in range(2000)]
    docs = []
    for i in range(n):
        if docs and rng.random() < 0.7:
            words = (rng.choice(docs[-60:])[1] or "").split()
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                if words:
                    at = rng.randrange(len(words))
                    words[at:at + rng.randint(0, 2)] = rng.choices(vocabulary, k=rng.randint(0, 2))
        else:
            words = rng.choices(vocabulary, k=rng.choice([0, 1, 3, 5, 6, 8, 9, 12, 15, 20, 30, 60, 150, 400]))
        docs.append((i * 3 + 1, " ".join(words) if rng.random() > 0.01 else None))
    return docs


def groups_by_force(docs):
    sets = []
    for _, text in docs:
        words = split(text)
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (i, _) in zip(group, docs):
        least[g] = min(i, least.get(g, i))
    return {i: (len(s), least[g]) for (i, _), s, g in zip(docs, sets, group)}


@pytest.mark.parametrize("limits", [{}, {"part_bytes": 3000, "group_sets": 3}])
def test_groups_of_similar_documents(spark, limits):
    docs = near_copies(len(limits))
    found = similar.group_similar(table(spark, docs), **limits).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_force(docs)


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(5)
    for size in [*range(1, 40), 100, 700]:
        for _ in range(20):
            whole = rng.integers(0, 1 << 63, size * 2, dtype=np.uint64)
            common = math.ceil(0.8 * size)
            more = rng.integers(0, size - common + 1)
            one, other = np.sort(whole[:common + more]), np.sort(np.append(whole[:common], whole[size:size + size - common - more]))
            assert np.intersect1d(similar.index(one), similar.index(other)).size


def test_groups_of_odd_tables(spark):
    rows = [(5, "one two"), (5, "one two"), (None, "one two"), (7, ""), (7, None), (9, "three")]
    found = similar.group_similar(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_shingles) for r in found) == Counter([(5, 1), (5, 1), (None, 1), (7, 0), (7, 0), (9, 1)])
    assert similar.group_similar(table(spark, [])).count() == 0


def test_copies_without_an_id_keep_their_group(spark):
    text = " ".join(f"w{i}" for i in range(60))
    other = " ".join(f"v{i}" for i in range(60))
    docs = table(spark, [(8, text), (None, text), (4, text + " end"), (None, other), (None, other + " end"), (6, "alone")])
    found = Counter((r.doc_id, r.component_id) for r in similar.group_similar(docs).collect())
    assert found == Counter([(8, 4), (None, 4), (4, 4), (None, None), (None, None), (6, 6)])
    kept = [(r.doc_id, r.text[:2]) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert Counter(kept) == Counter([(4, "w0"), (None, "v0"), (6, "al")])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in graph.components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def kept_by_force(docs, length=50):
    seen, out = set(), {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        raw = (text or "").encode()
        strings = [raw[k:k + length] for k in range(len(raw) - length + 1)]
        gone = np.zeros(len(raw), bool)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k:k + length] = True
        seen.update(strings)
        out[i] = (bytes(np.frombuffer(raw, np.uint8)[~gone]), int(gone.sum()),
                  int((np.diff(np.append(0, gone).astype(int)) == 1).sum()))
    return out


@pytest.mark.parametrize("part_bytes", [8 << 20, 2000])
def test_repeated_passages_go_but_the_first(spark, part_bytes):
    rng = random.Random(part_bytes)
    vocabulary = ["".join(rng.choices("abcé\0", k=rng.randint(1, 6))) for _ in range(60)]
    passages = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(8)]
    docs = []
    for i in range(100):
        parts = [rng.choice(passages)[rng.randint(0, 30):rng.randint(50, 120)] if rng.random() < 0.5
                 else " ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(rng.randint(0, 8))]
        docs.append((i * 3, "ab" * rng.randint(10, 200) if i % 17 == 0 else " ".join(parts)))
    docs[9], docs[20] = (docs[9][0], docs[4][1]), (docs[20][0], None)
    found = repeats.drop_repeats(table(spark, docs), part_bytes=part_bytes).collect()
    assert {r.row.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == kept_by_force(docs)
    assert found[0].row.home == 2.0


def test_repeats_in_odd_tables(spark):
    long = "The same long passage stands here, and it is over fifty bytes long."
    found = repeats.drop_repeats(table(spark, [(None, long), (3, long), (3, long), (4, long + "!")])).collect()
    assert sorted((r.row.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (3, len(long)), (3, len(long)), (4, len(long))]
    assert repeats.drop_repeats(table(spark, [])).count() == 0


def scores_by_force(docs, order):
    words = [split(t) for _, t in docs]
    runs = [Counter(tuple(ws[i:i + n]) for n in range(1, order + 1) for i in range(len(ws) - n + 1)) for ws in words]
    count = sum(runs, Counter())
    out = {}
    for (i, _), ws, own in zip(docs, words, runs):
        total = 0.0
        for k in range(len(ws)):
            longest = min(order, k + 1)
            for n in range(longest, 0, -1):
                run = tuple(ws[k - n + 1:k + 1])
                others = count[run] - own[run]
                if n == 1:
                    chance = max(0.5, others) / max(1, sum(map(len, words)) - len(ws))
                elif others:
                    chance = others / (count[run[:-1]] - own[run[:-1]])
                else:
                    continue
                total += math.log(chance * 0.4 ** (longest - n))
                break
        out[i] = total
    return out


@pytest.mark.parametrize("part_bytes", [8 << 20, 500])
@pytest.mark.parametrize("order", [2, 3, 4])
def test_backoff_scores(spark, part_bytes, order):
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choices("a b c D e f g h".split(), k=rng.randint(0, 30)))) for i in range(80)] + [(90, None), (91, "unheard")]
    found = {r.doc_id: r for r in backoff.score_documents(table(spark, docs), order, part_bytes).collect()}
    for i, want in scores_by_force(docs, order).items():
        assert found[i].log_score == pytest.approx(want), i
    assert found[90].mean_score is None


def test_runs_of_frequent_words_are_sent_in_few_bytes():
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.3, 400) % 5000) for _ in range(300)]
    frequent = np.unique(np.concatenate([words(t) for t in texts]))
    runs = {tuple(ws[i:i + n]) for ws in map(split, texts) for n in (1, 2, 3) for i in range(len(ws) - n + 1)}
    for known, most in [(frequent, 4.5), (frequent[::2], 6.4), (frequent[:0], 7)]:
        assert len(np.unique(backoff.all_runs(texts, 3, known)[0])) == len(runs)
        sent = list(backoff.tabulate(texts, 3, 8, known))
        assert sum(len(r) + len(c) for _, r, c in sent) < most * len(runs)
        sizes = [len(backoff.from_planes(r, "<u8")) for _, r, _ in sent]
        assert sum(sizes) == len(runs) and max(sizes) < 1.1 * min(sizes)


def test_backoff_scores_of_an_empty_table(spark):
    assert backoff.score_documents(table(spark, [])).count() == 0


def test_common_pairs_in_a_new_order_score_lower(spark):
    docs = [(i, "the cat sat" if i % 2 else "a cat ran") for i in range(10)] + [(10, "the cat ran")]
    found = {r.doc_id: r.log_score for r in backoff.score_documents(table(spark, docs)).collect()}
    assert found[10] < found[1] - 0.5


def test_exact_vector_search(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(0, 0.2, 16).astype(np.float32)]) for i in range(0, 900, 3)]
    vectors += [(1000 + i, vectors[5][1]) for i in range(15)]
    odd = [(2001, None), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [float("inf")] * 16)]
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id long, embedding array<float>, terms string")
    terms = maxscore.quantize(df)
    found = maxscore.search(terms, terms.filter("vec_id % 100 = 0"), 10).collect()
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors}
    want = []
    for q in whole:
        if q % 100 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)
    few = maxscore.search(terms.limit(3), terms.limit(3), 10)
    assert few.count() == 6
    assert maxscore.search(terms.limit(0), terms.limit(0), 10).count() == 0
