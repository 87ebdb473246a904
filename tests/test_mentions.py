"""Ranks and triangles of mention graphs, against direct computations. All users
are made up."""

import random
from itertools import combinations

import numpy as np
import pytest

from postlake.operators import mentions as M

EDGES = "post_id long, source_user_id long, target_user_id long"


def graph(kind):
    rng = random.Random(4)
    if kind == "star":  # one user that all others mention, and some of them each other
        pairs = [(k, 0) for k in range(1, 60)] + [(k, k + 1) for k in range(1, 30)]
    elif kind == "ring":  # walks never end, and two users are in none
        pairs = [(k, (k + 1) % 9) for k in range(9)] + [(20, 20), (21, 3)]
    else:
        pairs = [(rng.randrange(25), min(24, int(rng.expovariate(0.2)))) for _ in range(160)]
    return [(i % 70, a, b) for i, (a, b) in enumerate(pairs)]


def ranks(edges):
    users = sorted({u for _, *ends in edges for u in ends})
    at = {u: k for k, u in enumerate(users)}
    links = np.zeros((len(users), len(users)))
    for _, a, b in set(edges):
        links[at[b], at[a]] += a != b
    out = links.sum(0)
    step = np.where(out > 0, 0.85 * links / np.maximum(out, 1) + 0.15 / len(users), 1 / len(users))
    share = np.linalg.solve(np.vstack([(step - np.eye(len(users)))[1:], np.ones(len(users))]), np.eye(len(users))[-1])
    return {u: (share[k], int((links[k] > 0).sum())) for u, k in at.items()}


@pytest.mark.parametrize("kind", ["star", "ring", "random"])
def test_ranks_are_those_of_the_exact_walk(spark, kind):
    edges = graph(kind)
    found = {r.user_id: r for r in M.rank(spark.createDataFrame(edges + edges[:3], EDGES)).collect()}
    want = ranks(edges)
    assert found.keys() == want.keys() and sum(r["rank"] for r in found.values()) == pytest.approx(1)
    for user, (share, by) in want.items():
        assert found[user]["rank"] == pytest.approx(share, rel=1e-4) and found[user].mentioned_by == by


@pytest.mark.parametrize("kind", ["star", "random"])
def test_triangles_equal_counting_all_pairs(spark, kind):
    edges = graph(kind) + [(99, 500, 500)]
    near = {}
    for _, a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    near = {u: n - {u} for u, n in near.items()}
    found = M.triangles(spark.createDataFrame(edges, EDGES)).collect()
    assert len(found) == len(near)
    for r in found:
        closed = sum(b in near[a] for a, b in combinations(near[r.user_id], 2))
        pairs = len(near[r.user_id]) * (len(near[r.user_id]) - 1) // 2
        assert (r.neighbours, r.triangles) == (len(near[r.user_id]), closed)
        assert r.closed_share == (pytest.approx(closed / pairs) if pairs else None)


def test_no_mentions_give_no_users(spark):
    none = spark.createDataFrame([], EDGES)
    assert M.rank(none).collect() == [] and M.triangles(none).collect() == []
