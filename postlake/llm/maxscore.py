"""Exact top-k search over integer vectors, as a term search with score bounds.

Each vector component is a term whose posting list holds that component of
every vector of a shard. For a query, terms whose bounds together cannot lift
a vector past the k-th best score so far are non-essential: postings of the
essential terms are added up for all vectors, and the others are looked up
only for vectors that can still reach the top k. The shards' results are
merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.common import partitions

# Vectors of one posting block, and the most vectors and queries (on average)
# that meet in one task.
BLOCK_VECTORS = 4_096
SHARD_VECTORS = 65_536
BLOCK_QUERIES = 2_048
# Non-essential terms are looked up this many at a time.
PROBE = 8


def quantize(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """``vec_id, terms``: floor(scale * x) of each component. Vectors that are
    null or hold a null, a NaN or an infinity are left out."""
    x = F.col(vector_col)
    sound = x.isNotNull() & F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return (vectors.filter(sound)
            .select(F.col(id_col).cast("long").alias("vec_id"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("terms")))


def _matrix(rows: pd.Series, width: int = 0) -> np.ndarray:
    """Terms by vectors; components a shorter vector lacks count as 0."""
    width = max([width, *map(len, rows)])
    out = np.zeros((len(rows), width), np.float64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


class Best:
    """The k best (score, vec_id) of one query so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0), np.empty(0, np.int64)

    @property
    def least(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def search_block(query: np.ndarray, own: int, postings: np.ndarray, low: np.ndarray, high: np.ndarray,
                 ids: np.ndarray, best: Best) -> None:
    """Add to ``best`` what one block of postings (term by vector) holds.
    ``low`` and ``high`` are each term's smallest and largest component."""
    bounds = np.maximum(query * low, query * high)
    order = np.argsort(np.maximum(query * high, query * low) - np.minimum(query * high, query * low))[::-1]
    # What the terms from each place on can add at most.
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0.0)
    weakest = np.minimum(query * low, query * high)[order]
    essential = len(order)
    if np.isfinite(best.least):
        # From here on, the bounds alone can't lift the weakest essential score to the top k.
        reach = np.append(0.0, np.cumsum(weakest)) + rest
        essential = max(1, int(np.argmax(reach < best.least)) if (reach < best.least).any() else len(order))
    part = query[order[:essential]] @ postings[order[:essential]]
    alive = np.flatnonzero((part + rest[essential] >= best.least) & (ids != own))
    part = part[alive]
    for at in range(essential, len(order), PROBE):
        terms = order[at:at + PROBE]
        part = part + query[terms] @ postings[np.ix_(terms, alive)]
        keep = part + rest[min(len(order), at + PROBE)] >= best.least
        alive, part = alive[keep], part[keep]
    best.add(part, ids[alive])


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the k
    largest inner products with other rows of ``vectors`` (both ``vec_id,
    terms``), ties to the smaller id; all of them where there are fewer. Rows
    whose id is the query's are no candidates. Components are whole numbers
    whose products stay below 2^53."""
    shards = max(partitions(vectors.sparkSession), -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def one(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Each shard of vectors meets each block of queries in a task of its own.
    dealt = vectors.select("vec_id", "terms", one(shards).alias("shard"), every(blocks).alias("block"))
    asked = queries.select("vec_id", "terms", every(shards).alias("shard"), one(blocks).alias("block"))

    def run(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        width = max([0, *map(len, rows["terms"]), *map(len, asked["terms"])])
        blocks = []
        for at in range(0, len(rows), BLOCK_VECTORS):
            part = rows.iloc[at:at + BLOCK_VECTORS]
            postings = np.ascontiguousarray(_matrix(part["terms"], width).T)
            blocks.append((postings, postings.min(1), postings.max(1), part["vec_id"].to_numpy()))
        found = []
        for own, query in zip(asked["vec_id"].to_numpy(), _matrix(asked["terms"], width), strict=True):
            best = Best(k)
            for block in blocks:
                search_block(query, own, *block, best)
            found.append(pd.DataFrame({"query_id": own, "vec_id": best.ids, "score": best.scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    parts = (dealt.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInPandas(run, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (parts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
