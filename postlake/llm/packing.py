"""Packing documents into as few fixed-length token sequences as possible.

Pieces are dealt at random into regions of bounded size. For each region
several islands evolve a population of packings with a grouping genetic
algorithm: a child takes whole well-filled sequences from one parent, keeps
the sequences of the other that share no piece with them, and best-fits what
is left over. Between epochs each island sends its best packing to the next
one, through a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import documents, map_rows
from postlake.llm.tokens import byte_vocabulary
from postlake.runtime import materialize

CAPACITY = 2048
REGION_PIECES = 8_000
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
CHILDREN = 10


def cut(docs: DataFrame, rank_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenise each whole text, close it with ``end_id`` and cut it into
    pieces of ``capacity`` tokens, of which only the first may be shorter:
    ``doc_id, piece, start, length, ids_crc32``. Null and empty texts give one
    piece that holds the end id alone."""
    def rows(batches: Iterator[dict]):
        vocabulary = byte_vocabulary(rank_file)
        for b in batches:
            out = []
            for doc_id, text in zip(b["doc_id"], b["text"], strict=True):
                ids = vocabulary.encode(text, end_id)
                starts = [*range(-(-len(ids) % capacity), len(ids), capacity)]
                for k, start in enumerate(starts):
                    part = ids[max(0, start):start + capacity]
                    out.append((doc_id, k, max(0, start), len(part), zlib.crc32(part.tobytes())))
            yield tuple(zip(*out, strict=True))

    return map_rows(documents(docs), "doc_id long, piece int, start long, length long, ids_crc32 long", rows)


class Room:
    """Open sequences by the room they have left; finds the tightest fit."""

    def __init__(self, capacity: int):
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.mask = 0

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self.mask |= 1 << room

    def take(self, length: int) -> tuple[int, int] | None:
        fits = self.mask >> length
        if not fits:
            return None
        room = length + (fits & -fits).bit_length() - 1
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.mask ^= 1 << room
        return sequence, room


def best_fit(lengths: np.ndarray, order: np.ndarray, held: np.ndarray, capacity: int) -> np.ndarray:
    """Put the pieces in ``order`` into the sequences of ``held`` (-1: no
    sequence yet) or into new ones, each where least room is left."""
    held = held.copy()
    placed = held >= 0
    loads = np.bincount(held[placed], weights=lengths[placed]).astype(int).tolist()
    room = Room(capacity)
    for sequence, load in enumerate(loads):
        room.add(sequence, capacity - load)
    n = len(loads)
    sizes = lengths.tolist()
    for item in order.tolist():
        size = sizes[item]
        found = room.take(size)
        if found is None:
            found, n = (n, capacity), n + 1
        held[item] = found[0]
        room.add(found[0], found[1] - size)
    return held


def fewest(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs at least: pieces longer than half of
    the capacity never share one, and the others fill what room is left."""
    total = -(-int(lengths.sum()) // capacity)
    large = lengths[lengths > capacity // 2]
    for least in np.unique(lengths[lengths <= capacity // 2]):
        alone = large[large > capacity - least]
        paired = large[large <= capacity - least]
        small = lengths[(lengths >= least) & (lengths <= capacity // 2)].sum()
        rest = small - (len(paired) * capacity - paired.sum())
        total = max(total, len(alone) + len(paired) + max(0, -(-int(rest) // capacity)))
    return max(total, len(large))


def worth(lengths: np.ndarray, held: np.ndarray) -> tuple[int, float]:
    """Order of packings: fewer sequences first, then fuller full ones."""
    loads = np.bincount(held, weights=lengths)
    return len(loads), -float((loads ** 2).sum())


def crossover(lengths: np.ndarray, one: np.ndarray, other: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """Inject well-filled sequences of ``other`` whole into ``one``, drop the
    sequences of ``one`` that hold any of their pieces, and best-fit the rest."""
    loads = np.bincount(other, weights=lengths)
    chosen = (loads >= np.quantile(loads, 0.3)) & (rng.random(len(loads)) < rng.uniform(0.1, 0.5))
    injected = chosen[other]
    broken = np.zeros(one.max() + 1, bool)
    broken[one[injected]] = True
    own = np.bincount(one, weights=lengths)
    broken |= own < np.quantile(own, 0.02)
    child = np.where(injected, other + len(own), np.where(broken[one], -1, one))
    kept = child >= 0
    child[kept] = np.unique(child[kept], return_inverse=True)[1]
    loose = np.flatnonzero(~kept)
    # Mostly longest first; a little noise tries other orders.
    order = loose[np.argsort(-lengths[loose] * rng.uniform(0.97, 1, len(loose)), kind="stable")]
    return best_fit(lengths, order, child, capacity)


def evolve(lengths: np.ndarray, packings: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing after one epoch on one island."""
    rng = np.random.default_rng(seed)
    least = fewest(lengths, capacity)
    nothing = np.full(len(lengths), -1)
    while len(packings) < POPULATION:
        noise = rng.uniform(0.9 if packings else 1, 1, len(lengths))
        packings.append(best_fit(lengths, np.argsort(-lengths * noise, kind="stable"), nothing, capacity))
        if worth(lengths, packings[-1])[0] <= least:
            return packings[-1]
    for _ in range(CHILDREN):
        packings.sort(key=lambda p: worth(lengths, p))
        if worth(lengths, packings[0])[0] <= least:
            break
        a, b = rng.choice(len(packings), 2, replace=False)
        packings[-1] = crossover(lengths, packings[a], packings[b], capacity, rng)
    return min(packings, key=lambda p: worth(lengths, p))


_STATE = "region int, island int, lengths binary, packing binary"


def pack(pieces: DataFrame, capacity: int = CAPACITY, region_pieces: int = REGION_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id, piece, start,
    length, ids_crc32``), none longer than ``capacity``; offsets in a sequence
    run without gaps from 0. Repeated rows are packed each for itself, and an
    empty table gives an empty result."""
    pieces = materialize(pieces)
    regions = max(1, round(pieces.count() / region_pieces))
    # By place, not by content: copies of a row would all meet in one region.
    dealt = pieces.withColumn("region", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(regions)).cast("int"))

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = np.sort(rows["length"].to_numpy())[::-1].astype("<i4").tobytes()
        return pd.DataFrame({"region": rows["region"].iloc[0], "island": range(ISLANDS),
                             "lengths": lengths, "packing": None})

    def epoch(number: int):
        def run(key, rows):
            region, island = int(key[0]), int(key[1])
            lengths = np.frombuffer(rows["lengths"].iloc[0], "<i4").astype(np.int64)
            known = sorted(p for p in rows["packing"] if p is not None)
            best = evolve(lengths, [np.frombuffer(p, "<i4").astype(np.int64) for p in known], capacity,
                          (region * ISLANDS + island) * EPOCHS + number).astype("<i4").tobytes()
            # The elite stays and also moves on to the next island.
            return pd.DataFrame({"region": region, "island": [island, (island + 1) % ISLANDS],
                                 "lengths": rows["lengths"].iloc[0], "packing": best})

        return run

    state = dealt.groupBy("region").applyInPandas(settle, _STATE)
    for number in range(EPOCHS):
        state = state.groupBy("region", "island").applyInPandas(epoch(number), _STATE)

    def place(rows: pd.DataFrame, packings: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        lengths = rows["length"].to_numpy()
        best = min((np.frombuffer(p, "<i4").astype(np.int64) for p in sorted(packings["packing"])),
                   key=lambda p: worth(lengths, p))
        order = np.argsort(best, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.flatnonzero(np.diff(best[order], prepend=-1))
        before = np.repeat(ends[first] - lengths[order][first], np.diff([*first, len(order)]))
        return rows.iloc[order].assign(sequence_id=(rows["region"].to_numpy()[order].astype(np.int64) << 32) + best[order],
                                       offset=ends - lengths[order] - before).drop(columns="region")

    return (dealt.groupBy("region").cogroup(state.groupBy("region"))
            .applyInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                  "sequence_id long, offset long"))


def pack_documents(docs: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack all documents; one row per piece."""
    return pack(cut(docs, rank_file, capacity), capacity)
