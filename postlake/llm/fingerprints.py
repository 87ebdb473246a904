"""Document fingerprints that stay alike when part of a text changes.

A fingerprint counts hashed byte triplets taken from a sliding window, writes
for each bucket in which quartile of all counts it lies, and adds the text's
length on a logarithmic scale. Two fingerprints are compared bucket by bucket,
with a difference score that has an upper bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import documents, map_rows, partitions

BUCKETS = 128
# Offsets of the second and third byte of the triplets that start at a byte.
TRIPLETS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4))
# Steps of the length code: lengths that differ by a tenth are one step apart.
LENGTH_BASE = math.log(1.1)
# Most that lengths can add to a difference, in bucket steps.
LENGTH_WEIGHT = 48
# Ranges of ids per shuffle partition, so that hashing spreads them evenly.
RANGES_PER_PARTITION = 16
MAX_RANGES = 50_000


def digest(text: str) -> str:
    """Fingerprint of one text: two hex digits of length, then two bits per
    bucket. Equal texts have equal fingerprints; texts under three bytes have
    no triplets and differ by length alone."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for salt, (j, k) in enumerate(TRIPLETS, 1):
        n = len(raw) - k
        if n > 0:
            mixed = (raw[:n] << 16 | raw[j:j + n] << 8 | raw[k:k + n]) * np.uint32(2654435761)
            mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(2246822519 + 2 * salt)
            counts += np.bincount(mixed >> np.uint32(33 - BUCKETS.bit_length()), minlength=BUCKETS)
    ranked = np.sort(counts)
    quartiles = ranked[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    length = min(255, round(math.log(len(raw) + 1) / LENGTH_BASE))
    return f"{length:02x}{packed.astype(np.uint8).tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """1 for equal fingerprints, falling to 0 as buckets and lengths differ."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (one, other))
    steps = sum(int(np.abs((a[1:] >> s & 3).astype(np.int8) - (b[1:] >> s & 3).astype(np.int8)).sum())
                for s in (0, 2, 4, 6))
    steps += min(LENGTH_WEIGHT, 2 * abs(int(a[0]) - int(b[0])))
    return 1.0 - steps / (3 * BUCKETS + LENGTH_WEIGHT)


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, fingerprint`` of every document (null text: empty)."""
    def rows(batches: Iterator[dict]):
        for b in batches:
            yield b["doc_id"], [len(t) for t in b["text"]], [digest(t) for t in b["text"]]

    return map_rows(documents(docs), "doc_id long, n_chars long, fingerprint string", rows)


def with_next(docs: DataFrame) -> DataFrame:
    """Every document beside its successor: ``doc_id, text, rank_range, copy``
    sorted so that each row's successor is the row after it.

    Ids are cut into ranges at ids that occur. The first document of a range
    is also sent to the end of the range before it (``copy``), so no range
    needs to see another one. Null ids come first."""
    low = -(1 << 63)
    rows = documents(docs).withColumn("key", F.coalesce("doc_id", F.lit(low)))
    n = min(MAX_RANGES, RANGES_PER_PARTITION * partitions(docs.sparkSession))
    found = rows.agg(F.min("key"), F.percentile_approx("key", [i / n for i in range(1, n)], 10 * n)).first()
    starts = np.array(sorted({found[0], *(found[1] or [])}) if found[0] is not None else [low], np.int64)

    def deal(batches: Iterator[dict]):
        for b in batches:
            keys = np.array(b["key"], np.int64)
            at = np.searchsorted(starts, keys, "right") - 1
            first = np.flatnonzero(starts[at] == keys)
            yield (b["doc_id"] + [b["doc_id"][i] for i in first],
                   b["text"] + [b["text"][i] for i in first],
                   [*at.tolist(), *((at[first] - 1) % len(starts)).tolist()],
                   [False] * len(keys) + [True] * len(first))

    dealt = map_rows(rows, "doc_id long, text string, rank_range int, copy boolean", deal)
    return (dealt.repartition(partitions(docs.sparkSession), "rank_range")
            .sortWithinPartitions("rank_range", "copy", F.col("doc_id").asc_nulls_first(),
                                  F.length("text"), F.xxhash64("text")))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited form of it, whose last half is
    replaced by as many characters from the start of the next document.

    Documents follow each other by ascending id, the first one after the last;
    rows that share an id follow by length. A single document follows itself.
    ``near_edited`` and ``near_next`` say how alike its fingerprint is to that
    of the edited text and of the next document."""
    import hashlib

    def rows(batches: Iterator[dict]):
        held = None
        for b in batches:
            out: list[tuple] = []
            for doc_id, text, part, copy in zip(b["doc_id"], b["text"], b["rank_range"], b["copy"], strict=True):
                mark = digest(text)
                if held and held[2] == part:
                    own, old, _, old_mark = held
                    half = len(old) // 2
                    edited = old[:len(old) - half] + text[:half]
                    edited_mark = digest(edited)
                    out.append((own, len(old), hashlib.sha256(edited.encode()).hexdigest(), old_mark,
                                edited_mark, likeness(old_mark, edited_mark), likeness(old_mark, mark)))
                held = None if copy else (doc_id, text, part, mark)
            if out:
                yield tuple(zip(*out, strict=True))

    return map_rows(with_next(docs),
                    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                    "edited_fingerprint string, near_edited double, near_next double", rows)
