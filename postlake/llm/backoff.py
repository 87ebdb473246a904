"""Scores texts with a language model of the corpus they belong to.

The model is stupid backoff: the score of a word is how often it follows the
words before it, relative to how often those occur; where a longer run of words
was never seen, a shorter one counts, at a discount. Each document is scored by
the counts of all other documents, so text that only it has can't vouch for
itself.

Counts of all runs are kept in tables partitioned by hash. Parts of the corpus
send each of their runs there once, with its count, and get back the corpus-wide
counts alone, in the same order. Runs of frequent words are named by short codes
of these words, all others by a 64-bit hash, so that less has to be sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from postlake.llm.common import arrow_schema, deal, documents, map_rows, parts_for
from postlake.llm.words import chains, words
from postlake.runtime import materialize

# Words in the longest run that is counted.
ORDER = 3
DISCOUNT = 0.4
# What a word that no other document has counts as.
UNSEEN = 0.5
PART_BYTES = 8 << 20
# Bits of a frequent word's code, and the longest run whose codes take fewer bits
# than a hash.
CODE_BITS = 16
CODED_WORDS = 3
# Parts of the corpus in which frequent words are looked for.
CODE_PARTS = 4


def planes(values: np.ndarray) -> bytes:
    """Whole numbers packed for a shuffle: their first bytes together, then their
    second ones and so on, so that those that are much alike compress well."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), 1)


def from_planes(raw: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(size, -1).T).view(kind).ravel()


@F.pandas_udf(BinaryType())
def pack(texts: pd.Series) -> pd.Series:
    """Each text on its own, compressed for a shuffle."""
    whole = zstandard.ZstdCompressor(1)
    return texts.map(lambda t: whole.compress(t.encode()))


def unpack(texts: pa.ChunkedArray) -> list[str]:
    whole = zstandard.ZstdDecompressor()
    return [whole.decompress(t).decode() for t in texts.to_pylist()]


def frequent_words(docs: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words of ``docs``, as many as there are codes,
    in rising order."""
    def count(pieces):
        for piece in pieces:
            yield np.unique(np.concatenate([words(t) for t in piece["text"]]).view(np.int64), return_counts=True)

    counts = map_rows(docs.select("text"), "word long, n long", count).groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(1 << CODE_BITS).toArrow()
    return np.sort(top["word"].to_numpy().view(np.uint64))


def names(hashes: np.ndarray, n: int, frequent: np.ndarray) -> np.ndarray:
    """One number for each run of ``n`` consecutive words: the codes of its words
    below a leading 1 if all are frequent, which no other run can have, or else
    a hash above all of those."""
    hashed = chains(hashes, n)
    hashed[hashed < 2 << CODE_BITS * CODED_WORDS] |= np.uint64(1 << 63)
    if n > CODED_WORDS:
        return hashed
    code = np.searchsorted(frequent, hashes)
    known = np.append(frequent, np.uint64(0))[code] == hashes
    runs = len(hashed)
    coded, short = np.zeros(runs, np.uint64), np.ones(runs, bool)
    for j in range(n):
        coded = coded << np.uint64(CODE_BITS) | code[j:j + runs].astype(np.uint64)
        short &= known[j:j + runs]
    # Each step can be undone, so different codes stay different; they spread
    # evenly over their range, as hashes do.
    bits = CODE_BITS * n
    top = np.uint64((1 << bits) - 1)
    coded = coded * np.uint64(0x9E3779B97F4A7C15) & top
    coded ^= coded >> np.uint64(bits // 2)
    coded = coded * np.uint64(0xBF58476D1CE4E5B9) & top
    return np.where(short, coded | np.uint64(1 << bits), hashed)


def spread(runs: np.ndarray) -> np.ndarray:
    """The names of runs, those of codes stretched to the range of hashes."""
    lengths = range(1, CODED_WORDS + 1)
    kind = np.searchsorted(np.array([2 << CODE_BITS * n for n in lengths], np.uint64), runs, "right")
    return runs << np.array([*(64 - CODE_BITS * n for n in lengths), 0], np.uint64)[kind]


def all_runs(texts: list[str], order: int, frequent: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Names of each text's runs, those of one word first, and each text's number
    of words."""
    found = [words(t) for t in texts]
    lengths = np.array([len(h) for h in found], np.int64)
    total = int(lengths.sum())
    # Runs start at every word of all texts in a row; those that reach into the
    # next text are left out.
    row = np.concatenate([*found, np.zeros(order - 1, np.uint64)])
    runs = np.concatenate([names(row[:total + k], k + 1, frequent) for k in range(order)])
    sizes = np.maximum(0, lengths[:, None] - np.arange(order)).ravel()
    starts = ((np.cumsum(lengths) - lengths)[:, None] + np.arange(order) * total).ravel()
    return runs[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], lengths.tolist()


def tabulate(texts: list[str], order: int, parts: int, frequent: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """The distinct runs of all texts with their counts, packed for each part of
    the tables: ``part, runs, counts``."""
    runs, counts = np.unique(all_runs(texts, order, frequent)[0], return_counts=True)
    for part, _, r, c in deal(spread(runs), parts, runs, counts.astype("<u4")):
        # Runs are sorted, so their differences have fewer bytes than they have.
        yield part, planes(np.diff(np.frombuffer(r, "<u8"), prepend=np.uint64(0))), planes(np.frombuffer(c, "<u4"))


def score(others: np.ndarray, n: int, order: int = ORDER) -> tuple[int, float, int]:
    """Number of words, sum of their log scores, and how many of the words were
    scored alone: from each of those, the log of all words is yet to be taken.
    ``others`` counts each of the text's runs in all other texts."""
    if not n:
        return 0, 0.0, 0
    shorter, at = others[:n], n
    found = np.log(np.maximum(shorter, UNSEEN))
    alone = np.ones(n, bool)
    for k in range(2, min(order, n) + 1):
        longer = others[at:at + n - k + 1]
        at += n - k + 1
        found[k - 1:] = np.where(longer > 0, np.log(np.maximum(longer, 1) / np.maximum(shorter[:-1], 1)),
                                 found[k - 1:] + np.log(DISCOUNT))
        alone[k - 1:] &= longer <= 0
        shorter = longer
    return n, float(found.sum()), int(alone.sum())


def score_documents(docs: DataFrame, order: int = ORDER, part_bytes: int = PART_BYTES) -> DataFrame:
    """``doc_id, n_words, log_score, mean_score`` of every document, by natural
    logarithm; ``mean_score`` is per word. Texts without words, null ones
    among them, have a score of 0 and no mean. Repeated rows are documents of
    their own and vouch for each other. An empty table gives an empty result."""
    docs = documents(docs)
    parts = parts_for(docs, part_bytes)
    dealt = docs.withColumn("home", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(parts)).cast("int"))
    # Which words have codes changes what is sent, never a score, so a few parts
    # are enough to find them.
    frequent = frequent_words(dealt.filter(F.col("home") < CODE_PARTS))
    homes = dealt.withColumn("text", pack("text")).groupBy("home")
    schema = "part int, home int, runs binary, counts binary"
    arrow = arrow_schema(docs.sparkSession, schema)

    def count(key, table):
        rows = [(p, key[0].as_py(), r, c) for p, r, c in tabulate(unpack(table["text"]), order, parts, frequent)]
        return pa.table(list(zip(*rows)) or [[], [], [], []], schema=arrow)

    def add(key, table):
        runs = [np.cumsum(from_planes(r, "<u8"), dtype=np.uint64) for r in table["runs"].to_pylist()]
        counts = np.concatenate([from_planes(c, "<u4") for c in table["counts"].to_pylist()])
        _, at = np.unique(np.concatenate(runs), return_inverse=True)
        total = np.bincount(at, counts).astype("<i8")[at]
        cuts = np.cumsum([0, *map(len, runs)])
        rows = [(key[0].as_py(), home, None, planes(total[a:b])) for home, a, b in zip(table["home"].to_pylist(), cuts, cuts[1:])]
        return pa.table(list(zip(*rows)) or [[], [], [], []], schema=arrow)

    table = homes.applyInArrow(count, schema).groupBy("part").applyInArrow(add, schema)
    out_schema = "doc_id long, n_words long, score double, alone long"
    out_arrow = arrow_schema(docs.sparkSession, out_schema)

    def rate(key, table, replies):
        runs, lengths = all_runs(unpack(table["text"]), order, frequent)
        distinct, place = np.unique(runs, return_inverse=True)
        # The answers follow each other in the order in which the runs were dealt.
        counts = np.empty(len(distinct), np.int64)
        sent = deal(spread(distinct), parts, np.arange(len(distinct)))
        for (_, _, at), c in zip(sent, replies.sort_by("part")["counts"].to_pylist(), strict=True):
            counts[np.frombuffer(at, np.int64)] = from_planes(c, "<i8")
        ends = np.cumsum([0, *(sum(max(0, n - k) for k in range(order)) for n in lengths)])
        text = np.repeat(np.arange(len(lengths)), np.diff(ends))
        _, own, times = np.unique(text * max(1, len(counts)) + place, return_inverse=True, return_counts=True)
        others = counts[place] - times[own]
        rows = [score(others[a:b], n, order) for a, b, n in zip(ends, ends[1:], lengths)]
        return pa.table([table["doc_id"], *(list(zip(*rows)) or [[], [], []])], schema=out_arrow)

    scored = materialize(homes.cogroup(table.groupBy("home")).applyInArrow(rate, out_schema))
    corpus = scored.agg(F.sum("n_words")).first()[0] or 0
    others = F.log(F.greatest(F.lit(corpus) - F.col("n_words"), F.lit(1)))
    total = F.col("score") - F.col("alone") * others
    return scored.select("doc_id", "n_words", total.alias("log_score"),
                         F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_score"))
