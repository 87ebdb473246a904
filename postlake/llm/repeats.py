"""Removes passages that an earlier document already has.

Every byte covered by a string of LENGTH bytes that also starts in a document
with a smaller id goes; the first document to hold a passage keeps it. The
test is a longest-previous-factor array, capped at LENGTH: in suffix order, a
suffix has an earlier match of that length exactly when the previous or the
next suffix with a smaller document lies in the run of suffixes that agree in
their first LENGTH bytes.

No suffix array spans the corpus. Each string of LENGTH bytes belongs to the
least hash among its short substrings, so equal strings meet under one hash,
and only strings whose hash occurs in several documents are sorted at all:

1. parts of the corpus report their hashes, and learn which are shared;
2. they send each distinct piece of text under a shared hash once, with the
   smallest id that has it;
3. suffix order over the pieces tells which starts have an earlier match;
4. the parts cut those bytes out of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import arrow_schema, deal, gather, parts_for

LENGTH = 50
# Bytes of the substrings whose least hash a string belongs to.
GRAM = 18
PART_BYTES = 8 << 20
# Very long texts are hashed this many bytes at a time.
BLOCK = 1 << 18
# Lower bits of a hash that do not count when parts learn which are shared.
LOW = np.uint64(17)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _slide(x: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every window of ``width`` entries, by doubling."""
    size = 1
    while size * 2 <= width:
        x = join(x[:-size], x[size:])
        size *= 2
    return join(x[:len(x) - (width - size)], x[width - size:]) if width > size else x


def _blend(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0xBF58476D1CE4E5B9)
    x += b
    x ^= x >> np.uint64(29)
    return x


def runs(raw: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts whose strings of ``length`` bytes share their least
    substring hash: first start, end (exclusive) and hash of each.

    Where a text repeats itself, one hash stays the least for long. Such a run
    is cut where that substring occurs again, which gives equal pieces."""
    gram = min(GRAM, length)
    width = length - gram + 1
    found = []
    for at in range(0, len(raw) - length + 1, BLOCK):
        part = raw[at:at + BLOCK + length - 1].astype(np.uint64) * _ODD
        grams = _slide(part ^ part >> np.uint64(31), gram, _blend) * _ODD
        least = _slide(grams, width, np.minimum)
        first = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
        last = np.append(first[1:], len(least))
        cuts = [first]
        for a, b in zip(first[last - first > width].tolist(), last[last - first > width].tolist()):
            again = np.flatnonzero(grams[a:b - 1] == least[a]) + a + 1
            cuts.append(again[np.flatnonzero(np.diff((again - again[:1]) // width, prepend=-1))])
        first = np.unique(np.concatenate(cuts))
        # Least hashes are small numbers; multiplied, they spread over all parts.
        found.append((first + at, np.append(first[1:], len(least)) + at, least[first] * _ODD))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def earlier(pieces: list[bytes], first: np.ndarray, length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """``piece, start, end`` of the runs of starts in each piece from which
    ``length`` bytes also occur in a piece with a smaller number in ``first``."""
    sizes = np.array([len(p) - length + 1 for p in pieces])
    piece = np.repeat(np.arange(len(pieces)), sizes)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text = np.frombuffer(b"".join(pieces), np.uint8)
    begin = np.cumsum([0, *map(len, pieces)])[piece] + offset
    # Suffixes are ordered by their first bytes, eight at a time; those that a
    # step has told apart from all others need no further step.
    words = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(8, np.uint8)), 8)
    group = np.zeros(len(begin), np.int64)
    alive = np.arange(len(begin))
    for at in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        if not len(alive):
            break
        key = np.ascontiguousarray(words[begin[alive] + at]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((key, group[alive])) if at else np.argsort(key, kind="stable")
        alive, key = alive[order], key[order]
        new = np.append(True, (key[1:] != key[:-1]) | (group[alive][1:] != group[alive][:-1]))
        rank = np.cumsum(new)
        single = new & np.append(new[1:], True)
        group[alive] = rank
        alive = alive[~single]
    order_in = alive
    if not len(order_in):
        return
    run = group[order_in]
    owner = np.unique(first, return_inverse=True)[1][piece[order_in]]
    # Runs are told apart by a step larger than any owner, so that a running
    # minimum never reaches back into another run.
    step = np.int64(owner.max() + 1)
    up, down = owner - run * step, owner + run * step
    before = np.append(np.iinfo(np.int64).max, np.minimum.accumulate(up)[:-1])
    after = np.append(np.minimum.accumulate(down[::-1])[::-1][1:], np.iinfo(np.int64).max)
    hit = np.zeros(len(begin), bool)
    hit[order_in[(before < up) | (after < down)]] = True
    edges = np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    for a, b in zip(starts.tolist(), ends.tolist()):
        while a < b:
            stop = min(b, a + int(sizes[piece[a]] - offset[a]))
            yield int(piece[a]), int(offset[a]), int(offset[stop - 1]) + 1
            a = stop


def _pack(hashes: np.ndarray) -> bytes:
    """The upper six bytes of each hash: enough to tell which are shared, as a
    chance match only sends a piece that then proves to be alone."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpack(blobs: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Packed hashes of all blobs, and the row each came from."""
    upper, row = gather(blobs, "V6")
    hashes = np.zeros((len(upper), 8), np.uint8)
    hashes[:, 2:] = upper.view(np.uint8).reshape(-1, 6)
    return hashes.view("<u8").ravel(), row


def _sorted_rows(table: pa.Table) -> tuple[pa.Table, list[int], list[np.ndarray]]:
    """The documents of a part in an order that does not depend on how they
    arrived, so that a position names the same text in every step."""
    ids, texts = table["doc_id"].to_pylist(), [t.encode() for t in table["text"].to_pylist()]
    order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
    return table.take(order), [ids[i] for i in order], [np.frombuffer(texts[i], np.uint8) for i in order]


def drop_repeats(docs: DataFrame, length: int = LENGTH, text_col: str = "text", id_col: str = "doc_id",
                 part_bytes: int = PART_BYTES) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with ``n_bytes`` of its UTF-8
    text, ``n_removed``, ``n_spans`` (maximal removed runs) and the bytes
    ``kept``, which may end inside a character.

    Null texts count as empty, and texts shorter than ``length`` stay whole.
    Rows that share an id never remove each other's text; a null id counts as
    smaller than all others. An empty table gives an empty result."""
    parts = parts_for(docs, part_bytes, text_col)
    lowest = F.lit(-(1 << 63))
    key = F.coalesce(F.col(id_col).cast("long"), lowest)
    text = F.coalesce(F.col(text_col), F.lit(""))
    dealt = docs.select(F.pmod(F.xxhash64(key, F.length(text)), F.lit(parts)).cast("int").alias("home"), key.alias("doc_id"),
                        text.alias("text"), F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"))
    spark = docs.sparkSession
    homes = dealt.groupBy("home")

    hash_schema = "part int, home int, hashes binary"
    hash_arrow = arrow_schema(spark, hash_schema)

    def report(key, table):
        each = [np.unique(runs(raw, length)[2] >> LOW) for raw in _sorted_rows(table)[2] if len(raw) >= length]
        values, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *each]), return_counts=True)
        # The bit below says whether several documents of this part have it.
        marked = (values << np.uint64(1) | (counts > 1).astype(np.uint64)) << LOW - np.uint64(1)
        rows = [(p, key[0].as_py(), _pack(np.frombuffer(h, np.uint64))) for p, h in deal(marked, parts)]
        return pa.table(list(zip(*rows)) or [[], [], []], schema=hash_arrow)

    def share(key, table):
        hashes, row = _unpack(table["hashes"])
        _, at, counts = np.unique(hashes >> LOW, return_inverse=True, return_counts=True)
        known = (counts > 1) | np.bincount(at, hashes >> LOW - np.uint64(1) & np.uint64(1)).astype(bool)
        homes = table["home"].to_pylist()
        kept = hashes[known[at]]
        cuts = np.searchsorted(row[known[at]], np.arange(len(homes) + 1))
        rows = [(key[0].as_py(), h, _pack(kept[a:b])) for h, a, b in zip(homes, cuts, cuts[1:]) if a < b]
        return pa.table(list(zip(*rows)) or [[], [], []], schema=hash_arrow)

    shared = (homes.applyInArrow(report, hash_schema).groupBy("part").applyInArrow(share, hash_schema))

    # Rows with a part ask about pieces; those without stay with their home.
    piece_schema = "part int, home int, ids binary, first binary, sizes binary, pieces binary"
    piece_arrow = arrow_schema(spark, piece_schema)

    def ask(key, table, replies):
        if not table.num_rows or not replies.num_rows:
            return piece_arrow.empty_table()
        known = np.sort(_unpack(replies["hashes"])[0] >> LOW)
        _, ids, texts = _sorted_rows(table)
        number: dict[bytes, int] = {}
        first: list[int] = []
        hashes: list[int] = []
        places = []
        for d, raw in enumerate(texts):
            starts, ends, values = runs(raw, length)
            short = values >> LOW
            hit = np.flatnonzero(known[np.minimum(np.searchsorted(known, short), len(known) - 1)] == short)
            whole = raw.tobytes()
            for a, b, v in zip(starts[hit].tolist(), ends[hit].tolist(), values[hit].tolist()):
                piece = whole[a:b + length - 1]
                k = number.setdefault(piece, len(number))
                if k == len(first):
                    first.append(ids[d])
                    hashes.append(v)
                places.append((d, a, b, k))
        home = key[0].as_py()
        pieces = np.array([*number, None], object)[:-1]
        rows = [(p, home, k, f, np.array([len(x) for x in pieces[np.frombuffer(k, "<i4")]], "<i4").tobytes(),
                 b"".join(pieces[np.frombuffer(k, "<i4")]))
                for p, _, k, f in deal(np.array(hashes, np.uint64), parts, np.arange(len(first), dtype="<i4"), np.array(first, "<i8"))]
        rows.append((None, home, np.array(places, "<i4").tobytes(), None, None, None))
        return pa.table(list(zip(*rows)), schema=piece_arrow)

    # Both uses of this compute it anew from the same shuffled texts, which costs
    # less than a written copy would take.
    asked = homes.cogroup(shared.groupBy("home")).applyInArrow(ask, piece_schema)

    def answer(key, table):
        ids, row = gather(table["ids"], "<i4")
        first = gather(table["first"], "<i8")[0]
        ends = np.cumsum(gather(table["sizes"], "<i4")[0]).tolist()
        text = b"".join(table["pieces"].to_pylist())
        number: dict[bytes, int] = {}
        at = np.array([number.setdefault(text[a:b], len(number)) for a, b in zip([0, *ends], ends)])
        least = np.full(len(number), np.iinfo(np.int64).max)
        np.minimum.at(least, at, first)
        spans = np.array([*earlier([*number], least, length)], "<i4").reshape(-1, 3)
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        rows = []
        cuts = np.searchsorted(row, np.arange(table.num_rows + 1))
        for home, a, b in zip(table["home"].to_pylist(), cuts, cuts[1:]):
            # Only the first document with a piece needs to know what came before it.
            own = np.flatnonzero(first[a:b] == least[at[a:b]]) + a
            low, high = (np.searchsorted(spans[:, 0], at[own], side) for side in ("left", "right"))
            took = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
            told = np.column_stack([np.repeat(ids[own], high - low), spans[took, 1:]]).astype("<i4")
            rows.append((key[0].as_py(), home, ids[a:b].tobytes(), least[at[a:b]].tobytes(), told.tobytes(), None))
        return pa.table(list(zip(*rows)), schema=piece_arrow)

    told = asked.filter("part is not null").groupBy("part").applyInArrow(answer, piece_schema)
    places = asked.filter("part is null").unionAll(told)

    row_type = dealt.schema["row"].dataType.simpleString()
    out_schema = f"row {row_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    out_arrow = arrow_schema(spark, out_schema)

    def cut(key, table, replies):
        table, ids, texts = _sorted_rows(table)
        place = np.empty((0, 4), np.int32)
        least, spans = np.empty(0, np.int64), np.empty((0, 3), np.int32)
        if replies.num_rows:
            own = replies.filter(pa.compute.is_null(replies["first"]))
            told = replies.filter(pa.compute.is_valid(replies["first"]))
            place = gather(own["ids"], "<i4")[0].reshape(-1, 4)
            names = gather(told["ids"], "<i4")[0]
            least = np.empty(len(names), np.int64)
            least[names] = gather(told["first"], "<i8")[0]
            spans = gather(told["sizes"], "<i4")[0].reshape(-1, 3)
            spans = spans[np.argsort(spans[:, 0], kind="stable")]
        bounds = np.searchsorted(spans[:, 0], np.arange(len(least) + 1)).tolist()
        cuts = np.searchsorted(place[:, 0], np.arange(len(ids) + 1))
        out = []
        for d, raw in enumerate(texts):
            change = np.zeros(len(raw) + 1, np.int32)
            for _, a, b, k in place[cuts[d]:cuts[d + 1]].tolist():
                if ids[d] > least[k]:
                    change[a] += 1
                    change[b + length - 1] -= 1
                else:
                    for _, x, y in spans[bounds[k]:bounds[k + 1]].tolist():
                        change[a + x] += 1
                        change[a + y + length - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            out.append((len(raw), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), raw[~gone].tobytes()))
        columns = list(zip(*out)) or [[], [], [], []]
        return pa.table([table["row"].combine_chunks().cast(out_arrow.field("row").type), *map(pa.array, columns)], schema=out_arrow)

    return homes.cogroup(places.groupBy("home")).applyInArrow(cut, out_schema)
