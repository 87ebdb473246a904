"""Groups of documents whose word shingles are alike, found exactly.

Two sets whose Jaccard similarity reaches a limit differ in few members, at
most a known number for their sizes. Members are hashed into somewhat more
segments than that, with a fixed number for each band of sizes, so at least
one segment is the same in both sets. Sets that share a segment meet, and
their whole shingles are compared.

What a set indexes is allocated by cost. Most bands index subsets: segments
as they are, and of those only as many as the pigeonhole needs, fullest first,
since a segment with many members is rarely shared by chance. Where sets are so
small that segments would hold next to nothing, half as many segments are
indexed with their one-deletion neighbourhoods, which also find segments that
differ by one member.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import arrow_schema, deal, documents, gather, map_rows, parts_for
from postlake.llm.graph import components
from postlake.llm.words import mix, shingles
from postlake.runtime import broadcast_if_small, materialize

# Least similarity, in hundredths.
ALIKE = 80
# Bytes of text whose signatures are compared in one task.
PART_BYTES = 8 << 20
# Largest size of a band over its smallest.
BAND = 1.5
# Segments beyond those that the pigeonhole needs, so that poor ones can be left out.
SPARE = 0.2
# Cost model: share of members taken to be common to many sets, and what a
# chance meeting costs against writing one signature.
COMMON, MEETING = 0.3, 300
# Sets compared with each other in one task; larger groups are dealt out.
GROUP_SETS = 2_048


def most_different(a: int, b: int) -> int:
    """Members that only one of two alike sets of these sizes may hold."""
    return (100 - ALIKE) * (a + b) // (100 + ALIKE)


def largest_partner(size: int) -> int:
    return size * 100 // ALIKE


@functools.lru_cache(maxsize=None)
def bands(count: int = 64) -> list[int]:
    """Smallest size of each band."""
    found = [1]
    while len(found) < count:
        found.append(max(found[-1] + 1, int(found[-1] * BAND)))
    return found


@functools.lru_cache(maxsize=None)
def plan(band: int) -> tuple[int, bool]:
    """Segments of a band, and whether their neighbourhoods are indexed."""
    high = bands()[band + 1] - 1
    need = most_different(high, largest_partner(high)) + 1
    half = -(-need // 2)
    exact = need * (1 + MEETING * COMMON ** (high / need))
    around = (high + half) * (1 + MEETING * COMMON ** (high / half - 1))
    return (half, True) if around < exact else (need + int(SPARE * need), False)


def signatures(members: np.ndarray, band: int, largest: int) -> np.ndarray:
    """What a set indexes in ``band`` to meet sets of up to ``largest`` members."""
    segments, around = plan(band)
    own = mix(members + np.uint64(band))
    at = ((own >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.uint16 if segments < 1 << 16 else np.int64)
    order = np.argsort(at, kind="stable")
    own = mix(own[order])
    counts = np.bincount(at, minlength=segments)
    ends = np.cumsum(counts)
    sums = np.append(np.uint64(0), np.cumsum(own))
    name = np.arange(segments, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)
    totals = sums[ends] - sums[ends - counts] + name
    if around:
        return mix(np.append(totals, totals[at[order]] - own))
    found = mix(totals)
    keep = min(segments, most_different(len(members), largest) + 1)
    # An order that depends on the signature alone, so both sets drop alike.
    rank = np.minimum(counts, 255).astype(np.uint64) << np.uint64(56) | found >> np.uint64(8)
    return found[np.argpartition(rank, segments - keep)[segments - keep:]] if keep < segments else found


def index(members: np.ndarray) -> np.ndarray:
    """All signatures of a set: those of its band, and those of the band below
    where that may hold partners."""
    size, lows = len(members), bands()
    band = int(np.searchsorted(lows, size, "right")) - 1
    found = [signatures(members, band, largest_partner(size))]
    if band and size <= largest_partner(lows[band] - 1):
        found.append(signatures(members, band - 1, lows[band] - 1))
    return np.concatenate(found)


def name_of(members: np.ndarray) -> int:
    """A set's name: equal for equal sets."""
    return int(mix(np.array([members.sum() ^ np.uint64(len(members))]))[0].astype(np.int64))


def linked(sets: list[np.ndarray], asking: list[int], star: bool) -> list[tuple[int, int]]:
    """Links between sets, by position, that join all that are alike: each
    asking set is compared with all, and linked to one set of each group that it
    newly meets. With ``star``, those already linked to the first set need not ask."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    there = np.zeros(codes.max() + 1, np.int64)
    root = np.arange(len(sets))
    found = []
    for x in asking:
        if star and x and root[x] == root[0]:
            continue
        own = codes[starts[x]:starts[x] + sizes[x]]
        there[own] = 1
        both = np.add.reduceat(there[codes], starts)
        there[own] = 0
        hits = np.flatnonzero(100 * both >= ALIKE * (sizes + sizes[x] - both))
        found += [(x, int(hits[i])) for i in np.unique(root[hits], return_index=True)[1] if root[hits[i]] != root[x]]
        root[np.isin(root, root[hits])] = root[hits].min()
    return found


def _meetings(docs: DataFrame, parts: int) -> DataFrame:
    """Rows ``doc_id, size, name`` of all documents, and rows ``pivot, name``
    of sets that share a signature with the set ``pivot``."""
    def rows(batches: Iterator[dict]):
        for b in batches:
            seen: set[int] = set()
            names, sizes, marks, owners = [], [], [], []
            for text in b["text"]:
                members = shingles(text)
                names.append(name_of(members))
                sizes.append(len(members))
                if len(members) and names[-1] not in seen:
                    seen.add(names[-1])
                    marks.append(index(members))
                    owners.append(np.full(len(marks[-1]), names[-1]))
            ids = np.array([-(1 << 63) if i is None else i for i in b["doc_id"]], np.int64)
            named = np.array(names, np.int64)
            out = [(p, None, n, i, s) for p, _, n, i, s in deal(mix(named.view(np.uint64)), parts, named, ids, np.array(sizes, np.int64))]
            if marks:
                out += [(p, m, n, None, None) for p, m, n in deal(np.concatenate(marks), parts, np.concatenate(owners))]
            yield tuple(zip(*out, strict=True))

    schema = "doc_id long, size long, name long, pivot long"
    arrow = arrow_schema(docs.sparkSession, schema)

    def meet(table):
        own = table.filter(pa.compute.is_null(table["marks"]))
        names, ids, sizes = (gather(own[c], "<i8")[0] for c in ("names", "ids", "sizes"))
        rest = table.filter(pa.compute.is_valid(table["marks"]))
        marks, owners = gather(rest["marks"], "<u8")[0], gather(rest["names"], "<i8")[0]
        order = np.argsort(marks, kind="stable")
        marks, owners = marks[order], owners[order]
        same = marks[1:] == marks[:-1]
        shared = (np.append(same, False) | np.append(False, same))[:len(marks)]
        marks, owners = marks[shared], owners[shared]
        order = np.lexsort((mix(owners.view(np.uint64)), marks))
        marks, owners = marks[order], owners[order]
        first = np.append(True, marks[1:] != marks[:-1])[:len(marks)]
        pivots = owners[first][np.cumsum(first) - 1] if len(marks) else owners
        pairs = np.unique(np.column_stack([pivots, owners])[pivots != owners], axis=0)
        none = pa.nulls(len(pairs), pa.int64())
        return pa.concat_tables([
            pa.table([ids, sizes, names, pa.nulls(len(ids), pa.int64())], schema=arrow),
            pa.table([none, none, pairs[:, 1], pairs[:, 0]], schema=arrow)])

    dealt = map_rows(documents(docs), "part int, marks binary, names binary, ids binary, sizes binary", rows)
    return dealt.groupBy("part").applyInArrow(meet, schema)


def _compare(rows: DataFrame, parts: int, star: bool) -> DataFrame:
    """Links ``a, b`` within each group of ``rows`` (``pivot, chunk, name,
    asks, members``), and with ``star`` also rows ``a, pivot`` of the sets that
    are not linked to their pivot."""
    schema = "a long, b long, pivot long"
    arrow = arrow_schema(rows.sparkSession, schema)

    def run(table):
        groups: dict[tuple, dict[int, tuple]] = {}
        for r in table.select(["pivot", "chunk", "name", "asks", "members"]).to_pylist():
            group = groups.setdefault((r["pivot"], r["chunk"]), {})
            group[r["name"]] = (r["asks"] or group.get(r["name"], (False,))[0], np.frombuffer(r["members"], "<u8"))
        out = []
        for (pivot, _), group in groups.items():
            names = sorted(group, key=lambda n: (n != pivot, n))
            found = linked([group[n][1] for n in names], [i for i, n in enumerate(names) if group[n][0]], star)
            out += [(names[x], names[y], None) for x, y in found]
            if star:
                near = {y for x, y in found if x == 0}
                out += [(n, None, pivot) for i, n in enumerate(names) if i and i not in near]
        return pa.table(list(zip(*out)) or [[], [], []], schema=arrow)

    return (rows.withColumn("part", F.pmod(F.xxhash64("pivot", "chunk"), F.lit(parts)))
            .groupBy("part").applyInArrow(run, schema))


def group_similar(docs: DataFrame, part_bytes: int = PART_BYTES, group_sets: int = GROUP_SETS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document: the smallest id
    that links of similarity lead to, its own included.

    Texts with equal shingles are linked. Null and empty texts, and those
    without words, have no shingles and are linked with nothing. Repeated rows
    stay, each with the group of its text. A null id stays null, and its group
    goes by the smallest known one. An empty table gives an empty result."""
    docs = documents(docs)
    parts = parts_for(docs, part_bytes)
    met = materialize(_meetings(docs, parts))
    rows = met.filter("size is not null").select("doc_id", "size", "name")
    pairs = met.filter("pivot is not null").select("pivot", "name").distinct()
    pairs = materialize(pairs.unionAll(pairs.select("pivot", F.col("pivot").alias("name")).distinct()))

    # One text stands for all that have its shingles.
    wanted = pairs.select("name").distinct().join(rows.groupBy("name").agg(F.min("doc_id").alias("doc_id")), "name")
    texts = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63)))).join(wanted, "doc_id").select("name", "text")

    def whole(batches: Iterator[dict]):
        for b in batches:
            out = [(n, m.tobytes()) for n, m in zip(b["name"], map(shingles, b["text"]), strict=True) if name_of(m) == n]
            if out:
                yield tuple(zip(*out, strict=True))

    sets = map_rows(texts, "name long, members binary", whole)
    # Only the few large groups need their size, so no group gathers in one task to learn it.
    wide = materialize(pairs.groupBy("pivot").agg(F.ceil(F.count("*") / group_sets).cast("int").alias("chunks")).filter("chunks > 1"))
    wide = broadcast_if_small(wide)
    dealt = pairs.join(wide, "pivot", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    chunk = F.pmod(F.xxhash64("name"), F.col("chunks")).cast("int")
    # The pivot's set goes to every chunk of its group.
    placed = dealt.withColumn("chunk", F.explode(F.when(F.col("name") == F.col("pivot"), F.sequence(F.lit(0), F.col("chunks") - 1))
                                                 .otherwise(F.array(chunk))))
    links = materialize(_compare(placed.join(sets, "name").withColumn("asks", F.lit(True)), parts, star=True))
    found = links.filter("b is not null").select("a", "b")

    if not wide.isEmpty():
        # Sets that their pivot did not link must still see the other chunks.
        alone = links.filter("pivot is not null").join(wide, "pivot").select("pivot", F.col("a").alias("name"), "chunks").distinct()
        alone = materialize(alone)
        rounds = broadcast_if_small(materialize(alone.groupBy("pivot").agg(F.ceil(F.count("*") / group_sets).cast("int").alias("rounds"))))
        number = F.col("chunks") * F.pmod(F.xxhash64("name", F.lit(1)), F.col("rounds")).cast("int")
        asking = alone.join(rounds, "pivot").withColumn("to", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
            "pivot", "name", (number + F.col("to")).alias("chunk"), F.lit(True).alias("asks"))
        asked = dealt.join(rounds, "pivot").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1))).select(
            "pivot", "name", (F.col("chunks") * F.col("turn") + chunk).alias("chunk"), F.lit(False).alias("asks"))
        more = _compare(asking.unionAll(asked).join(sets, "name"), parts, star=False)
        found = found.unionAll(more.select("a", "b"))

    roots = components(found)
    named = rows.join(roots, rows["name"] == roots["node"], "left").select(
        "doc_id", "size", F.when(F.col("size") > 0, F.coalesce("root", "name")).alias("root"))
    known = F.when(F.col("doc_id") > -(1 << 63), F.col("doc_id"))
    least = named.filter("root is not null").groupBy("root").agg(F.min(known).alias("least"))
    return named.join(least, "root", "left").select(
        known.alias("doc_id"), F.col("size").alias("n_shingles"),
        F.coalesce("least", known).alias("component_id"))
