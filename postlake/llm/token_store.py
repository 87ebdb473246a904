"""Token ids of whole documents on disk, each document compressed by itself.

Short texts hold too little to compress well alone, so all share a zstandard
dictionary, trained on the id arrays of short documents. Documents lie in
ascending order in blocks. A block keeps the dictionary's hash and where each of
its documents ends, so one document is read without unpacking its neighbours.

Below the store's folder lie three Parquet tables: ``dictionary``, ``blocks`` and
``shards``, the number of ids before each shard of blocks. Spark commits whole
files, so a lost executor leaves no torn block, and ``shards`` is written last: a
store without it is not complete.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.common import documents, map_rows, partitions
from postlake.llm.tokens import byte_vocabulary
from postlake.runtime import broadcast_if_small, materialize

# The dictionary learns from at most this many documents of at most this many
# bytes; longer ones repeat enough of themselves to need none.
SAMPLE_DOCS = 2_000
SAMPLE_BYTES = 8_192
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
# Compressed size at which a block is closed, and about that of a shard.
BLOCK_BYTES = 1 << 20
SHARD_BYTES = 128 << 20

_BLOCKS = ("shard int, block int, first_id long, last_id long, ids_before long, n_ids long, dictionary string, "
           "doc_ids array<long>, counts array<long>, ends array<long>, frames binary")


def _width(size: int) -> str:
    """Ids take two bytes each where all ids of the vocabulary fit."""
    return "<u2" if size <= 1 << 16 else "<u4"


def train_dictionary(docs: DataFrame, rank_file: str, end_id: int) -> bytes:
    """A dictionary for the id arrays of short documents; empty when there are
    too few to learn from."""
    short = docs.where(F.octet_length("text").between(1, SAMPLE_BYTES)).select("text", F.xxhash64("text").alias("hash"))
    # Copies count once; only hashes travel until the sample is chosen.
    chosen = F.broadcast(short.select("hash").distinct().orderBy("hash").limit(SAMPLE_DOCS))
    texts = short.join(chosen, "hash", "left_semi").groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash").collect()
    vocabulary = byte_vocabulary(rank_file)
    arrays = [vocabulary.encode(r.text, end_id).astype(_width(vocabulary.size)).tobytes() for r in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b""


@functools.lru_cache(maxsize=1)
def _unpacker(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


@functools.lru_cache(maxsize=1)
def _packer(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL)
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)


def write(docs: DataFrame, path: str, rank_file: str, end_id: int) -> None:
    """Encode each whole text, close it with ``end_id`` and store it at
    ``path``, in ascending order of ``doc_id`` (rows without one first). Null and
    empty texts hold the end id alone; repeated rows are stored each for itself,
    and an empty table gives a store without documents."""
    spark = docs.sparkSession
    docs = documents(docs)
    dictionary = train_dictionary(docs, rank_file, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    size = byte_vocabulary(rank_file).size
    spark.createDataFrame([(name, _width(size), bytearray(dictionary))], "hash string, id_type string, content binary").write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[dict]):
        vocabulary, packer = byte_vocabulary(rank_file), _packer(dictionary)
        for b in batches:
            ids = [vocabulary.encode(t, end_id) for t in b["text"]]
            yield b["doc_id"], list(map(len, ids)), [packer.compress(i.astype(_width(size)).tobytes()) for i in ids]

    # Only what is compressed gets sorted and shuffled. Ranges are cut by the
    # content as well, so a repeated id can lie in several shards.
    packed = materialize(map_rows(docs, "doc_id long, n_ids long, frame binary", pack)
                         .withColumn("spread", F.xxhash64("frame")))
    total = packed.agg(F.sum(F.octet_length("frame"))).first()[0] or 0
    shards = max(partitions(spark), -(-total // SHARD_BYTES))
    ordered = (packed.repartitionByRange(shards, "doc_id", "spread").sortWithinPartitions("doc_id", "spread")
               .withColumn("shard", F.spark_partition_id()))

    def block(batches: Iterator[dict]):
        number, before, held, filled = 0, 0, [], 0

        def close():
            ids, counts, frames = zip(*held, strict=True)
            known = [i for i in ids if i is not None]
            return tuple([v] for v in (shard, number, min(known, default=None), max(known, default=None), before, sum(counts),
                                       name, ids, counts, np.cumsum([*map(len, frames)]).tolist(), b"".join(frames)))

        for b in batches:
            for shard, *document in zip(b["shard"], b["doc_id"], b["n_ids"], b["frame"], strict=True):
                held.append(document)
                filled += len(document[2])
                if filled >= BLOCK_BYTES:
                    yield close()
                    number, before, held, filled = number + 1, before + sum(d[1] for d in held), [], 0
        if held:
            yield close()

    map_rows(ordered.select("shard", "doc_id", "n_ids", "frame"), _BLOCKS, block).write.parquet(f"{path}/blocks")
    # One row for each shard, so one task can number them.
    totals = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    ahead = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    totals.select("shard", F.coalesce(ahead, F.lit(0)).alias("shard_start")).write.parquet(f"{path}/shards")


def _unpack(spark: SparkSession, path: str, blocks: DataFrame, wanted: set[int] | None = None) -> DataFrame:
    name, id_type, dictionary = spark.read.parquet(f"{path}/dictionary").select("hash", "id_type", "content").first()
    dictionary = bytes(dictionary)
    if hashlib.sha256(dictionary).hexdigest() != name:
        raise ValueError(f"the dictionary in {path} is damaged")

    def rows(batches: Iterator[dict]):
        unpacker = _unpacker(dictionary)
        for b in batches:
            for used, start, ids, counts, ends, frames in zip(
                    b["dictionary"], b["start"], b["doc_ids"], b["counts"], b["ends"], b["frames"], strict=True):
                if used != name:
                    raise ValueError(f"a block in {path} was written with another dictionary")
                starts = start + np.cumsum([0, *counts])
                chosen = [k for k, i in enumerate(ids) if wanted is None or i in wanted]
                arrays = [unpacker.decompress(frames[ends[k - 1] if k else 0:ends[k]]) for k in chosen]
                yield ([ids[k] for k in chosen], [int(starts[k]) for k in chosen], [counts[k] for k in chosen],
                       [np.frombuffer(a, id_type).astype("<u4").tobytes() for a in arrays])

    shards = broadcast_if_small(spark.read.parquet(f"{path}/shards"))
    placed = blocks.join(shards, "shard").select("dictionary", (F.col("shard_start") + F.col("ids_before")).alias("start"),
                                                 "doc_ids", "counts", "ends", "frames")
    return map_rows(placed, "doc_id long, start long, n_tokens long, ids binary", rows)


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document: ``start`` counts the
    ids of all documents before it, and ``ids`` are little-endian unsigned
    32-bit integers."""
    return _unpack(spark, path, spark.read.parquet(f"{path}/blocks"))


def fetch(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The same for the given documents alone: other blocks are skipped by
    their id range, and within a block only these documents are unpacked."""
    ranges = [F.lit(i).between(F.col("first_id"), F.col("last_id")) for i in doc_ids]
    held = functools.reduce(lambda a, b: a | b, ranges, F.lit(False))
    return _unpack(spark, path, spark.read.parquet(f"{path}/blocks").where(held), set(doc_ids))
