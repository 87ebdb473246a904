"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Documents handed to Python at once; Spark also bounds a batch by its bytes.
BATCH_BYTES = 16 << 20


def documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the whole text of every row, a null text as empty. Any
    further column of ``docs``, whatever its name, stays out of the way."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file below ``folder``, or below $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_rows(df: DataFrame, schema: str, rows: Callable[[Iterator[dict]], Iterable[tuple]]) -> DataFrame:
    """Run ``rows`` over each partition: it reads column dictionaries of
    Arrow batches cut to about BATCH_BYTES, and yields lists of result
    columns. Memory is bounded by a batch, however large a partition is."""
    target = arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces():
            for batch in batches:
                step = max(1, int(batch.num_rows * BATCH_BYTES / max(1, batch.nbytes)))
                for at in range(0, batch.num_rows, step):
                    yield batch.slice(at, step).to_pydict()

        for columns in rows(pieces()):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, target, strict=True)], schema=target)

    return df.mapInArrow(run, schema)


def parts_for(docs: DataFrame, part_bytes: int, text_col: str = "text") -> int:
    """Into how many parts to deal work on whole texts, so that a part holds
    about ``part_bytes`` at any size of the corpus and every core has some."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(partitions(docs.sparkSession), -(-total // part_bytes))


def deal(keys: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[tuple]:
    """Cut ``keys`` (64-bit hashes) and the columns beside them by key range:
    ``part, keys, *columns`` as bytes, for each part that has any."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.uint16 if parts < 1 << 16 else np.int64)
    order = np.argsort(part, kind="stable")
    part = part[order]
    columns = tuple(c[order] for c in (keys, *columns))
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            yield int(part[a]), *(c[a:b].tobytes() for c in columns)


def gather(blobs: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all blobs in one array, and the row each came from."""
    raw = blobs.to_pylist()
    values = np.frombuffer(b"".join(raw), kind)
    return values, np.repeat(np.arange(len(raw)), [len(b) // values.itemsize for b in raw])


def arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))
