"""Reading a folder of Parquet tables (``<dir>/<name>.parquet``).

Ids are read as exact ``decimal(20,0)`` whatever integer type the files use,
so joins and comparisons never mix types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.schemas import ID_COLUMNS, ID_SQL


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Where a file stream reads a table.  A table may be one file, which a
    stream only takes by a pattern; the pattern fits this table alone."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, tables_dir: str, name: str, files: tuple[str, ...] | None = None,
               with_file: bool = False) -> DataFrame:
    """One table of the folder, or only some of its ``files``, ids cast to
    ``decimal(20,0)``. ``with_file`` adds each row's file as ``_file``."""
    df = spark.read.parquet(*(files or [table_path(tables_dir, name)]))
    ids = ID_COLUMNS.get(name, [])
    columns = [F.col(c).cast(ID_SQL).alias(c) if c in ids else F.col(c) for c in df.columns]
    return df.select(*columns, *([F.col("_metadata.file_path").alias("_file")] if with_file else []))
