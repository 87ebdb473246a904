"""Batched writes of store tables to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlake.schemas import ID

# Column types the target table is created with, so ids keep all 20 digits and
# text is stored without truncation.
ID_DDL = "DECIMAL(20,0)"


def create_column_types(df: DataFrame) -> str:
    """``createTableColumnTypes`` option giving every id column an exact
    20-digit numeric type."""
    return ", ".join(f"{f.name} {ID_DDL}" for f in df.schema.fields if f.dataType == ID)


def write_jdbc(df: DataFrame, url: str, table: str, options: dict | None = None,
               batch_size: int = 1000, num_partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` in batched inserts, one connection per
    partition.  ``num_partitions`` caps the connections opened at once."""
    opts = {"batchsize": str(batch_size)}
    ddl = create_column_types(df)
    if ddl:
        opts["createTableColumnTypes"] = ddl
    if num_partitions:
        opts["numPartitions"] = str(num_partitions)
    opts.update(options or {})
    df.write.mode("append").options(**opts).jdbc(url, table)


def read_jdbc(spark, url: str, table: str, options: dict | None = None) -> DataFrame:
    return spark.read.options(**(options or {})).jdbc(url, table)
