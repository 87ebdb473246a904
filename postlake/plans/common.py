"""Shared pieces of the jobs: the run time, reading inputs, scratch stores."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators import normalize as N
from postlake.runtime import new_work_dir
from postlake.sources.store import Store, empty_store, seed_store
from postlake.sources.tables import read_table

# Time of the load and collection run the given tables were captured for; every
# row a job writes carries it.  Jobs take ``now`` to run for another time.
RUN_TIME = _dt.datetime(2016, 4, 3, 0, 0, 0)


def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staging")


def pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.pending_rows(staging(spark, tables_dir))


def flat_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened pending rows with the bookkeeping columns."""
    return N.flatten_wide(pending(spark, tables_dir).select("staging_id", "payload"))


def survivors(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The pending batch's surviving copies, one per post.

    Name the ``columns`` a job needs besides ``staging_id`` and ``post_id``:
    deduplication shuffles whole rows, so others would travel for nothing."""
    valid = flat_pending(spark, tables_dir).where(F.col("valid"))
    return N.dedupe_posts(valid.select("staging_id", "post_id", *columns) if columns else valid)


def working_store(spark: SparkSession, tables_dir: str, kind: str) -> Store:
    """A new store below the shared work folder, seeded with the staging and
    target tables of ``tables_dir``; the input folder is never written."""
    return seed_store(spark, tables_dir, new_work_dir(spark, kind))


def blank_store(spark: SparkSession, kind: str) -> Store:
    return empty_store(spark, new_work_dir(spark, kind))


def counts_frame(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, rows_added bigint")
