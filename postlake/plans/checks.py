"""Integrity reports over staging and the stored tables.  Each takes
``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators import normalize as N
from postlake.operators import quality as Q
from postlake.plans.common import flat_pending, staging, survivors
from postlake.schemas import KEYS, TARGETS
from postlake.sources.tables import read_table


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values occurring more than once in each stored table, and post
    ids repeated among valid pending rows (``batch``)."""
    parts = [Q.check_unique(read_table(spark, tables_dir, t), KEYS[t], t) for t in TARGETS]
    batch = flat_pending(spark, tables_dir).where(F.col("valid"))
    parts.append(Q.check_unique(batch, ["post_id"], "batch"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts whose author or quoted post is missing."""
    return Q.check_references(read_table(spark, tables_dir, "posts"),
                              read_table(spark, tables_dir, "users"))


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending rows missing a required post field after flattening."""
    return Q.check_required(flat_pending(spark, tables_dir))


def check_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch values longer than the declared widths."""
    surv = survivors(spark, tables_dir, *N.AUTHOR_COLUMNS, "hashtags", "symbols", "urls")
    return Q.check_lengths(N.dedupe_users(surv), N.union_tags(surv), N.explode_urls(surv))


def check_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed payloads and values that do not convert, every row."""
    return Q.check_parse(staging(spark, tables_dir))
