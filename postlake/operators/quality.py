"""Integrity checks.  Parquet tables declare but never enforce keys or NOT
NULL, so each constraint is a job returning the violating rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.convert import ID_PATTERN, ts_literal
from postlake.operators import normalize as N
from postlake.schemas import REQUIRED, WIDTHS


def check_unique(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Key values occurring at least twice: (table_name, key_text, n).

    NULL key values count as values.  A partial (map-side) count runs
    before the shuffle, so a hot key costs one row per task."""
    return (df.groupBy(*keys).count().where(F.col("count") > 1)
            .select(F.lit(table_name).alias("table_name"),
                    F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL"))
                                       for k in keys]).alias("key_text"),
                    F.col("count").alias("n")))


def check_references(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Stored posts whose author or quoted post is missing; NULL passes."""
    def dangling(relation, column, known):
        # Distinct ids are matched first, so a busy author's posts never meet in
        # one task; the few ids left over then pick their posts.
        refs = posts.select("post_id", F.col(column).alias("missing_id")).where(F.col("missing_id").isNotNull())
        missing = refs.select("missing_id").distinct().join(known.toDF("missing_id"), "missing_id", "left_anti")
        return (refs.join(missing, "missing_id")
                .select(F.lit(relation).alias("relation"), "post_id", "missing_id"))
    return (dangling("author", "user_id", users.select("user_id"))
            .unionByName(dangling("quoted", "quoted_post_id", posts.select("post_id"))))


def check_required(flat: DataFrame, columns: list[str] = REQUIRED) -> DataFrame:
    """(staging_id, column_name) per required column that is NULL."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return flat.select("staging_id", F.explode(missing).alias("column_name"))


def check_lengths(users: DataFrame, tags: DataFrame, urls: DataFrame,
                  widths: dict[str, int] = WIDTHS) -> DataFrame:
    """Values longer than the declared widths, in Unicode code points:
    (column_name, row_key, length).  Nothing is cut or rejected."""
    def over(df, col, key):
        n = F.char_length(F.col(col))
        return (df.select(F.lit(col).alias("column_name"),
                          F.col(key).cast("string").alias("row_key"),
                          F.col(col).alias("_value"), n.alias("length"))
                .where(F.col("length") > widths[col]))
    parts = [over(users, c, "user_id") for c in ("user_name", "screen_name", "profile_image_url")]
    parts.append(over(tags, "tag", "post_id"))
    parts += [over(urls, c, "post_id") for c in ("url", "expanded_url")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().select("column_name", "row_key", "length")


def check_parse(staging: DataFrame) -> DataFrame:
    """(staging_id, path) per payload that is not a JSON object or repeats a
    key (path ``$``), else per present value that fails to convert."""
    wide = N.flatten_wide(staging.select("staging_id", "payload"), doc_check=True)
    paths = F.when(~F.col("is_object"), F.array(F.lit("$"))).otherwise(F.col("failed_paths"))
    return wide.select("staging_id", F.explode(paths).alias("path"))


def child_rejects(survivors: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """(staging_id, reason) for bad child entities of surviving posts: a
    null or non-string hashtag or symbol, a mention without a plain-digit id,
    a URL element without a url."""
    bad_mention = F.exists("mentions", lambda m: ~F.coalesce(m.rlike(ID_PATTERN),
                                                             F.lit(False)))
    bad_url = F.exists("urls", lambda u: u["url"].isNull())
    reasons = F.array_compact(F.array(
        F.when(F.col("bad_hashtags") > 0, F.lit("hashtag")),
        F.when(F.col("bad_symbols") > 0, F.lit("symbol")),
        F.when(bad_mention, F.lit("mention")),
        F.when(bad_url, F.lit("url")),
    ))
    return survivors.select("staging_id", F.explode(reasons).alias("reason"), *(carry or []))


def reject_bad_rows(flat_wide: DataFrame, now: _dt.datetime | str) -> DataFrame:
    """Rows refused by a load, each with its reason: ``row`` for an invalid
    row, and child reasons for kept posts.  ``flat_wide`` is the output of
    :func:`postlake.operators.normalize.flatten_wide` over pending rows."""
    rows = (flat_wide.where(~F.col("valid"))
            .select("staging_id", F.lit("row").alias("reason")))
    survivors = N.dedupe_posts(flat_wide.where(F.col("valid")))
    return (rows.unionByName(child_rejects(survivors))
            .withColumn("rejected_at", ts_literal(now)))
