"""Each job that has DuckDB SQL is compared with DuckDB over the same
tables, as an order-insensitive multiset of rows."""

import datetime as dt
import decimal
import glob
import os

import duckdb
import pytest

from postlake.plans import batch, checks, collection, loads, relations
from postlake.plans.sql import duckdb_sql

JOBS = {
    "pending_rows": batch.pending_rows,
    "stamp_time": batch.stamp_time,
    "cursor_max_id": collection.cursor_max_id,
    "id_shards": collection.id_shards,
    "watchlist_terms": collection.watchlist_terms,
    "date_spine": collection.date_spine,
    "day_query": collection.day_query,
    "page_cursors": collection.page_cursors,
    "unpack_pages": collection.unpack_pages,
    "accept_pages": collection.accept_pages,
    "check_references": checks.check_references,
    "assign_ids": loads.assign_ids,
    "quote_threads": relations.quote_threads,
    "related_tags": relations.related_tags,
}


def norm(v):
    if isinstance(v, decimal.Decimal):
        return str(int(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return None if v is None else str(v)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "sf0.01", "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(duckdb_sql()))
def test_job_matches_duckdb_sql(spark, data_dir, duck, name):
    sql = duckdb_sql()[name]
    cur = duck.execute(sql)
    cols = [d[0] for d in cur.description]
    want = sorted(tuple(norm(v) for v in r) for r in cur.fetchall())
    df = JOBS[name](spark, os.path.join(data_dir, "sf0.01"))
    assert df.columns == cols
    got = sorted(tuple(norm(v) for v in r) for r in df.collect())
    assert got == want
