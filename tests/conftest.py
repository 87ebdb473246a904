import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from postlake.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]")
         .appName("postlake-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postlake-ckpt-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="postlake-test-", dir="/tmp")


def post(pid, uid=7, name="User 7", text="Results are out", created="2016-03-01 10:00:00+0000",
         hashtags=None, symbols=None, mentions=None, urls=None, **extra):
    """A post payload as the collector lands it.  All values are made up for
    the tests."""
    doc = {
        "id_str": str(pid), "created_at": created, "text": text,
        "retweet_count": 3, "favorite_count": "12",
        "contains_video": False, "contains_photo": True,
        "quoted_status_id_str": None, "in_reply_to_user_id": None,
        "user": {"id_str": str(uid), "name": name, "screen_name": f"u{uid}",
                 "profile_image_url": f"https://img.example/{uid}.png", "verified": False},
        "entities": {"hashtags": hashtags if hashtags is not None else [],
                     "symbols": symbols if symbols is not None else [],
                     "user_mentions": [{"id_str": str(m)} for m in (mentions or [])],
                     "urls": urls or []},
    }
    doc.update(extra)
    return json.dumps(doc)


def staging_rows(spark, rows):
    """rows: (staging_id, payload[, ingested_at[, processed_at]])"""
    full = []
    for r in rows:
        sid, payload = r[0], r[1]
        ing = r[2] if len(r) > 2 else "2016-04-01 00:00:00"
        proc = r[3] if len(r) > 3 else None
        full.append((sid, payload, ing, proc is not None, proc))
    df = spark.createDataFrame(full, "staging_id bigint, payload string, ingested_at string, "
                                     "processed_flag boolean, processed_at string")
    return df.selectExpr("staging_id", "payload", "cast(ingested_at as timestamp_ntz) ingested_at",
                         "processed_flag", "cast(processed_at as timestamp_ntz) processed_at")


def make_store(spark, root, rows) -> Store:
    store = Store(spark, root)
    store.append_staging(staging_rows(spark, rows))
    store.create_tables()
    return store
