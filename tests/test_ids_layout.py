import os

from pyspark.sql import functions as F

from postlake.operators import incremental as I
from postlake.sources.store import layout_staging
from tests.conftest import post, staging_rows


def test_assign_ids_brute_force(spark):
    # Keys in scrambled order over several partitions, plus a start offset.
    keys = [(k * 7919) % 1000 for k in range(1000)]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(7)
    got = {r["k"]: r["row_id"] for r in I.assign_ids(df, ["k"], start=41, num_partitions=5)
           .collect()}
    assert got == {k: 41 + i + 1 for i, k in enumerate(sorted(keys))}


def test_layout_round_trip_and_order(spark, scratch):
    rows = [(i, post(1000 - i), f"2016-03-0{1 + i % 3} 0{i % 9}:00:00") for i in range(1, 40)]
    rows.append((40, "{bad", "2016-03-01 00:00:00"))
    st = staging_rows(spark, rows).withColumn("post_id", F.lit(None).cast("decimal(20,0)"))
    from postlake.operators.normalize import with_post_key
    st = with_post_key(st.drop("post_id"))
    path = os.path.join(scratch, "staging_by_day")
    layout_staging(st, path, num_partitions=4)
    back = spark.read.parquet(path)
    assert sorted(r["staging_id"] for r in back.collect()) == list(range(1, 41))
    days = sorted(d for d in os.listdir(path) if d.startswith("ingest_date="))
    assert days == ["ingest_date=2016-03-01", "ingest_date=2016-03-02", "ingest_date=2016-03-03"]
    per_file = (back.withColumn("f", F.input_file_name())
                .groupBy("f").agg(F.collect_list("post_id").alias("ids")).collect())
    for r in per_file:
        ids = [i for i in r["ids"] if i is not None]
        assert ids == sorted(ids)
