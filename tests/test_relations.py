import os
import re

from postlake.operators import relations as R


def test_threads_of_quotes_end_at_their_first_post_or_run_in_circles(spark):
    chain = [(i, i - 1 if i > 1 else None) for i in range(1, 12)]
    # 20 and 21 quote each other, 22 quotes into that circle, 30 quotes itself,
    # and 40 quotes a post that is not stored.
    rows = chain + [(20, 21), (21, 20), (22, 20), (30, 30), (40, 99)]
    posts = spark.createDataFrame(rows, "post_id long, quoted_post_id long")
    got = {r[0]: tuple(r)[1:] for r in R.quote_threads(posts).collect()}
    want = {i: (1, i - 1, 11) for i, _ in chain} | {i: (None, None, None) for i in (20, 21, 22, 30)} | {40: (40, 0, 1)}
    assert got == want
    assert R.quote_threads(posts.limit(0)).collect() == []


def test_related_tags_fold_spellings(spark):
    tags = spark.createDataFrame([(1, "A"), (1, "a "), (1, "b"), (2, "a"), (2, "B"), (3, "c")], "post_id long, tag string")
    assert [tuple(r) for r in R.related_tags(tags).collect()] == [("a", "b", 2, 1.5)]


def test_tag_jobs_do_not_shuffle_texts(spark, data_dir):
    from postlake.plans import batch, incremental

    for job in (batch.top_pending_tags, incremental.new_hashtags):
        plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        packed = [x for x in plan.splitlines() if re.search(r"Aggregate \[post_id.*min\(struct", x)]
        assert packed and not any(re.search(r"\btext\b|user_name", x) for x in packed)
