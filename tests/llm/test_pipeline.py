"""The whole preparation of a corpus, from documents to packed sequences. All
texts, names and numbers are made up."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the market opened higher today and many investors were looking for news about the company before its annual report".split(),
    "de": "der Markt ist heute fester gestartet und viele Anleger warten auf Nachrichten über das Unternehmen vor dem Bericht".split(),
}


def corpus():
    rng = random.Random(5)
    docs = []
    for i in range(240):
        lang = ("en", "de")[i % 2]
        docs.append((i + 10, " ".join(rng.choices(WORDS[lang], k=60)), lang))
    shared = " ".join(rng.choices(WORDS["en"], k=80))
    docs += [(1000, docs[0][1], "en"), (1001, docs[0][1] + " today", "en"), (1002, None, "en"), (1003, "", "de"), (1004, "½ 12 %", None),
             (1005, shared + " first", "en"), (1006, " ".join(rng.choices(WORDS["en"], k=90)) + " " + shared, "en"),
             (1007, " ".join(rng.choices(WORDS["en"], k=60)) + " write to jane@mail.example.com today", "en"),
             (1008, " ".join(rng.choices(WORDS["de"], k=40_000)), "de"), (1007, "another text under an id that is taken " * 3, "en")]
    return docs + [docs[3]]


def test_the_whole_pipeline_on_odd_documents(spark, scratch):
    docs = corpus()
    spark.createDataFrame([(i, t, lang, "x", len(t or "")) for i, t, lang in docs], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    ids = {r.doc_id for r in found}
    assert not ids & {1000, 1001, 1002, 1003, 1004}
    assert ids == {i for i, _, _ in docs} - {1000, 1001, 1002, 1003, 1004}
    assert sum(r.piece == 0 for r in found if r.doc_id == 13) == 1
    assert max(r.piece for r in found if r.doc_id == 1008) > 10
    ends = {}
    for r in found:
        ends.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in ends.values():
        assert sum(n for _, n in parts) <= 2048
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:]))


def test_an_empty_corpus_stays_empty(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_stages_keep_columns_with_names_of_their_own(spark):
    rows = [(1, "some text of one document that is long enough", "a", 2), (2, "some text of one document that is long enough", "b", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, digest int")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert [tuple(r) for r in kept.collect()] == rows[:1]
