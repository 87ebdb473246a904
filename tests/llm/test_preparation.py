"""Rearranging for infilling, whitening and stored token ids, against plain
restatements of what they compute. All rows are made up."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlake.llm import infilling, token_store, whitening

TEXTS = [None, "", "a", " ", "é", "日本語テキスト", "has <P> already", "<S", "<M><", "x\r\n\n y\tz ", "🙂" * 3000, "word and line\n" * 2000,
         "ab<", "<<P", "nul \x00 inside"] + [f"text {i} of some length <" * (i % 7 + 1) for i in range(60)]


def table(spark, texts=TEXTS):
    """Documents with a repeated row and columns whose names the operators use."""
    rows = [(i * 3 + 1, t, "x", 1.5, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:] if rows else rows, "doc_id long, text string, form string, start double, n int")


def cut_by_hand(doc_id, text):
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_come_back(spark):
    filled = infilling.fill_in_middle(table(spark))
    found = filled.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    texts = {i * 3 + 1: t for i, t in enumerate(TEXTS)}
    assert len(found) == len(TEXTS) + 1
    for r in found:
        assert tuple(r)[1:6] == cut_by_hand(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(table(spark, [])).collect() == []


@pytest.mark.parametrize("unit", ["characters", "words", "lines"])
def test_cuts_lie_where_counting_finds_them(unit):
    rng = random.Random(1)
    for length in [0, 1, 5, 63, 64, 65, 900]:
        text = "".join(rng.choices("ab é日🙂\n\t", k=length))
        raw = np.frombuffer(text.encode(), np.uint8)
        tree = infilling.BlockTree(raw, unit, block=16)
        begins = np.flatnonzero(infilling.UNITS[unit](raw)).tolist() + [len(raw)]
        assert tree.units == len(begins) - 1
        for k, at in enumerate(begins):
            assert tree.find(k) == (at, len(bytes(raw[:at]).decode()))


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<float>, row int")


def test_whitened_vectors_match_a_local_computation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 16)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(150, 5)) * [3, 1, 0.5, 2, 0]).astype(np.float32)
    data[100:] = data[0]  # a third of all rows are copies
    rows = [(k * 2, v.tolist()) for k, v in enumerate(data)]
    odd = [(901, None), (902, [1.0, None, 0.0, 0.0, 0.0]), (903, [float("nan")] * 5), (904, [float("inf")] * 5)]
    found = whitening.whiten(whitening.quantize(vectors(spark, rows + odd)), components=3).collect()

    x = np.floor(64 * data.astype(np.float64)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov((fit - total / n).T, bias=True))
    assert len(found) == len(rows) * 3
    for r in found:
        own, k = x[r.vec_id // 2], -r.component
        want = (own - total / n) @ axes[:, k] / np.sqrt(values[k])
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-6)
        assert r.n == n and r.deviation == int(((n * own - total) ** 2).sum())
        assert r.explained == pytest.approx(values[k] / values.sum()) and r.identity_error < 1e-8
    signs = {(r.component, r.whitened > 0) for r in found if r.vec_id in range(200, 300)}
    assert len(signs) == 3


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0])] * 3, [(1, None)]):
        assert whitening.whiten(whitening.quantize(vectors(spark, rows))).collect() == []


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_stored_ids_equal_the_librarys(spark, scratch, monkeypatch, block_bytes):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_store, "BLOCK_BYTES", block_bytes)
    folder = os.environ["TOKENIZER_DIR"]
    texts = TEXTS + [f"a short note, number {i}, about shares of company {i % 9}" for i in range(300)] + [" " * 1_000_000]
    token_store.write(table(spark, texts), f"{scratch}/ids", f"{folder}/byte_bpe_50k.tiktoken", end_id=2)
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    found = sorted(token_store.read(spark, f"{scratch}/ids").collect(), key=lambda r: (r.doc_id, r.start))
    start = 0
    for r, text in zip(found, texts + texts[-1:], strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    some = token_store.fetch(spark, f"{scratch}/ids", [4, 100, 5]).collect()
    assert sorted(map(tuple, some)) == sorted(tuple(r) for r in found if r.doc_id in (4, 100))


def test_an_empty_table_gives_an_empty_store(spark, scratch):
    token_store.write(table(spark, []), f"{scratch}/none", f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", end_id=2)
    assert token_store.read(spark, f"{scratch}/none").collect() == []
