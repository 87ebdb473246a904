"""Language identification with averaged subword embeddings.

A text's features are its letter n-grams, hashed into a fixed number of rows
of an embedding matrix. The mean of those rows goes through a linear softmax.
Both matrices are trained by stochastic gradient descent on a bounded sample
of labelled documents; a text that no learned language explains well enough
can be rejected by its calibrated score.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import documents, map_rows
from postlake.runtime import broadcast_if_small

ROWS = 1 << 16
WIDTH = 16
ORDERS = (1, 2, 3)
# Labelled documents taken for training, per language, on average.
SAMPLE_PER_LANGUAGE = 1_000
EPOCHS = 4
RATE = 0.5
# Share of known-good documents that rejection may cost at most.
LOST = 0.001
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def features(text: str) -> np.ndarray:
    """Hashed letter n-grams of a lower-cased text; words are set off by blanks."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(_letters()[codes], codes, 32).astype(np.uint32)
    blank = codes == 32
    codes = codes[~(blank & np.roll(blank, 1))]
    found, mixed = [], np.zeros(len(codes), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        mixed = (mixed[:len(codes) - n + 1] * np.uint32(0x01000193)) ^ codes[n - 1:]
        if n in ORDERS:
            found.append((mixed * np.uint32(2654435761)) >> np.uint32(16))
    return np.concatenate(found)


@dataclass
class Model:
    """``weights`` is the product of embeddings and output layer, one row for
    each hashed n-gram, so a text's scores are the mean of its rows."""

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def scores(self, text: str) -> np.ndarray:
        rows = features(text)
        # A product with ones sums the gathered rows faster than sum() does.
        logits = (np.ones(len(rows), np.float32) @ self.weights.take(rows, axis=0)).astype(float) / len(rows)
        logits *= self.temperature
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, calibrated score, and whether the text is rejected. Texts
        without a letter are undetermined and rejected."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, True
        p = self.scores(text)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] < self.least_score)


def fit(texts: list[str], labels: list[str], seed: int = 0) -> Model:
    """Train on four fifths of the texts; calibrate on the others."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    known = [(np.unique(features(t), return_counts=True), languages.index(label))
             for t, label in zip(texts, labels, strict=True) if has_letter(t)]
    order = rng.permutation(len(known))
    held, train = order[:len(known) // 5], order[len(known) // 5:]
    embeddings = rng.normal(0, 1 / WIDTH, (ROWS, WIDTH)).astype(np.float32)
    output = np.zeros((WIDTH, len(languages)), np.float32)
    steps = EPOCHS * max(1, len(train))
    for step in range(EPOCHS * len(train)):
        (rows, counts), label = known[train[rng.integers(len(train))]]
        rate = RATE * (1 - step / steps)
        share = (counts / counts.sum()).astype(np.float32)
        mean = share @ embeddings[rows]
        logits = mean @ output
        gap = np.exp(logits - logits.max())
        gap /= gap.sum()
        gap[label] -= 1
        back = output @ gap
        output -= rate * np.outer(mean, gap)
        # Means of many rows move slowly, so each row takes a larger step.
        embeddings[rows] -= (rate * 20 * share)[:, None] * back
    model = Model(languages, embeddings @ output)
    if len(held):
        logits = np.array([(counts / counts.sum()) @ model.weights[rows] for (rows, counts), _ in (known[i] for i in held)])
        truth = np.array([known[i][1] for i in held])

        def chance(t: float) -> np.ndarray:
            odds = np.exp(t * (logits - logits.max(1, keepdims=True)))
            return odds / odds.sum(1, keepdims=True)

        grid = np.geomspace(0.25, 8, 21)
        loss = [-np.log(chance(t)[np.arange(len(truth)), truth] + 1e-9).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
        model.least_score = float(min(0.4, np.quantile(chance(model.temperature).max(1), LOST)))
    return model


def train(docs: DataFrame, usable: Column, lang_col: str = "lang", text_col: str = "text",
          per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Fit a model on about ``per_language`` distinct texts of each language,
    chosen by their hash among the ``usable`` rows that have a language and a
    text; copies count once. Without any such row the model knows no language."""
    labelled = (docs.filter(usable & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
                .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")))
    counts = labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count()
    chosen = (labelled.join(broadcast_if_small(counts), "lang")
              .filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(per_language * float(1 << 30)) / F.col("count"))
              .select("lang", "text").distinct())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"lang": [], "text": []}), *frames]).sort_values(["lang", "text"])
        yield pd.DataFrame({"model": [pickle.dumps(fit(rows["text"].tolist(), rows["lang"].tolist()))]})

    fitted = chosen.repartition(1).mapInPandas(run, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit([], [])


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` of every document, by its whole
    text alone. Null texts and texts without a letter are undetermined;
    numeric signs such as fractions are no letters. An empty table gives an
    empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[dict]):
        for b in batches:
            found = [shared.value.predict(t) for t in b["text"]]
            yield b["doc_id"], *zip(*found, strict=True)

    return map_rows(documents(docs, text_col=text_col), "doc_id long, lang_pred string, score double, rejected boolean", rows)


def keep_identified(docs: DataFrame, model: Model, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose language the model can tell; where the
    language is null, it is filled in."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def told(texts: pd.Series) -> pd.Series:
        found = (shared.value.predict(t) if t is not None else (None, 0.0, True) for t in texts)
        return pd.Series([None if rejected else lang for lang, _, rejected in found], dtype=object)

    names = docs.columns
    # Spark would otherwise ask the model twice for each text: once to filter and once for the result.
    told = told.asNondeterministic()
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), told(text_col).alias("told"))
    return row.filter("told is not null").select(*(
        (F.coalesce(F.col("row")[c], "told") if c == lang_col else F.col("row")[c]).alias(c) for c in names))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
