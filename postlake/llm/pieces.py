"""SentencePiece encoding and decoding of whole texts.

No piece of the vocabulary may hold a white-space marker after another
character, so a text can be cut before every marked word and each word
segmented by itself. Workers keep a table of the distinct words they have met:
every new word is segmented once, and a text's ids are its words' ids joined
in order of position.
"""

from __future__ import annotations

import functools
import hashlib
import re
import sys
from array import array
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from postlake.llm.common import documents, map_rows

# A worker's table starts anew beyond this size. Longer words, such as passages
# of scripts without blanks, hardly recur and are not kept after their batch.
TABLE_BYTES = 128 << 20
LONG_WORD = 64
MARK = "▁"
MARKED_WORD = re.compile(f"[ {MARK}]+[^ {MARK}]*")


class WordTable:
    """Ids of a SentencePiece model, through a table of distinct marked words."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        # A model that rewrites characters or lets pieces span words has no
        # such table; its texts are segmented whole.
        self.by_word = (self.model.normalize(" ﬁ  a") == f"{MARK}{MARK}ﬁ{MARK}{MARK}a"
                        and not any(MARK in p.lstrip(MARK) for p in pieces))
        self.begin, self.end = (array("I", [i]).tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        self.table: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers, with begin and end ids."""
        if not self.by_word:
            return [self.begin + array("I", ids).tobytes() + self.end for ids in self.model.encode(texts, num_threads=1)]
        words = [MARKED_WORD.findall(" " + t) if t else [] for t in texts]
        table = self.table
        new = list({w for ws in words for w in ws if w not in table})
        # The model puts a marker before what it is given, so the first one is left out.
        for word, ids in zip(new, self.model.encode([w[1:] for w in new], num_threads=1), strict=True):
            table[word] = array("I", ids if len(word) > 1 else [self.model.piece_to_id(MARK)]).tobytes()
        out = [self.begin + b"".join(map(table.__getitem__, ws)) + self.end for ws in words]
        for word in new:
            if len(word) > LONG_WORD:
                del table[word]
            else:
                self.held += sys.getsizeof(word) + sys.getsizeof(table[word])
        if self.held > TABLE_BYTES:
            self.table, self.held = {}, 0
        return out

    def decode(self, ids: list[bytes]) -> list[str]:
        return [self.model.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]


@functools.lru_cache(maxsize=1)
def word_table(model_file: str) -> WordTable:
    """One table for each Python worker, kept from task to task."""
    return WordTable(model_file)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids``: the piece ids of each whole text, begin and end ids
    included (null text: empty, so those two alone)."""
    def rows(batches: Iterator[dict]):
        table = word_table(model_file)
        for b in batches:
            yield b["doc_id"], [np.frombuffer(i, "<u4").tolist() for i in table.encode(b["text"])]

    return map_rows(documents(docs), "doc_id long, ids array<int>", rows)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give an empty text."""
    def rows(batches: Iterator[dict]):
        model = word_table(model_file).model
        for b in batches:
            yield b["doc_id"], [model.decode(i or []) for i in b["ids"]]

    return map_rows(encoded.select("doc_id", "ids"), "doc_id long, text string", rows)


def digest_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every document in one pass, and keep the number of
    ids with digests of the ids and of the decoded text: enough to compare two
    runs or two libraries without keeping the ids. One row per input row."""
    def rows(batches: Iterator[dict]):
        table = word_table(model_file)
        for b in batches:
            ids = table.encode(b["text"])
            yield (b["doc_id"], [len(i) // 4 for i in ids], [hashlib.sha256(i).hexdigest() for i in ids],
                   [hashlib.sha256(t.encode()).hexdigest() for t in table.decode(ids)])

    return map_rows(documents(docs), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", rows)
