"""Rearranges texts so that a model learns to fill in their middle.

A text is cut at two random places into prefix, middle and suffix, and the middle
moves to the end, each part behind its mark. The places are numbers of units
(characters, words or lines). To find them, a Fenwick tree over fixed blocks of
the text's UTF-8 bytes holds how many units begin, and how many code points lie,
in each block: a descent through the tree finds the block of a cut, and only that
block is searched for the exact place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import documents, map_rows

BLOCK = 4_096
# What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


def _points(data: np.ndarray) -> np.ndarray:
    """Where code points begin."""
    return (data & 0xC0) != 0x80


def _after(ends: np.ndarray) -> np.ndarray:
    """The places behind ``ends``, and the first one."""
    return np.append(True, ends[:-1])[:len(ends)]


def _lines(data: np.ndarray) -> np.ndarray:
    return _after(data == 10)


def _words(data: np.ndarray) -> np.ndarray:
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    begins = _after(blank) & ~blank
    begins[:1] = True
    return begins


UNITS = {"characters": _points, "words": _words, "lines": _lines}


class BlockTree:
    """Counts of units and code points in the blocks of one text."""

    def __init__(self, data: np.ndarray, unit: str = "characters", block: int = BLOCK):
        self.begins, self.points, self.block = UNITS[unit](data), _points(data), block
        at = np.arange(0, len(data), block)
        counts = np.zeros((len(at) + 1, 2), np.int64)
        if len(at):
            counts[1:, 0] = np.add.reduceat(self.begins, at, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(self.points, at, dtype=np.int64)
        upto = counts.cumsum(0)
        self.units = int(upto[-1, 0])
        self.end = len(data), int(upto[-1, 1])
        # A node holds the blocks from its own back to the next larger node's.
        node = np.arange(len(upto))
        self.tree = (upto - upto[node - (node & -node)]).tolist()

    def find(self, unit: int) -> tuple[int, int]:
        """Bytes and code points before the unit of that number, from 0; the
        whole text for the number of all units."""
        if unit >= self.units:
            return self.end
        at = before = 0
        step = 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if at + step < len(self.tree) and self.tree[at + step][0] <= unit:
                at += step
                unit -= self.tree[at][0]
                before += self.tree[at][1]
        first = at * self.block
        place = int(np.flatnonzero(self.begins[first:first + self.block])[unit])
        return first + place, before + int(np.count_nonzero(self.points[first:first + place]))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").tolist()


def rearrange(text: str, chance: list[int], unit: str = "characters") -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, code points of prefix and middle, and the new text."""
    raw = text.encode()
    tree = BlockTree(np.frombuffer(raw, np.uint8), unit)
    n = tree.units
    if not text or chance[2] % 100 >= 100 - PLAIN_PERCENT or any(m in text for m in MARKS):
        return n, "plain", None, None, text
    (a, prefix), (b, both) = (tree.find(k) for k in sorted(c % (n + 1) for c in chance[:2]))
    parts = {"<P>": raw[:a], "<S>": raw[b:], "<M>": raw[a:b]}
    form, order = ("spm", "SPM") if chance[3] % 100 < SUFFIX_FIRST_PERCENT else ("psm", "PSM")
    moved = b"".join(f"<{m}>".encode() + parts[f"<{m}>"] for m in order)
    return n, form, prefix, both - prefix, moved.decode()


def fill_in_middle(docs: DataFrame, unit: str = "characters", seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for each row:
    ``n`` units, and as ``form`` ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first) or ``plain``. Plain texts stay as they are: null and empty ones, those
    that hold a mark already, and a tenth of the others. Rows that repeat an id
    and its text come out alike; an empty table gives an empty result."""
    def rows(batches: Iterator[dict]):
        for b in batches:
            found = [rearrange(t, draws(i, seed), unit) for i, t in zip(b["doc_id"], b["text"], strict=True)]
            yield b["doc_id"], *zip(*found, strict=True)

    return map_rows(documents(docs), "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string", rows)


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from. No text that was rearranged holds
    a mark, so each part ends where the next mark first occurs."""
    def rest(text: Column, start: Column | int) -> Column:
        return F.substring(text, start, F.length(output))

    body = rest(output, 4)
    first = F.when(form == "spm", F.substring_index(body, "<P>", 1)).otherwise(F.substring_index(body, "<S>", 1))
    after = rest(body, F.length(first) + 4)
    second = F.substring_index(after, "<M>", 1)
    middle = rest(after, F.length(second) + 4)
    return (F.when(form == "plain", output).when(form == "spm", F.concat(second, middle, first))
            .otherwise(F.concat(first, middle, second)))
