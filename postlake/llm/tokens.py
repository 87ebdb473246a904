"""The byte-level vocabulary, read from its rank file."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np

# How the vocabulary splits a text before merging bytes (from its description).
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteVocabulary:
    """Token ids of texts. Special tokens written out in a text count as such."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = len(ranks) + 1
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens={"<|endoftext|>": len(ranks)})
        self.same_file = os.path.splitext(rank_file)[0] + ".json"

    @functools.cached_property
    def thorough(self):
        """The same vocabulary in a slower library, from the file of that name
        beside the ranks."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.same_file)

    def encode(self, text: str, end_id: int) -> np.ndarray:
        """Ids of the whole text, closed with ``end_id``."""
        try:
            ids = self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # very long runs of white space exhaust its pattern matcher
            ids = np.array(self.thorough.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.append(ids, np.uint32(end_id)).astype("<u4")


@functools.lru_cache(maxsize=1)
def byte_vocabulary(rank_file: str) -> ByteVocabulary:
    """One vocabulary for each Python worker, kept from task to task."""
    return ByteVocabulary(rank_file)
