"""Fast byte-level BPE ids of whole texts: each distinct word is encoded once and remembered."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space between white space belongs to a run that must be encoded as one.
RUN_OF_SPACE = re.compile(r"\s \s|\s \Z")
REMEMBERED = 600_000
LONGEST_WORD = 60


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder(dict):
    """Ids of a word with a space before it, as little-endian 32-bit numbers; missing words are encoded when asked for."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        to_byte = byte_characters()
        ranks = {bytes(map(to_byte.__getitem__, token)): number
                 for token, number in content["model"]["vocab"].items() if token not in self.special}
        self.bpe = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    @staticmethod
    @lru_cache(maxsize=2)
    def shared(path: str) -> ByteEncoder:
        """One encoder for all tasks of a Python worker."""
        return ByteEncoder(path)

    def _ids(self, text: str) -> bytes:
        return np.array(self.bpe.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(" " + word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text; strings of special tokens become those tokens."""
        if self.specials is not None and self.specials.search(text):
            return b"".join(np.array([self.special[part]], "<u4").tobytes() if part in self.special else self.encode(part)
                            for part in self.specials.split(text) if part)
        if RUN_OF_SPACE.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))
