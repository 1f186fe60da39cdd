"""BPE with word ends, exact and linear in the text: longest matches, taken back where merges would cross their border."""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.rows import read_documents
from tripmart.llm.tokens import byte_characters

WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Characters that Python alone takes for white space.
SEPARATORS = re.compile("[\x1c-\x1f]")
REMEMBERED = 600_000
LONGEST_WORD = 60
# Added to the last character of a word, so that a word's end is a symbol of its own.
WORD_END = 0x1000


class Vocabulary:
    """Tokens, how each is merged from two others, and the automaton that finds them in a word."""

    def __init__(self, tokens: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.ids = {self._symbols(t, suffix): i for t, i in tokens.items()}
        self.lengths = {i: len(t) for t, i in self.ids.items()}
        self.pairs: dict[tuple[int, int], int] = {}
        self.merged: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = tokens[left], tokens[right]
            self.pairs[pair] = rank
            self.merged.setdefault(tokens[left + right], (rank, *pair))
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if i in self.merged or len(token) == 1:
                self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.shorter = {i: next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.automaton), None)
                        for t, i in self.ids.items()}
        self.fits: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _symbols(token: str, suffix: str) -> str:
        if not token.endswith(suffix) or token == suffix:
            return token
        token = token[:-len(suffix)]
        return token[:-1] + chr(ord(token[-1]) + WORD_END)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of both tokens gives just these two.

        The merges are undone from the last one; the border holds if no merge
        across it would have come before the one undone.  Of merges with equal
        rank the leftmost comes first.
        """
        key = left, right
        known = self.fits.get(key)
        if known is None:
            known, before = True, float("inf")
            while True:
                if self.pairs.get((left, right), before) < before:
                    known = False
                    break
                last_left, last_right = self.merged.get(left, (-1,))[0], self.merged.get(right, (-1,))[0]
                if last_left < 0 and last_right < 0:
                    break
                if last_right >= last_left:
                    before, right = last_right + 0.5, self.merged[right][1]
                else:
                    before, left = last_left, self.merged[left][2]
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            self.fits[key] = known
        return known

    def encode(self, word: str) -> list[int]:
        """The ids of one word, whose last character carries ``WORD_END``."""
        longest: list[int | None] = [None] * len(word)
        for end, token in self.automaton.iter(word):
            start = end + 1 - self.lengths[token]
            if longest[start] is None or self.lengths[longest[start]] < end + 1 - start:
                longest[start] = token
        found: list[int] = []
        dead = bytearray(len(word) + 1)  # places from which no way leads on
        at, token = 0, longest[0]
        while at < len(word):
            while token is not None and (dead[at + self.lengths[token]] or found and not self.compatible(found[-1], token)):
                token = self.shorter[token]
            if token is None:
                dead[at] = 1
                token = found.pop()
                at -= self.lengths[token]
                continue
            found.append(token)
            at += self.lengths[token]
            token = longest[at] if at < len(word) else None
        return found


def strings_table(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All strings in one buffer, a space after each, and the offset of each."""
    return (np.frombuffer(b"".join(s + b" " for s in strings), np.uint8),
            np.concatenate([[0], np.cumsum([len(s) + 1 for s in strings])]))


def render(ids: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> bytes:
    """The strings of the ids, joined by one space, copied from the table at their offsets."""
    buffer, offsets = table
    starts, lengths = offsets[ids], offsets[ids + 1] - offsets[ids]
    ends = np.cumsum(lengths)
    places = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
    return buffer[places[:-1]].tobytes()


class WordBpe(dict):
    """Ids of each distinct chunk of text between white space, computed when asked for and remembered."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.vocabulary = Vocabulary({t: i for t, i in model["vocab"].items() if t not in self.special},
                                     merges, model["end_of_word_suffix"])
        split = next(p for p in content["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"])
        self.characters = {b: c for c, b in byte_characters().items()}
        tokens = {i: t for t, i in (model["vocab"] | self.special).items()}
        names = [tokens.get(i, "").encode() for i in range(max(tokens) + 1)]
        self.token_table, self.number_table = strings_table(names), strings_table([b"%d" % i for i in range(len(names))])

    @staticmethod
    @lru_cache(maxsize=2)
    def shared(path: str) -> WordBpe:
        """One encoder for all tasks of a Python worker."""
        return WordBpe(path)

    def __missing__(self, chunk: str) -> bytes:
        # Lower case is taken character by character, whatever stands around it.
        plain = "".join(c.lower() for c in unicodedata.normalize("NFC", chunk))
        ids: list[int] = []
        for piece in self.split.findall(plain):
            word = "".join(map(self.characters.__getitem__, piece.encode()))
            ids += self.vocabulary.encode(word[:-1] + chr(ord(word[-1]) + WORD_END))
        found = np.array(ids, "<u4").tobytes()
        if len(chunk) <= LONGEST_WORD:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; strings of special tokens become those tokens."""
        if "<|" in text and self.specials.search(text):
            return np.concatenate([np.array([self.special[p]], np.int64) if p in self.special else self.encode(p)
                                   for p in self.specials.split(text)])
        chunks = filter(None, WHITE_SPACE.split(text)) if SEPARATORS.search(text) else text.split()
        return np.frombuffer(b"".join(map(self.__getitem__, chunks)), "<u4").astype(np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        return render(ids, self.token_table)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every document; a NULL or empty text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe.shared(tokenizer)
        for batch in batches:
            ids = [bpe.encode(text or "").astype(np.int32) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``encode_documents``: its tokens joined by spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe.shared(tokenizer)
        for batch in batches:
            texts = [bpe.decode(np.array(ids or [], np.int64)).decode() for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def encoding_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens, and digests of the ids as decimal text and of the decoded text, for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe.shared(tokenizer)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                ids = bpe.encode(text or "")
                rows.append((len(ids), hashlib.sha256(render(ids, bpe.number_table)).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded; vocabularies are looked up in ``TOKENIZER_DIR`` unless a folder is given."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(read_documents(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"))
