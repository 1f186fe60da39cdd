import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.helpers import DOCS, ODD, documents, invented_text
from tripmart.llm import bpe, packing
from tripmart.llm.tokens import ByteEncoder

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES = os.path.join(FOLDER, "word_bpe_49k.json"), os.path.join(FOLDER, "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(9)
    parts = ["it's", "'ll", " ", "  ", "\n", "\t", " \n ", "the", "The", "ΣΑΣ", "İ", "é", "é", "123", "!!!", "<|endoftext|>", "\x1c", "\x85",
             "\xa0", "　", "aaaaaaaaaaaaaaaa", "ñandú", "\U0001F600", "--", "_", "</w>", "<|", "中文", "\x00", "ﬁ", "nationalisation"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(3000)] + [
        t or "" for _, t in ODD] + ["a" * 20_000, "ab" * 9000, " " * 5000, "x" + "-=" * 3000, invented_text(rng, 5000)]


@pytest.fixture(scope="module")
def table_texts(sf_small):
    import pyarrow.parquet as pq
    return [t or "" for t in pq.read_table(f"{sf_small}/documents.parquet", columns=["text"]).column(0).to_pylist()]


def test_word_ids_and_decoding_equal_the_library(table_texts):
    library, own = Tokenizer.from_file(WORDS), bpe.WordBpe(WORDS)
    for text in odd_texts() + table_texts:
        want = library.encode(text, add_special_tokens=False).ids
        got = own.encode(text)
        assert got.tolist() == want, repr(text[:80])
        assert own.decode(got).decode() == library.decode(want, skip_special_tokens=False)


def test_byte_ids_equal_the_library(table_texts):
    library, own = Tokenizer.from_file(BYTES), ByteEncoder(BYTES)
    for text in odd_texts() + table_texts[:400]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_encoded_rows(spark):
    docs = documents(spark, ODD)
    encoded = bpe.encode_documents(docs, WORDS)
    texts = {r.doc_id: r.text for r in bpe.decode_documents(encoded, WORDS).collect()}
    assert texts[5] == "two</w> words</w>" and texts[1] == texts[2] == texts[3] == ""
    digests = {r.doc_id: r for r in bpe.encoding_digests(docs, WORDS).collect()}
    assert digests[1].n_tokens == 0 and digests[1].ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert bpe.encoding_digests(spark.createDataFrame([], DOCS), WORDS).count() == 0


def check_packing(pieces, docs, capacity, library):
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in docs}
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in pieces:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
    assert set(by_doc) == set(ids)
    for i, own in by_doc.items():
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids[i])
        assert all(r.length == capacity for r in own[1:])
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= capacity
    return len(by_sequence), -(-sum(map(len, ids.values())) // capacity)


def test_packing_whole_documents(spark, table_texts):
    library = Tokenizer.from_file(BYTES)
    docs = list(enumerate(table_texts))[:600] + [(1000, None), (1001, "")]
    used, bound = check_packing(packing.pack(documents(spark, docs).repartition(5), BYTES).collect(), docs, 1024, library)
    assert used <= bound * 1.02 + 1
    small = [(i, "word " * (i % 7)) for i in range(60)]
    used, bound = check_packing(packing.pack(documents(spark, small), BYTES, capacity=8).collect(), small, 8, library)
    assert used <= bound + 2
    assert packing.pack(documents(spark, ODD), BYTES).filter("doc_id = 4").count() == 2
    assert packing.pack(spark.createDataFrame([], DOCS), BYTES).count() == 0


def fewest(lengths, capacity):
    """The least number of sequences, by trying everything."""
    lengths = sorted(lengths, reverse=True)
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[i]:
                left = list(rooms)
                left.remove(room)
                place(i + 1, left + [room - lengths[i]])
        place(i + 1, rooms + [capacity - lengths[i]])

    place(0, [])
    return best


def test_reduction_never_costs_a_sequence():
    rng = random.Random(8)
    for _ in range(150):
        capacity = rng.choice([10, 17, 30])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        stock = packing._Stock(collections.Counter(lengths))
        fixed = sum(times for _, times in packing.reduce_by_dominance(stock, capacity))
        left = [length for length, n in stock.counts.items() for _ in range(n)]
        assert fixed + fewest(left, capacity) == fewest(lengths, capacity)
