import random

import numpy as np
import pyarrow as pa

from tests.llm.helpers import ODD, invented_text
from tripmart.llm.words import find_words, shingle_hashes, text_slices


def test_words_and_shingles_like_python():
    rng = random.Random(1)
    texts = [t for _, t in ODD] + [invented_text(rng, n) for n in (0, 1, 2, 3, 50, 400)] + ["A b\x0bC a B c", None]
    by_hash, by_run, seen = {}, {}, 0
    for data, offsets in text_slices(pa.array(texts).slice(1), most=500):
        words = find_words(data, offsets)
        runs, owners = shingle_hashes(words, 3)
        hashes = words.hashes()
        for i in range(len(offsets) - 1):
            seen += 1
            want = (texts[seen] or "").encode().lower().split()
            own = hashes[words.offsets[i]:words.offsets[i + 1]]
            assert len(own) == len(want)
            for h, w in zip(own.tolist(), want):
                assert by_hash.setdefault(h, w) == w
            want_runs = list(zip(want, want[1:], want[2:])) if len(want) >= 3 else [tuple(want)] * bool(want)
            own_runs = runs[owners == i].tolist()
            assert len(own_runs) == len(want_runs)
            for h, w in zip(own_runs, want_runs):
                assert by_run.setdefault(h, w) == w
    assert seen == len(texts) - 1
    assert len(set(by_hash.values())) == len(by_hash) and len(set(by_run.values())) == len(by_run)
    assert np.all(np.array(list(by_hash)) != 0)
