import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.helpers import DOCS, ODD, documents
from tripmart.llm import phrases

LOWER = {i: i + 32 for i in range(65, 91)}


def brute(rows, longest, support, most, covered):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    often = {p: a for p, a in counts.items() if a >= support and len(p[1]) > 1}
    found = []
    for (lang, words), a in often.items():
        cuts = [(10 ** 6 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        inside = any(l == lang and len(w) > len(words) and 100 * b >= covered * a
                     and any(w[i:i + len(words)] == words for i in range(len(w))) for (l, w), b in often.items())
        if not inside:
            score, k = min(cuts)
            found.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    ranks, out = Counter(), []
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= most:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def invented(seed, texts):
    """Texts of few invented words, so that phrases recur, with all kinds of separators."""
    rng = random.Random(seed)
    words = ["a", "B", "b", "É", "é", "new", "York", "'s", " x", "\x00", "don’t"] + [f"w{i}" for i in range(12)]
    return [(rng.choice(["en", "en", "de", None, "und", ""]),
             "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"])
                     for _ in range(rng.randrange(60)))) for _ in range(texts)]


@pytest.mark.parametrize("longest, support, most, shards", [(3, 10, 2000, 4), (3, 3, 7, 2), (4, 5, 2000, 3), (2, 1, 50, 1)])
def test_against_brute_force(spark, longest, support, most, shards):
    rows = invented(longest + support, 250) + [("en", "new york city " * 50), (None, None), ("en", "")]
    docs = spark.createDataFrame([(i, t, l) for i, (l, t) in enumerate(rows)], "doc_id long, text string, lang string").repartition(5)
    got = phrases.collocations(docs, longest, support, most, shards=shards).collect()
    assert sorted(map(tuple, got)) == sorted(brute(rows, longest, support, most, 50))


def test_large_counts_score_exactly(spark, monkeypatch):
    a, l, r = 3_000_000_019, 7_000_000_033, 5_000_000_029
    counts = spark.createDataFrame([("en", "x y", a), ("en", "x", l), ("en", "y", r), ("en", "", 10 ** 12)], "lang string, phrase string, a long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: counts)
    row = phrases.collocations(documents(spark, ODD)).first()
    assert (row.a, row.l, row.r, row.score) == (a, l, r, 10 ** 6 * a * a // (l * r))


def test_odd_rows_empty_table_and_clashing_columns(spark):
    clash = documents(spark, ODD).selectExpr("*", "1 AS phrase", "2 AS a", "3 AS shard", "4 AS cells")
    assert [tuple(r)[:4] for r in phrases.collocations(clash).collect()] == [("en", 1, "long long long", 59_998)]
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_first_pass_drops_phrases_too_rare_in_all_shards(spark):
    docs = spark.createDataFrame([("en", "often " * 10 + "seldom " * 9)], "lang string, text string").coalesce(1)
    bits = phrases.frequent_cells(docs, longest=1, support=10, shards=3)
    assert np.unpackbits(bits).sum() == 1


def test_counts_passed_on_in_many_runs_and_odd_languages(spark, monkeypatch):
    monkeypatch.setattr(phrases, "HELD_ROWS", 50)
    monkeypatch.setattr(phrases, "HELD_PHRASES", 100)
    langs = {"en": "a b", "de": "%20\n", "": "É\t"}
    rows = [(langs.get(lang, lang), text) for lang, text in invented(1, 250)]
    docs = spark.createDataFrame([(i, t, l) for i, (l, t) in enumerate(rows)], "doc_id long, text string, lang string").repartition(5)
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == sorted(brute(rows, 3, 10, 2000, 50))


def test_steps_between_cells():
    cells = np.array([0, 0, 254, 509, 65_535, 65_536, 65_791, 200_000], np.uint32)
    packed, bounds = phrases.pack_steps(cells, np.array([0, 5, 7]))
    groups = pa.array([packed[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])])
    assert phrases.unpack_steps(groups).tolist() == (cells % 65_536).tolist()
