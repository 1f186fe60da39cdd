import collections
import random

import pytest

from tests.llm.helpers import DOCS, ODD, documents, invented_text
from tripmart.llm import similar
from tripmart.llm.components import connected_components
from tripmart.llm.rows import ROW_KEY, with_row_key


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return set(zip(*(words[i:] for i in range(size)))) if len(words) >= size else {tuple(words)} if words else set()


def groups(pairs, size, percent):
    """The smallest id that each document reaches, comparing every pair."""
    sets = [shingles(t, size) for _, t in pairs]
    root = list(range(len(pairs)))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(pairs)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                root[top(a)] = top(b)
    tops = [top(x) for x in range(len(pairs))]
    least = {}
    for (i, _), t in zip(pairs, tops):
        least[t] = min(least.get(t, i), i)
    return sorted((i, len(s), least[t]) for (i, _), s, t in zip(pairs, sets, tops))


def near_copies(rng, count, lengths):
    pairs = []
    while len(pairs) < count:
        words = invented_text(rng, rng.choice(lengths)).split()
        for _ in range(rng.choice([1, 1, 2, 5, 12])):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                copy[rng.randrange(len(copy))] = f"x{rng.random()}"
            if rng.random() < 0.3:
                copy = copy[:-1] or copy
            pairs.append((len(pairs), " ".join(copy)))
    rng.shuffle(pairs)
    return pairs


@pytest.mark.parametrize("keys", ["rarest", "groups"])
@pytest.mark.parametrize("size, percent, seed", [(3, 90, 1), (5, 80, 2)])
def test_groups_equal_comparing_all_pairs(spark, size, percent, seed, keys):
    pairs = near_copies(random.Random(seed), 500, [1, 2, 3, 8, 12, 20, 30, 60, 150, 700])
    out = similar.near_duplicates(documents(spark, pairs).repartition(3), size=size, percent=percent, keys=keys)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in out.collect()) == groups(pairs, size, percent)


def test_similar_sets_of_distant_sizes_are_linked(spark):
    words = [f"w{i}" for i in range(60)]
    pairs = [(1, " ".join(words[:10])), (2, " ".join(words[:15])), (3, " ".join(words[20:40])), (4, " ".join(words[20:52]))]
    out = similar.near_duplicates(documents(spark, pairs), size=3, percent=60, keys="groups")
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in out.collect())
    assert found == groups(pairs, 3, 60) and found[1][2] == 1


def test_large_group_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_DOCUMENTS", 20)
    rng = random.Random(6)
    words = invented_text(rng, 120).split()
    pairs = []
    for i in range(150):
        copy = list(words)
        for _ in range(i % 5):
            copy[rng.randrange(len(copy))] = f"y{rng.random()}"
        pairs.append((i, " ".join(copy)))
    out = similar.near_duplicates(documents(spark, pairs), size=3, percent=90)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in out.collect()) == groups(pairs, 3, 90)
    assert out.filter("kept").count() == out.select("component_id").distinct().count()


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_sets_share_a_rare_key(spark, size, percent):
    rng = random.Random(3)
    shared = invented_text(rng, 60)
    pairs = [(i, f"{text} {shared}") for i, text in near_copies(rng, 200, [3, 9, 40, 100, 300])]
    docs = with_row_key(documents(spark, pairs))
    sets = similar.shingle_sets(docs, size).checkpoint()
    keys = collections.defaultdict(set)
    for r in similar.rare_keys(similar.repeated_shingles(docs, size, 7), sets, percent).collect():
        keys[r.set_id].add(r.key)
    names = {r.doc_id: r.set_id for r in sets.collect()}
    held = [(i, shingles(text, size)) for i, text in pairs]
    similar_ones = 0
    for i, a in held:
        for j, b in held:
            if names[i] < names[j] and 100 * len(a & b) >= percent * len(a | b):
                similar_ones += 1
                assert keys[names[i]] & keys[names[j]]
    assert similar_ones > 50


def test_repeated_shingles_are_counted(spark):
    pairs = near_copies(random.Random(8), 80, [2, 5, 30, 90])
    docs = with_row_key(documents(spark, pairs).repartition(3))
    times = collections.Counter(s for _, text in pairs for s in shingles(text, 3))
    expected = sorted((i, times[s]) for i, text in pairs for s in shingles(text, 3) if times[s] > 1)
    found = similar.repeated_shingles(docs, 3, 5).join(docs, ROW_KEY)
    assert sorted((r.doc_id, r.times) for r in found.collect()) == expected


@pytest.mark.parametrize("keys", ["rarest", "groups"])
def test_odd_rows(spark, keys):
    rows = similar.near_duplicates(documents(spark, ODD).selectExpr("*", "1 AS set_id", "2 AS keys"), keys=keys).collect()
    assert len(rows) == len(ODD)
    found = {r.doc_id: r for r in rows}
    assert found[1].n_shingles == found[2].n_shingles == found[3].n_shingles == 0 and found[3].component_id == 3 and found[3].kept
    assert {found[i].component_id for i in (5, 6)} == {5} and found[None].component_id == 4
    assert sum(r.kept for r in rows if r.component_id == 4) == 1
    assert similar.near_duplicates(spark.createDataFrame([], DOCS), keys=keys).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(5, 5), (200, 201), (201, 200)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
