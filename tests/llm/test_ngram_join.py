"""N-gram join against all pairs compared in Python."""

import random

import numpy as np
import pyarrow as pa

from clinigrid.llm import ngram_join
from clinigrid.llm.components import connected_components
from clinigrid.llm.ngram_join import group_similar, keep_one_of_similar, shingle_hashes


def _shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(rows):
    sets, parent = {k: _shingles(t) for k, t in rows}, {k: k for k, _ in rows}

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {k: (len(sets[k]), top(k)) for k in sets}


def test_groups_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    base = [rng.choice(words) for _ in range(60)]
    passage = " ".join(rng.choice(words) for _ in range(12))
    rows = []
    for i in range(90):  # near copies at many distances from each other
        own = list(base)
        for _ in range(rng.randrange(4)):
            own[rng.randrange(60)] = rng.choice(words)
        rows.append((i, " ".join(own)))
    rows += [(100 + i, passage + " " + " ".join(rng.choice(words) for _ in range(rng.randrange(3, 40)))) for i in range(80)]
    rows += [(300, None), (301, ""), (302, " \t\n"), (303, "One two"), (304, "one  TWO"), (305, "one two three"), (306, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(ngram_join, "SMALL_COLUMN", 10)  # so that blocks are multiplied too
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(docs).collect()}
    assert got == _groups(rows)


def test_short_near_copies_that_share_a_phrase_with_many_texts(spark):
    rng = random.Random(11)
    words = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    # The phrase comes first in the order of n-grams; with 16 copies of each text all n-grams count as frequent.
    phrase = next(p for p in iter(lambda: words(5), None) if shingle_hashes(pa.array([p]))[0][0] < 1 << 58)
    texts = [own + end for own in [f"{phrase} {words(3)}" for _ in range(40)] for end in ("", " " + words(1))]
    rows = list(enumerate(texts * 16))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(docs).collect()}
    assert got == _groups(rows)


def test_smallest_of_a_group_stays_and_empty_tables_pass(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(5, text, 1), (3, text, 2), (None, text, 3), (9, "x", 4)], "doc_id long, text string, n int")
    assert {r.n for r in keep_one_of_similar(docs).collect()} == {2, 3, 4}
    assert keep_one_of_similar(docs.limit(0)).collect() == []


def test_links_listed_for_near_copies_grow_with_their_number(spark, monkeypatch):
    """Short parts of the copies come first and are unlike them, so comparing with the smallest joins few copies."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    base, copies = words(60), 100
    rows = [(i, " ".join(base[i : i + 20])) for i in range(41)]
    rows += [(100 + i, " ".join(base + words(1))) for i in range(copies)]
    listed = []

    def components(edges):
        listed.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(ngram_join, "connected_components", components)
    groups = group_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups.collect()} == _groups(rows)
    assert max(listed) < 10 * len(rows)


def test_blocks_get_half_of_each_ngram_and_lose_no_pair(spark, monkeypatch):
    rng = random.Random(7)
    words = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    docs = spark.createDataFrame([(i, words(30)) for i in range(4)], "doc_id long, text string")
    sent, plain = [], type(docs).mapInArrow

    def map_in_arrow(df, *args, **kwargs):
        sent.append(dict(df.dtypes))
        return plain(df, *args, **kwargs)

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow)
    group_similar(docs).collect()
    compared = [types["grams"] for types in sent if "n" in types and "grams" in types]
    assert compared == ["array<int>"]

    # Two sets of 20 that share all six n-grams of their prefixes; the upper halves of five are equal.
    rows = pa.table({
        "gram": [9, 9], "i": [0, 0], "j": [0, 0], "left": [True, False], "right": [True, True], "key": [1, 2],
        "component": [1, 2], "n": [20, 20], "n_first": [1, 1], "hidden": [4, 4],
    })
    found = ngram_join._possible_rows(rows, np.array([9, 3, 9, 3], np.int32), np.array([0, 2, 4]))
    assert found.column("key").to_pylist() == [1, 2]
