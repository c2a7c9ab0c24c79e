"""Spelling variants against comparing all pairs of words in Python."""

import random
import re
from collections import Counter

from clinigrid.llm import spelling_variants as sv


def _one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _variants(counts, ratio=5):
    forms, near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if _one_apart(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        near[word] = len(others)
        forms[word] = best if best is not None and counts[best] >= ratio * n else None
    out = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, n, near[word], counts.get(forms[word])))
    return out


def _vocabulary(n, seed):
    rng = random.Random(seed)
    return {"".join(rng.choice("abéÿ") for _ in range(rng.randrange(1, 9))): rng.choice([1, 2, 5, 9, 10, 50, 300]) for _ in range(n)}


def test_variants_equal_comparing_all_pairs(spark):
    counts = _vocabulary(500, 1)
    words = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n int").repartition(3)
    got = sv.spelling_variants(words)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, _variants(counts)))
    assert sv.spelling_variants(words.limit(0)).collect() == []


def test_halves_shared_by_many_words_are_split(spark, monkeypatch):
    monkeypatch.setattr(sv, "PART_WORDS", 7)
    counts = _vocabulary(300, 2)
    got = sv.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n int"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, _variants(counts)))


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(sv, "PIECE_CHARACTERS", 50)
    texts = ["Straße CAFÉS cafés, cafÉs; x" * 40, "a×b İstanbul weather-weather WEATHER" * 30, None, "", "z" * 300]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    lower = lambda w: re.sub("[A-Z]", lambda m: m.group().lower(), w)
    want = Counter(lower(w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    got = {r.word: r.n for r in sv.count_words(docs, min_length=6, min_count=1).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 6}
