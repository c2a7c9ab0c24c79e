"""Vector codes against a full search over plain Python integers."""

import math
import random

import numpy as np

from clinigrid.llm.vector_codes import compress_vectors, embedding_codes, nearest_entries


def _nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))


def _codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    cut = {}
    for key, vector in rows:
        ints = [math.floor(1024 * x) for x in vector]
        step = len(ints) // parts
        cut[key] = [tuple(ints[i * step : (i + 1) * step]) for i in range(parts)]
    books = [[cut[key][p] for key in sorted(cut)[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for own in cut.values():
                groups.setdefault(_nearest(own[p], books[p])[1], []).append(own[p])
            books[p] = [
                tuple(sum(c) // len(groups[i]) for c in zip(*groups[i])) if i in groups else entry
                for i, entry in enumerate(books[p])
            ]
    out = {}
    for key, own in cut.items():
        found = [_nearest(own[p], books[p]) for p in range(parts)]
        out[key] = ("".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found))
    return out, books


def test_search_by_equal_averages_finds_what_a_full_search_finds():
    rng = np.random.default_rng(3)
    for spread in (2, 50, 5000):
        book, parts = rng.integers(-spread, spread, (40, 3)), rng.integers(-spread, spread, (300, 3))
        found, distance = nearest_entries(parts, book)
        assert list(zip(distance.tolist(), found.tolist())) == [_nearest(p, book.tolist()) for p in parts.tolist()]


def test_codes_equal_a_full_search(spark):
    rng = random.Random(4)
    rows = [(i * 3, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(150)]
    rows += [(1000 + i, rows[i % 5][1]) for i in range(60)]
    odd = [(1, None), (2, [None] * 8), (4, [float("nan")] * 8), (5, [float("inf")] + [0.0] * 7)]
    uncoded = [(7, [0.5] * 6), (8, []), (10, [1e9] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + uncoded], "vec_id long, embedding array<double>, code string")
    want, books = _codes(rows, 4, 16, 3)
    got, codebooks = compress_vectors(table.repartition(5), entries=16, rounds=3)
    assert got.columns == ["vec_id", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in got.collect()} == want | {key: (None, None) for key, _ in uncoded}
    assert codebooks.tolist() == [[list(e) for e in book] for book in books]
    assert compress_vectors(table.limit(0))[0].collect() == []


def test_equal_labels_share_their_error(spark, tmp_path):
    rows = [(i, [i / 7, -i / 3, 0.1, i % 4 / 2], None if i % 5 == 0 else i % 3) for i in range(300)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: r for r in embedding_codes(spark, str(tmp_path)).collect()}
    assert len(got) == 300 and len({r.codebooks_sha256 for r in got.values()}) == 1
    for i, _, label in rows:
        assert got[i].label_error == sum(got[j].error for j, _, other in rows if other == label)
