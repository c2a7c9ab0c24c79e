"""Removal of repeated passages against every window of 100 bytes compared in Python."""

import random
from hashlib import sha256

from clinigrid.llm.repeated_passages import maximal_repeats, remove_repeated_passages


def _expected(rows):
    seen, result = set(), {}
    for key, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result[key] = (len(data), sum(gone), spans, sha256(kept).hexdigest())
    return result


def test_removed_bytes_equal_window_search(spark):
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [prose(n) for n in (95, 100, 130, 400)]
    rows = [(i, prose(rng.randrange(80)) + rng.choice(passages) + prose(rng.randrange(80))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "x" * 99), (73, "ab" * 300), (74, "ab" * 70), (75, rows[3][1]), (76, rows[3][1] * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, sha256(r.kept).hexdigest()) for r in remove_repeated_passages(docs).collect()}
    assert got == _expected(rows)


def test_repeats_are_maximal_with_all_places():
    # The anchor is "m"; before it stand "xa", "xa" and "ya".
    after, before = [b"mno", b"mnp", b"mnq"], [b"ax", b"ax", b"ay"]
    found = {(left, right, tuple(sorted(places))) for left, right, places in maximal_repeats(after, before, 3)}
    assert found == {(1, 2, (0, 1, 2)), (2, 2, (0, 1))}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
