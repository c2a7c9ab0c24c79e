"""Exact deduplication against grouping in Python, with one text that fills much of the table."""

from collections import defaultdict
from hashlib import sha256

from clinigrid.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates


def test_marks_equal_grouping_in_python(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"t{i % 50}", "x") for i in range(400)]
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, " ", "x"), (1003, "Hot", "x"), (None, "lone", "x"), (None, "hot", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    groups = defaultdict(list)
    for key, text, _ in rows:
        groups[text or ""].append(key)
    got = mark_exact_duplicates(docs, frequent_share=0.1).collect()
    assert len(got) == len(rows)
    for r in got:
        own = groups[r.text or ""]
        keep = max((k for k in own if k is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(own), r.doc_id == keep)
        assert r.text_sha256 == sha256((r.text or "").encode()).hexdigest()


def test_one_of_several_equal_rows_stays_with_all_columns(spark):
    docs = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (2, "b", 6)], "doc_id long, text string, kept int")
    assert sorted(map(tuple, drop_exact_duplicates(docs).collect())) == [(1, "a", 5), (2, "b", 6)]
    assert drop_exact_duplicates(docs.limit(0)).collect() == []
