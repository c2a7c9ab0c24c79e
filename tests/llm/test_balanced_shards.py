"""Shards of equal size that keep linked rows together, on small tables with one very large link."""

from collections import Counter, defaultdict

from clinigrid.llm.balanced_shards import balanced_shards


def _shards(got, n, shards):
    """Checks the sizes and slots; the number of rows by link and shard."""
    slots, links = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r.shard].append(r.slot)
        links[r.link][r.shard] += 1
    assert len(got) == n and set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(len(slots[i]) for i in range(shards)) <= 1
    return links


def test_linked_rows_share_a_shard(spark):
    rows = [(i, f"pair{i // 2}" if i < 400 else f"ten{i // 10}" if i < 800 else f"own{i}", "x") for i in range(2003)]
    docs = spark.createDataFrame(rows, "doc_id long, link string, slot string").repartition(4)
    links = _shards(balanced_shards(docs, "link", shards=8).collect(), 2003, 8)
    assert all(len(by_shard) == 1 for by_shard in links.values())


def test_a_link_larger_than_a_shard_fills_few(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"pair{i // 6}" if i % 3 == 1 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, link string")
    links = _shards(balanced_shards(docs, "link", shards=10).collect(), 3000, 10)
    together = sum(n * n for n in links["hot"].values())
    assert together >= 0.6 * 3 * 300**2
    assert sum(len(links[f"pair{i}"]) > 1 for i in range(500)) <= 25


def test_odd_rows(spark):
    rows = [(1, "a")] * 30 + [(None, "a"), (None, None), (2, None), (3, "")] + [(3, "")] * 4
    docs = spark.createDataFrame(rows, "doc_id long, link string")
    _shards(balanced_shards(docs, "link", shards=4).collect(), len(rows), 4)
    assert len(balanced_shards(docs.limit(2), "link").collect()) == 2
    empty = balanced_shards(docs.limit(0), "link")
    assert empty.collect() == [] and empty.columns == ["doc_id", "link", "shard", "slot"]
