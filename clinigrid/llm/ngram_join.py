"""Documents whose sets of word n-grams overlap: exact Jaccard join and its connected groups.

The overlaps are entries of the product of the document-by-n-gram incidence
matrix with its transpose. Sizes bound what is needed of it. Sets as similar as
asked share an n-gram among the first few of each (in one order for all, frequent
n-grams last), so only those columns are multiplied, and a pair whose overlap
there is too small for its sizes is discarded. What remains is counted on whole
sets.

A group of n near copies has about n * n links. They are never all listed: each
document is first compared with the smallest document of every column it is in.
Only documents that are then still in different groups are multiplied, in blocks
of bounded size. A block first names its documents that may be similar to another
one. These come back with their whole sets, and a block then lists no more links
than connect what its links connect, fewer than it has documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinigrid.llm.arrow_text import (
    chunks,
    flat_bytes,
    list_array,
    lower_ascii,
    mix,
    sequence_hashes,
    word_hashes,
    word_spans,
)
from clinigrid.llm.components import connected_components
from clinigrid.llm.frequent import frequent_hashes, is_among
from clinigrid.llm.staging import join_small_or_shuffled, stage

WORDS = 5
#: Least similarity, in hundredths.
PERCENT = 75
#: A column with at most this many rows is one block, to which each row is sent once; larger ones are cut into blocks.
SMALL_COLUMN = 64
#: Rows of a block of the matrix product, and columns multiplied at once.
BLOCK_ROWS, BLOCK_COLUMNS = 1024, 2048


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, one text after another, and the texts' bounds.

    A shingle is five consecutive words, A-Z in lower case. A text with fewer
    words has one, its whole sequence; a text without words (or null) has none.
    """
    data, bounds = flat_bytes(texts)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, bounds)
    words = word_hashes(data, starts, ends)
    runs = sequence_hashes(words, WORDS)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= WORDS:
            sets.append(np.unique(runs[a : b - WORDS + 1]))
        elif b > a:
            sets.append(sequence_hashes(words[a:b], int(b - a)) ^ np.uint64(b - a))
        else:
            sets.append(words[:0])
    cuts = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=cuts[1:])
    return np.concatenate([np.empty(0, np.uint64), *sets]), cuts


def _prefixes(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """For each row its key, set size ``n``, checksums, and the first n-grams, rare and frequent ones apart."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            hashes, cuts = shingle_hashes(batch.column("text"))
            common = is_among(hashes, shared.value)
            mixed = mix(hashes)
            rare, often, sums = [], [], []
            for a, b in zip(cuts[:-1], cuts[1:]):
                own, is_common = hashes[a:b], common[a:b]
                length = (b - a) - -(-PERCENT * (b - a) // 100) + 1 if b > a else 0
                rare.append(own[~is_common][:length])
                often.append(own[is_common][: length - len(rare[-1])])
                sums.append((own.sum(), mixed[a:b].sum()))
            sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
            lists = [
                list_array(pa.array(np.concatenate(part).view(np.int64)), np.array([len(p) for p in part]))
                for part in (rare, often)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.diff(cuts)), pa.array(sums[:, 0]), pa.array(sums[:, 1]), *lists],
                names=["key", "n", "sum_a", "sum_b", "rare", "often"],
            )

    schema = "key long, n long, sum_a long, sum_b long, rare array<long>, often array<long>"
    return docs.mapInArrow(prefixes, schema)


def _needed(n_a: Column, n_b: Column) -> Column:
    """Least overlap of two sets of these sizes that are similar enough."""
    return F.ceil(PERCENT * (n_a + n_b) / (100 + PERCENT))


def _can_suffice(n_a: Column, at_a: Column, n_b: Column, at_b: Column) -> Column:
    """Whether sets whose first common n-gram is at these places have enough members from there on."""
    return F.least(n_a - at_a, n_b - at_b) >= _needed(n_a, n_b)


def _after_prefix(n: Column) -> Column:
    """Members of a set of size ``n`` that its prefix leaves out."""
    return F.ceil(PERCENT * n / 100) - 1


def _upper_half(gram: Column) -> Column:
    return F.shiftright(gram, 32).cast("int")


def _short(grams: Column) -> Column:
    """The distinct upper halves of ``grams``, which take half the room.

    Two sets have no more n-grams in common than upper halves, plus those that one of the sets loses to equal ones.
    """
    return F.array_distinct(F.transform(grams, _upper_half))


def _columns(prefixes: DataFrame) -> DataFrame:
    """The prefix entries whose n-gram another row has too: ``gram``, ``key``, ``n``, its place ``at``, the column's first row.

    Frequent n-grams are few, so their first rows are found by a partial
    aggregation and broadcast. All others are in few rows each and are grouped
    by a shuffle, for which ``n`` and ``at`` are packed into one number.
    """
    row = F.struct("key", "n", "at")
    often = prefixes.select(F.posexplode("often").alias("at", "gram"), "key", "n", F.size("rare").alias("before"))
    often = often.select("gram", "key", "n", (F.col("at") + F.col("before")).alias("at"))
    heads = often.groupBy("gram").agg(F.min(row).alias("head"), F.count("*").alias("rows"))
    often = often.join(F.broadcast(heads), "gram")
    column = Window.partitionBy("gram")
    rare = prefixes.select(F.posexplode("rare").alias("at", "gram"), "key", "n")
    rare = rare.select("gram", "key", (F.shiftleft("n", 32) + F.col("at")).alias("packed"))
    rare = rare.withColumn("head", F.min(F.struct("key", "packed")).over(column)).withColumn("rows", F.count("*").over(column))
    unpacked = lambda packed: (F.shiftright(packed, 32).alias("n"), F.col(packed).bitwiseAND(2**32 - 1).cast("int").alias("at"))
    rare = rare.where("rows > 1").select(
        "gram", "key", *unpacked("packed"), F.struct("head.key", *unpacked("head.packed")).alias("head"), "rows"
    )
    return often.where("rows > 1").unionByName(rare).drop("rows")


def _whole_sets(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``key`` and all ``grams`` of the rows of ``docs`` with one of ``keys``, which are staged."""

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            hashes, cuts = shingle_hashes(batch.column("text"))
            column = list_array(pa.array(hashes.view(np.int64)), np.diff(cuts))
            yield pa.RecordBatch.from_arrays([batch.column("key"), column], names=["key", "grams"])

    texts = join_small_or_shuffled(docs, keys, "key", "left_semi").select("key", "text")
    return stage(texts.mapInArrow(whole_sets, "key long, grams array<long>"), "likely-sets")


def _links(pairs: DataFrame, own: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, n_a, b, n_b) that are similar enough, as edges (a, b). ``own`` has each row's shared ``grams``."""
    short = own.select("key", "n", _short(F.col("grams")).alias("short"), F.size("grams").alias("size"))
    side = lambda s: short.select(
        F.col("key").alias(s), F.col("n").alias(f"n_{s}"), F.col("short").alias(f"grams_{s}"), F.col("size").alias(f"size_{s}")
    )
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    n_a, n_b = F.col("n_a"), F.col("n_b")
    most = overlap + F.col("size_a") - F.size("grams_a")
    possible = most + F.greatest(_after_prefix(n_a), _after_prefix(n_b)) >= _needed(n_a, n_b)
    likely = pairs.join(side("a"), ["a", "n_a"]).join(side("b"), ["b", "n_b"]).where(possible)
    likely = stage(likely.select("a", "b").distinct(), "likely-pairs")
    sets = _whole_sets(docs, stage(likely.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "likely-keys"))
    side = lambda s: sets.select(F.col("key").alias(s), F.col("grams").alias(f"grams_{s}"))
    union = F.size("grams_a") + F.size("grams_b") - overlap
    similar = likely.join(side("a"), "a").join(side("b"), "b").where(100 * overlap >= PERCENT * union)
    return stage(similar.select("a", "b"), "links")


def _mixed_columns(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of columns whose rows are in different groups, with their ``component`` and the column's ``main`` one.

    A column is named by the upper half of its n-gram; n-grams with equal halves share one. The n-grams of one
    shared passage have columns with the same rows. They are taken as one.
    """
    grouped = join_small_or_shuffled(entries, groups.withColumnRenamed("node", "key"), "key", "left")
    grouped = grouped.select(_upper_half(F.col("gram")).alias("gram"), "key", "n", F.coalesce("component", "key").alias("component"))
    # Sums of 32 bits each, so that they neither overflow nor cancel where a key comes twice.
    sums = [f"keys_{i}" for i in range(3)]
    hashes = [F.sum(F.shiftright(F.xxhash64("key", "n", F.lit(i)), 32)).alias(s) for i, s in enumerate(sums)]
    sizes = grouped.groupBy("gram", "component").agg(F.count("*").alias("rows"), *hashes)
    mixed = sizes.groupBy("gram").agg(
        F.max_by("component", F.struct("rows", "component")).alias("main"), F.count("*").alias("parts"),
        F.sum("rows").alias("rows"), *[F.sum(s).alias(s) for s in sums],
    )
    mixed = mixed.where("parts > 1").groupBy("rows", *sums).agg(F.min("gram").alias("gram"), F.min("main").alias("main"))
    return stage(grouped.join(stage(mixed.drop(*sums), "mixed-columns"), "gram"), "mixed-rows")


def _unresolved_links(entries: DataFrame, own: DataFrame, groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all similar rows which ``groups`` has in different groups."""
    rows = _mixed_columns(entries, groups)
    multiplied = rows.groupBy("key", "n").agg(F.collect_set("gram").alias("first"))
    # A row goes to many blocks, so it takes only halves along, and how many n-grams equal halves hide.
    short = own.select("key", "n", _short(F.col("grams")).alias("grams"), F.size("grams").alias("size"))
    ordered = F.concat("first", F.array_except("grams", "first")).alias("grams")
    hidden = (F.col("size") - F.size("grams")).alias("hidden")
    grams = short.join(multiplied, ["key", "n"]).select("key", "n", ordered, F.size("first").alias("n_first"), hidden)

    outside, yes, no = F.col("component") != F.col("main"), F.lit(True), F.lit(False)
    place = lambda df, i, j, left, right: df.select(
        "gram", i.cast("int").alias("i"), j.cast("int").alias("j"), left.alias("left"), right.alias("right"), "key", "n", "component"
    )
    small, large = rows.where(F.col("rows") <= SMALL_COLUMN), rows.where(F.col("rows") > SMALL_COLUMN)
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
    block, every = F.pmod(F.xxhash64("key"), blocks), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    large = large.withColumn("block", block).withColumn("other", every)
    # Left: rows outside the column's main group. Right: all rows. Every left block meets every right one.
    placed = place(small, F.lit(0), F.lit(0), outside, yes)
    placed = placed.unionByName(place(large.where(outside), F.col("block"), F.col("other"), yes, no))
    placed = placed.unionByName(place(large, F.col("other"), F.col("block"), no, yes))

    by_block = lambda df: df.repartition("gram", "i", "j").sortWithinPartitions("gram", "i", "j", "key")
    schema = "gram int, i int, j int, left boolean, right boolean, key long, component long"
    possible = by_block(placed.join(grams, ["key", "n"])).mapInArrow(lambda b: _each_block(b, _possible_rows), schema)
    possible = stage(possible, "possible-rows")
    sets = _whole_sets(docs, stage(possible.select("key").distinct(), "possible-keys"))
    found = by_block(possible.join(sets, "key")).mapInArrow(lambda b: _each_block(b, _connecting_links), "a long, b long")
    return stage(found.distinct(), "links")


def _each_block(
    batches: Iterator[pa.RecordBatch], work: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]
) -> Iterator[pa.RecordBatch]:
    """``work`` on every block, whose rows come one after another: its rows, their n-grams and the bounds of these."""
    waiting: pa.Table | None = None

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table, cuts = table.combine_chunks(), _block_cuts(table)
        lists = table.column("grams").chunk(0)
        flat, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
        rows = table.drop_columns(["grams"])
        found = [work(rows.slice(a, b - a), flat[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]) for a, b in zip(cuts[:-1], cuts[1:])]
        yield from pa.concat_tables(found).combine_chunks().to_batches()

    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        last = int(_block_cuts(waiting)[-2]) if waiting.num_rows else 0
        if last:
            yield from run(waiting.slice(0, last))
            waiting = waiting.slice(last)
    if waiting is not None and waiting.num_rows:
        yield from run(waiting)


def _block_cuts(table: pa.Table) -> np.ndarray:
    """Where blocks begin, and the number of rows."""
    keys = np.stack([table.column(c).to_numpy() for c in ("gram", "i", "j")])
    return np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [table.num_rows]])


def _sides(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's left rows, its right rows, and which pairs of them are in different groups."""
    left, right = (np.flatnonzero(rows.column(c).to_numpy()) for c in ("left", "right"))
    component = rows.column("component").to_numpy()
    return left, right, component[left][:, None] != component[right][None, :]


def _overlaps(column: np.ndarray, bounds: np.ndarray, begin: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each left and right row how many columns from ``begin`` to ``end`` they have in common."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(begin, end, BLOCK_COLUMNS):
        stop = min(end, start + BLOCK_COLUMNS)
        inside = (column >= start) & (column < stop)
        incidence = np.zeros((len(bounds) - 1, stop - start), np.float32)
        incidence[row[inside], column[inside] - start] = 1
        total += incidence[left] @ incidence[right].T
    return total


def _possible_rows(rows: pa.Table, flat: np.ndarray, bounds: np.ndarray) -> pa.Table:
    """The rows that may be similar to one on the other side, by the n-grams of their prefixes.

    A pair counts only in the first of its common columns that are multiplied. Each row's n-grams begin
    with the ``n_first`` whose columns are.
    """
    left, right, fits = _sides(rows)
    grams, column = np.unique(flat, return_inverse=True)
    place = np.arange(len(flat)) - np.repeat(bounds[:-1], np.diff(bounds))
    before = np.zeros(len(grams), bool)
    before[column[place < np.repeat(rows.column("n_first").to_numpy(), np.diff(bounds))]] = True
    before[np.searchsorted(grams, rows.column("gram")[0].as_py()) :] = False
    # Number the earlier multiplied columns first, all others after them.
    own = int(before.sum())
    column = np.where(before, np.cumsum(before) - 1, own + np.cumsum(~before) - 1)[column]
    n = rows.column("n").to_numpy()
    n_a, n_b = n[left][:, None], n[right][None, :]
    after = lambda n: -(-PERCENT * n // 100) - 1
    needed = -(-PERCENT * (n_a + n_b) // (100 + PERCENT))
    fits &= 100 * np.minimum(n_a, n_b) >= PERCENT * np.maximum(n_a, n_b)
    fits &= _overlaps(column, bounds, 0, own, left, right) == 0
    most = _overlaps(column, bounds, own, len(grams), left, right) + rows.column("hidden").to_numpy()[left][:, None]
    fits &= most + np.maximum(after(n_a), after(n_b)) >= needed
    sides = np.zeros((2, len(rows)), bool)
    sides[0, left], sides[1, right] = fits.any(axis=1), fits.any(axis=0)
    rows = rows.select(["gram", "i", "j", "left", "right", "key", "component"])
    rows = rows.set_column(3, "left", pa.array(sides[0])).set_column(4, "right", pa.array(sides[1]))
    return rows.filter(pa.array(sides.any(axis=0)))


def _connecting_links(rows: pa.Table, flat: np.ndarray, bounds: np.ndarray) -> pa.Table:
    """Links between left and right rows, by their whole sets: so many that they connect what all links connect."""
    left, right, linked = _sides(rows)
    grams, column = np.unique(flat, return_inverse=True)
    overlap, n = _overlaps(column, bounds, 0, len(grams), left, right), np.diff(bounds)
    linked &= 100 * overlap >= PERCENT * (n[left][:, None] + n[right][None, :] - overlap)
    a, b = _spanning_pairs(linked)
    key = rows.column("key").to_numpy()
    return pa.table({"a": key[left[a]], "b": key[right[b]]})


def _spanning_pairs(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``linked`` that connect the same rows and columns as all its true places, each row or column reached once."""
    new_row, new_column = np.ones(linked.shape[0], bool), np.ones(linked.shape[1], bool)
    pairs = [np.empty((2, 0), np.int64)]
    for start in np.flatnonzero(linked.any(axis=1)):
        reached = [start] if new_row[start] else []
        new_row[start] = False
        while reached:
            row = reached.pop()
            columns = np.flatnonzero(linked[row] & new_column)
            new_column[columns] = False
            pairs.append(np.stack([np.full(len(columns), row), columns]))
            for column in columns:
                rows = np.flatnonzero(linked[:, column] & new_row)
                new_row[rows] = False
                pairs.append(np.stack([rows, np.full(len(rows), column)]))
                reached.extend(rows)
    a, b = np.concatenate(pairs, axis=1)
    return a, b


def group_similar(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each row of ``docs``: ``key``, ``n_shingles``, and ``component_id``, the smallest key it is linked to.

    Two documents are linked when their sets have a Jaccard similarity of 0.75
    or more; groups follow links of links. A document without words is linked
    with nothing. A row without key gets no ``component_id``. A key that comes
    with several texts is linked wherever one of them is. Sets are compared by
    64-bit hashes of their n-grams.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    frequent = frequent_hashes(docs, "text", lambda texts: shingle_hashes(texts)[0])
    every = stage(_prefixes(docs, frequent), "prefixes")
    linkable = every.where("n > 0 AND key IS NOT NULL")
    equal = ["n", "sum_a", "sum_b"]
    repeated = linkable.groupBy(equal).agg(F.min("key").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    copies = linkable.select("key", *equal).join(repeated, equal).where("key <> first")
    copies = stage(copies.select("key", "first").distinct(), "equal-sets")
    entries = stage(_columns(join_small_or_shuffled(linkable, copies.select("key"), "key", "left_anti")), "columns")
    own = stage(entries.groupBy("key", "n").agg(F.collect_set("gram").alias("grams")), "shared-grams")
    near_head = entries.where(F.col("key") != F.col("head.key"))
    near_head = near_head.where(_can_suffice(F.col("n"), F.col("at"), F.col("head.n"), F.col("head.at")))
    near_head = near_head.select(
        F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("head.key").alias("b"), F.col("head.n").alias("n_b")
    )
    links = _links(near_head.distinct(), own, docs)
    near = connected_components(links)
    edges = near.select(F.col("node").alias("a"), F.col("component").alias("b"))
    edges = edges.unionByName(_unresolved_links(entries, own, near, docs))
    edges = edges.unionByName(copies.select(F.col("key").alias("a"), F.col("first").alias("b")))
    groups = stage(connected_components(edges), "groups")
    found = join_small_or_shuffled(every.select("key", "n"), groups.withColumnRenamed("node", "key"), "key", "left")
    return found.select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")
    )


def keep_one_of_similar(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs``, all columns as they were, without those linked to a document with a smaller key."""
    groups = group_similar(docs, text, key)
    dropped = stage(groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("dropped_key")).distinct(), "dropped")
    packed = docs.select(F.col(key).cast("long").alias("dropped_key"), F.struct(*docs.columns).alias("row"))
    return join_small_or_shuffled(packed, dropped, "dropped_key", "left_anti").select("row.*")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document is in."""
    return group_similar(spark.read.parquet(f"{tables_dir}/documents.parquet"))
