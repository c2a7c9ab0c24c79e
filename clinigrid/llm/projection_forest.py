"""Approximate nearest neighbours by a forest of random-projection trees.

Every tree halves a bounded sample at random hyperplanes until its leaves are
small. All vectors are then dropped into the leaves of every tree. A query walks
the trees through one priority queue for all of them: the branch that it misses
by least is opened next, whichever tree it is in. Vectors of the opened leaves are
scored exactly on the original values. How many leaves a search opens is measured on
the sample: as many as it takes there to find the wanted share of true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinigrid.llm.staging import stage

#: Vectors that the trees are grown on, at most.
MAX_SAMPLE = 20_000
TREES = 4
#: Share of the true neighbours that a search is to find.
RECALL = 0.95
#: Sampled vectors whose true neighbours tell how many leaves that takes.
TRIAL_QUERIES = 500
#: Sampled vectors in a leaf, at most.
LEAF_SIZE = 128
#: Vectors of a leaf scored in one group.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Forest:
    """All trees' nodes in one list. A leaf has children -1 and -1."""

    roots: list[int]
    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree: rows by vectors, columns by trees."""
        at = np.tile(np.array(self.roots, np.int64), (len(vectors), 1))
        while (inner := self.children[at, 0] >= 0).any():
            row, tree = np.nonzero(inner)
            node = at[row, tree]
            above = np.einsum("ij,ij->i", vectors[row], self.normals[node]) > self.offsets[node]
            at[row, tree] = self.children[node, above.astype(int)]
        return at

    def nearest_leaves(self, query: np.ndarray, count: int) -> list[int]:
        """The ``count`` leaves whose regions the query lies in or misses by least, over all trees."""
        margins = self.normals @ query - self.offsets
        queue = [(0.0, root) for root in self.roots]
        heapq.heapify(queue)
        found: list[int] = []
        while queue and len(found) < count:
            missed, node = heapq.heappop(queue)
            if self.children[node, 0] < 0:
                found.append(node)
                continue
            near = int(margins[node] > 0)
            heapq.heappush(queue, (missed, int(self.children[node, near])))
            heapq.heappush(queue, (max(missed, abs(float(margins[node]))), int(self.children[node, 1 - near])))
        return found


def grow_forest(sample: np.ndarray, trees: int = TREES, leaf_size: int = LEAF_SIZE, seed: int = 11) -> Forest:
    """Trees whose hyperplanes run halfway (by count) between the sides of a random direction."""
    rng = np.random.default_rng(seed)
    normals, offsets, children, roots = [], [], [], []

    def grow(rows: np.ndarray) -> int:
        node = len(normals)
        normals.append(np.zeros(sample.shape[1]))
        offsets.append(0.0)
        children.append([-1, -1])
        if len(rows) > leaf_size:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            normal = a - b
            along = sample[rows] @ normal
            offset = float(np.median(along))
            above = along > offset
            if above.any() and not above.all():
                normals[node], offsets[node] = normal / np.linalg.norm(normal), offset / float(np.linalg.norm(normal))
                children[node] = [grow(rows[~above]), grow(rows[above])]
        return node

    for _ in range(trees):
        roots.append(grow(np.arange(len(sample))))
    return Forest(roots, np.array(normals), np.array(offsets), np.array(children))


def leaves_to_open(forest: Forest, sample: np.ndarray, k: int, recall: float = RECALL) -> int:
    """Leaves that a search must open to find ``recall`` of the ``k`` nearest vectors within ``sample``.

    A larger table has nearer neighbours than its sample, which share a leaf more often.
    """
    leaves = forest.leaves_of(sample)
    squares, opened_at = (sample**2).sum(axis=1), []
    for row in range(min(TRIAL_QUERIES, len(sample))):
        distances = squares - 2 * sample @ sample[row]
        distances[row] = np.inf
        nearest = np.argsort(distances, kind="stable")[: min(k, len(sample) - 1)]
        turn = np.zeros(len(forest.children), np.int64)
        order = forest.nearest_leaves(sample[row], len(turn))
        turn[order] = np.arange(1, len(order) + 1)
        opened_at.append(turn[leaves[nearest]].min(axis=1))
    turns = np.sort(np.concatenate([np.empty(0, np.int64), *opened_at]))
    return int(turns[int(np.ceil(recall * len(turns))) - 1]) if len(turns) else len(forest.roots)


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (array of double) of rows whose vector is neither null, empty, zero nor holds null, NaN or infinity."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(key).isNotNull() & finite & F.exists(values, lambda x: x != 0))
    return rows.select(F.col(key).cast("long").alias("id"), values.alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame, is_query: F.Column, k: int = 10, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For every row of ``vectors`` that ``is_query``: its ``k`` nearest other rows found, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    distance); ties go to the smaller id. Rows with an unusable vector take no
    part, nor do those whose length is not the most common one. Of equal
    vectors only the ``k + 1`` smallest ids can be in a result, so others are
    set aside before the search. An empty table gives an empty result.
    """
    rows = _usable(vectors, key, vector)
    queries = stage(_usable(vectors.where(is_query), key, vector).dropDuplicates(["id"]), "queries")
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    of_width = F.size("vector") == width["width"]
    same = Window.partitionBy("vector").orderBy("id")
    rows = stage(rows.where(of_width).distinct().withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1), "vectors")
    sample = rows.where("nth = 1").orderBy(F.xxhash64("id"), "id").limit(MAX_SAMPLE).select("vector").toArrow()
    points = _matrix(sample.column("vector").combine_chunks())
    forest = grow_forest(points)
    leaves = int((forest.children[:, 0] < 0).sum())
    opened = leaves_to_open(forest, points, k)
    blocks = max(1, -(-rows.count() * len(forest.roots) // (leaves * BLOCK_ROWS)))
    shared = rows.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = shared.value.leaves_of(_matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.tolist(), pa.list_(pa.int64()))], names=["id", "vector", "leaves"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [shared.value.nearest_leaves(q, opened) for q in _matrix(batch.column("vector"))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=["id", "vector", "leaves"])

    schema = "id long, vector array<double>, leaves array<long>"
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    placed = rows.select("id", "vector").mapInArrow(place, schema).select(F.explode("leaves").alias("leaf"), block.alias("block"), "id", "vector")
    asked = queries.where(of_width).mapInArrow(search, schema).select(F.explode("leaves").alias("leaf"), "id", "vector")
    asked = asked.select("leaf", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), "id", "vector")

    def score(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        ids, asking = candidates.column("id").to_numpy(), wanted.column("id").to_numpy()
        found = [np.empty((0, 2), np.int64)], [np.empty(0)]
        if len(ids) and len(asking):
            points = _matrix(candidates.column("vector").combine_chunks())
            for query, at in zip(asking, _matrix(wanted.column("vector").combine_chunks())):
                distances = np.sqrt(((points - at) ** 2).sum(axis=1))
                distances[ids == query] = np.inf
                best = np.lexsort((ids, distances))[:k]
                best = best[np.isfinite(distances[best])]
                found[0].append(np.stack([np.full(len(best), query), ids[best]], axis=1))
                found[1].append(distances[best])
        pairs = np.concatenate(found[0])
        return pa.table({"query_id": pairs[:, 0], "vec_id": pairs[:, 1], "score": np.concatenate(found[1])})

    scored = placed.groupBy("leaf", "block").cogroup(asked.groupBy("leaf", "block")).applyInArrow(
        score, "query_id long, vec_id long, score double"
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = scored.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
