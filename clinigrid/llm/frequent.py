"""Frequent hashes of a corpus, as a small sorted array.

Joins on shared n-grams look at a few n-grams of each text. Taking the frequent
ones last keeps a passage that a third of all texts share out of the join. Any
set of hashes gives right results there; this one only has to hold the worst.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinigrid.llm.arrow_text import chunks

#: Hashes kept, 8 bytes each; they are sent to every worker.
MAX_FREQUENT = 1 << 18
#: A hash in fewer texts than this is not worth setting apart.
LEAST_COUNT = 16
#: Hashes counted together before those that occur again are reported.
COUNTED_AT_ONCE = 2_000_000


def frequent_hashes(docs: DataFrame, text: str, hashes: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The most frequent of ``hashes(texts)`` over all rows, sorted.

    Each task reports only hashes that it meets more than once among some
    millions, which leaves out most rare ones where they are read.
    """

    def repeated(parts: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate([np.empty(0, np.uint64), *parts])
        parts.clear()
        values.sort()
        first = np.flatnonzero(np.concatenate([values[:1] == values[:1], values[1:] != values[:-1]]))
        counts = np.diff(first, append=len(values))
        again = counts > 1
        return pa.RecordBatch.from_arrays(
            [pa.array(values[first[again]].view(np.int64)), pa.array(counts[again].astype(np.int64))], names=["hash", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in chunks(batches, text):
            parts.append(hashes(batch.column(text)))
            size += len(parts[-1])
            if size >= COUNTED_AT_ONCE:
                yield repeated(parts)
                parts, size = [], 0
        yield repeated(parts)

    counted = docs.select(text).mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    top = counted.where(F.col("n") >= LEAST_COUNT).orderBy(F.desc("n"), "hash").limit(MAX_FREQUENT)
    return np.sort(top.select("hash").toArrow().column("hash").to_numpy().view(np.uint64))


def is_among(hashes: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` are in ``sorted_set``."""
    if not len(sorted_set):
        return np.zeros(len(hashes), bool)
    return sorted_set[np.minimum(np.searchsorted(sorted_set, hashes), len(sorted_set) - 1)] == hashes
