"""Compress vectors to short codes: one codebook for each part of a vector, searched by equal averages.

A vector is scaled to integers and cut into equal parts. Each part is replaced
by the index of its nearest codebook entry. Entries lie sorted by the sum of
their components. The search starts at the part's own sum and moves outwards on
both sides. Since a squared distance is never below the squared gap of the sums
over the number of components, a side ends once that bound exceeds the best
distance, and the result is that of a full search.

Vectors stay where they are read. Each round sends one sum and one count for
each codebook component to the driver, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinigrid.llm.staging import stage

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: A component x becomes the integer floor(SCALE * x).
SCALE = 1024
#: Integers of this size or more could overflow the distances; such vectors get no code.
MAX_INTEGER = 2**26


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the index of its nearest row of ``codebook``, ties to the lower, and the squared distance."""
    order = np.argsort(codebook.sum(axis=1), kind="stable")
    entries, sums = codebook[order], codebook.sum(axis=1)[order]
    own, width = parts.sum(axis=1), parts.shape[1]
    found = np.full(len(parts), len(codebook))
    best = np.full(len(parts), np.iinfo(np.int64).max)
    above = np.searchsorted(sums, own)
    sides = [(np.arange(len(parts)), above, 1), (np.arange(len(parts)), above - 1, -1)]
    while any(len(rows) for rows, _, _ in sides):
        for side, (rows, at, step) in enumerate(sides):
            inside = (at >= 0) & (at < len(sums))
            rows, at = rows[inside], at[inside]
            gap = own[rows] - sums[at]
            open_ = gap * gap // width <= best[rows]
            rows, at = rows[open_], at[open_]
            distance = ((parts[rows] - entries[at]) ** 2).sum(axis=1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < found[rows]))
            best[rows[closer]], found[rows[closer]] = distance[closer], order[at[closer]]
            sides[side] = rows, at + step, step
    return found, best


def _cut(column: pa.Array, parts: int) -> np.ndarray:
    """A list column as integers by part, row and place within the part."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), parts, -1).transpose(1, 0, 2)


def _next_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it; an unused entry stays."""
    parts, entries, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for part, values in enumerate(_cut(batch.column("vector"), parts)):
                found, _ = nearest_entries(values, codebooks[part])
                np.add.at(sums[part], found, values)
                counts[part] += np.bincount(found, minlength=entries)
        used = np.flatnonzero(np.repeat(counts.ravel(), width))
        columns = [used, sums.ravel()[used], np.repeat(counts.ravel(), width)[used]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["place", "total", "n"])

    summed = vectors.select("vector").mapInArrow(totals, "place long, total long, n long")
    rows = summed.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    place, total, n = (rows.column(c).to_numpy() for c in ("place", "total", "n"))
    after = codebooks.copy()
    after.ravel()[place] = total // n
    return after


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
    key: str = "vec_id", vector: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` with a ``code`` and its ``error``, and the codebooks (by part, entry and place).

    ``code`` holds the entry indexes in the order of the parts, two hexadecimal
    digits each, so ``entries`` is at most 256. ``error`` is the squared distance
    between the scaled vector and the entries. Codebooks start from the vectors
    with the smallest keys (null last) and are refined for ``rounds`` rounds.
    Rows are dropped if their vector is null or holds null, NaN or infinity. Rows
    stay without a code if their vector has another length than most, a length
    that ``parts`` does not divide, or components of ``MAX_INTEGER / SCALE`` or
    more. Columns named ``code`` or ``error`` in ``vectors`` are replaced. An
    empty table gives an empty result and codebooks without entries.
    """
    values = F.col(vector).cast("array<double>")
    whole = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform(values, lambda x: F.floor(F.lit(SCALE) * x))
    kept = vectors.drop("code", "error").where(whole)
    others = [c for c in kept.columns if c != vector]
    table = stage(kept.select(F.struct(*others).alias("row"), F.col(key).alias("key"), scaled.alias("vector")), "integer-vectors")
    fits = F.forall("vector", lambda x: F.abs(x) < MAX_INTEGER) & (F.size("vector") > 0) & (F.size("vector") % parts == 0)
    width = table.where(fits).groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    coded = fits & (F.size("vector") == (width["width"] if width else 0))
    usable = table.where(coded)
    first = usable.orderBy(F.asc_nulls_last("key"), "vector").limit(entries).select("vector").toArrow()
    codebooks = np.zeros((parts, 0, 0), np.int64)
    if first.num_rows:
        codebooks = np.ascontiguousarray(_cut(first.column("vector").combine_chunks(), parts))
        for _ in range(rounds):
            codebooks = _next_codebooks(usable, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            nearest = [nearest_entries(v, book) for v, book in zip(_cut(batch.column("vector"), parts), codebooks)]
            digits = np.stack([found for found, _ in nearest], axis=1).astype(np.uint8).tobytes().hex()
            codes = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            errors = np.sum([distance for _, distance in nearest], axis=0)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(codes), pa.array(errors)], names=["row", "code", "error"])

    schema = f"row {table.schema['row'].dataType.simpleString()}, code string, error long"
    rest = table.where(~coded).select("row", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    result = usable.select("row", "vector").mapInArrow(encode, schema).unionByName(rest)
    return result.select("row.*", "code", "error"), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, with its error, the error of its label, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    codes, codebooks = compress_vectors(vectors)
    codes = stage(codes, "vector-codes")
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
