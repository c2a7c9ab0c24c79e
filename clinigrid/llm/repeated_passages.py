"""Passages that occur more than once in a corpus, found with suffix arrays, and their removal.

Equal stretches of text pick equal anchors: in each stretch of the least length,
the 32-byte run with the smallest hash (frequent runs last). Texts are compared
only around anchors that occur again. All places with the same anchor are sorted
by what follows it, which is their suffix array. A scan over the common prefixes
of neighbours, with a stack, gives the intervals of its prefix tree. Within an
interval, the same is done with what precedes the anchor, and a set of places
whose left neighbours differ is a maximal repeat: it is output with all its places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinigrid.llm.arrow_text import BASE, BYTE_CODES, chunks, flat_bytes, mix
from clinigrid.llm.frequent import frequent_hashes, is_among
from clinigrid.llm.staging import join_small_or_shuffled, stage

#: Shortest repeat in bytes.
LEAST_LENGTH = 100
#: Bytes of an anchor, a power of two.
ANCHOR = 32
#: An eighth of all hashes; among 69 runs one is nearly always below.
ANCHORS_BELOW = np.uint64(1 << 61)


def run_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from every position on."""
    code, width, power = BYTE_CODES[data], 1, BASE
    with np.errstate(over="ignore"):
        while width < ANCHOR and len(code) > width:
            code = code[:-width] * power + code[width:]
            width, power = 2 * width, power * power
    return mix(code) if width == ANCHOR else code[:0]


def likely_anchors(codes: np.ndarray) -> np.ndarray:
    """The hashes small enough to be the smallest of a stretch, but for a few in ten thousand stretches."""
    return codes[codes < ANCHORS_BELOW]


def anchored_stretches(data: np.ndarray, bounds: np.ndarray, frequent: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Stretches of text in which every window of ``least`` bytes has the same anchor: text, begin, end, anchor, its hash."""
    codes = run_hashes(data)
    nothing = np.empty(0, np.int64)
    if len(data) < least:
        return nothing, nothing, nothing, nothing, codes[:0]
    # Frequent runs last, then by hash, then by place.
    smallest = (codes >> np.uint64(33)) << np.uint64(32) | np.arange(len(codes), dtype=np.uint64)
    low = np.flatnonzero(codes < ANCHORS_BELOW)
    smallest[low[is_among(codes[low], frequent)]] |= np.uint64(1 << 63)
    width, wanted = 1, least - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    anchors = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchors)]
    whole = np.flatnonzero(np.arange(len(anchors)) + least <= bounds[1:][text])
    if not len(whole):
        return nothing, nothing, nothing, nothing, codes[:0]
    new = np.flatnonzero((np.diff(anchors[whole]) != 0) | (np.diff(text[whole]) != 0)) + 1
    first, last = whole[np.concatenate([[0], new])], whole[np.concatenate([new - 1, [len(whole) - 1]])]
    return text[first], first, last + least, anchors[first], codes[anchors[first]]


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of equal leading bytes."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    differ = int.from_bytes(a[:size], "little") ^ int.from_bytes(b[:size], "little")
    return ((differ & -differ).bit_length() - 1) // 8


def prefix_intervals(strings: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """The common-prefix intervals of sorted strings: length of the prefix, first and last string. Children come first."""
    stack: list[tuple[int, int]] = []
    for i in range(1, len(strings) + 1):
        shared = common_prefix(strings[i - 1], strings[i]) if i < len(strings) else -1
        begin = i - 1
        while stack and stack[-1][0] > shared:
            length, begin = stack.pop()
            yield length, begin, i - 1
        if shared >= 0 and (not stack or stack[-1][0] < shared):
            stack.append((shared, begin))


def maximal_repeats(after: list[bytes], before: list[bytes], least: int) -> Iterator[tuple[int, int, list[int]]]:
    """Maximal repeats around one anchor: bytes before it, bytes from it on, and the places (at least two).

    ``after`` is sorted; ``before`` holds what precedes each place, last byte first.
    """
    for right, begin, end in prefix_intervals(after):
        places = sorted(range(begin, end + 1), key=before.__getitem__)
        for left, first, last in prefix_intervals([before[i] for i in places]):
            if left + right >= least:
                found = places[first : last + 1]
                if common_prefix(after[min(found)], after[max(found)]) == right:
                    yield left, right, found


def _stretches(docs: DataFrame, frequent: np.ndarray, least: int) -> DataFrame:
    """Anchored stretches of all texts. Of equal ones in a chunk only the first has its text; the others are known repeats."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    names = ["gram", "key", "anchor", "before", "after", "begin", "end"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            batch = batch.sort_by("key")
            data, bounds = flat_bytes(batch.column("text"))
            text, begin, end, anchor, gram = anchored_stretches(data, bounds, shared.value, least)
            whole, seen, before, after = data.tobytes(), set(), [], []
            for a, b, at in zip(begin.tolist(), end.tolist(), anchor.tolist()):
                piece = (at - a, whole[a:b])
                if piece in seen:
                    before.append(None)
                    after.append(None)
                else:
                    seen.add(piece)
                    before.append(piece[1][: at - a][::-1])
                    after.append(piece[1][at - a :])
            keys, start = batch.column("key").take(pa.array(text)), bounds[:-1][text]
            columns = [
                pa.array(gram.view(np.int64)), keys, pa.array(anchor - start), pa.array(before, pa.binary()),
                pa.array(after, pa.binary()), pa.array(begin - start), pa.array(end - start),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(cut, "gram long, key long, anchor long, before binary, after binary, begin long, end long")


def _anchor_hashes(docs: DataFrame, frequent: np.ndarray, least: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            gram = anchored_stretches(*flat_bytes(batch.column("text")), shared.value, least)[-1]
            values, counts = np.unique(gram, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["gram", "n"])

    return docs.select("text").mapInArrow(hashes, "gram long, n long")


def _repeats_by_anchor(least: int):
    """A scan over stretches sorted by anchor hash and following text that yields the repeats of each anchor."""

    def repeats(rows: list[dict]) -> Iterator[tuple]:
        after, before = [r["after"] for r in rows], [r["before"] for r in rows]
        for left, right, places in maximal_repeats(after, before, least):
            first = min(places, key=lambda i: (rows[i]["key"], rows[i]["anchor"]))
            source = rows[first]["key"], rows[first]["anchor"] - left
            for i in places:
                begin = rows[i]["anchor"] - left
                yield *source, rows[i]["key"], begin, begin + left + right

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def output(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) if found else [[]] * 5
            names = ["first_key", "first_begin", "key", "begin", "end"]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

        rows, gram = [], None
        for batch in batches:
            found: list[tuple] = []
            for row in batch.to_pylist():
                if row["after"] is None:
                    found.append((None, None, row["key"], row["begin"], row["end"]))
                    continue
                if row["gram"] != gram:
                    if len(rows) > 1:
                        found.extend(repeats(rows))
                    rows, gram = [], row["gram"]
                rows.append(row)
            yield output(found)
        yield output(list(repeats(rows)) if len(rows) > 1 else [])

    return scan


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", least: int = LEAST_LENGTH) -> DataFrame:
    """Every place of every repeat of ``least`` bytes or more, as far as one anchor sees it.

    Columns: ``first_key`` and ``first_begin`` (the earliest place: smallest key,
    then position), ``key``, ``begin`` and ``end`` (bytes). Longer repeats come
    as overlapping ones. The earliest place has its own row, except where a
    stretch was found equal to an earlier one while reading; then ``first_key``
    is null and the row is a later place. Keys must be unique; rows with a null
    key, and texts shorter than ``least``, take no part.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key IS NOT NULL")
    frequent = frequent_hashes(docs, "text", lambda texts: likely_anchors(run_hashes(flat_bytes(texts)[0])))
    counted = _anchor_hashes(docs, frequent, least).groupBy("gram").agg(F.sum("n").alias("n"))
    again = stage(counted.where("n > 1").select("gram"), "anchors")
    stretches = join_small_or_shuffled(_stretches(docs, frequent, least), again, "gram", "left_semi")
    return stretches.repartition("gram").sortWithinPartitions("gram", "after").mapInArrow(
        _repeats_by_anchor(least), "first_key long, first_begin long, key long, begin long, end long"
    )


def _merged(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap joined."""

    def add(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = F.coalesce(last["end"] >= span["begin"], F.lit(False))
        return F.concat(F.slice(merged, 1, F.size(merged) - touches.cast("int")), F.array(F.when(touches, longer).otherwise(span)))

    return F.aggregate(spans, F.expr("CAST(array() AS array<struct<begin: bigint, end: bigint>>)"), add)


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", least: int = LEAST_LENGTH) -> DataFrame:
    """For each row ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary): the text without later places of repeats.

    A null text counts as empty. ``kept`` is binary, since a repeat may begin or end inside a character.
    """
    later = F.col("first_key").isNull() | (F.col("first_key") != F.col("key")) | (F.col("first_begin") != F.col("begin"))
    spans = repeated_passages(docs, text, key, least).where(later).select("key", F.struct("begin", "end").alias("span"))
    spans = stage(spans.groupBy("key").agg(_merged(F.sort_array(F.collect_set("span"))).alias("spans")), "spans")
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, bounds = flat_bytes(batch.column("text"))
            results = []
            for begin, end, spans in zip(bounds[:-1], bounds[1:], batch.column("spans").to_pylist()):
                own = data[begin:end]
                gone = np.zeros(len(own) + 1, bool)
                for span in spans or ():
                    gone[span["begin"] : min(span["end"], len(own))] = True
                runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
                results.append((len(own), int(gone.sum()), runs, own[~gone[:-1]].tobytes()))
            sizes = [pa.array([r[i] for r in results], pa.int64()) for i in range(3)]
            kept = pa.array([r[3] for r in results], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("key"), *sizes, kept], names=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = join_small_or_shuffled(rows, spans, "key", "left", "spans")
    cleaned = joined.mapInArrow(cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cleaned.withColumnRenamed("key", key)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that start earlier in the corpus."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
