"""Line deduplication by log templates: recurring lines are found even where numbers and names in them vary.

A fixed-depth tree sorts lines by their number of tokens and their first tokens,
with any token that holds a digit as a variable field. The lines that meet in a
leaf are merged into templates: a line joins the most similar template, and tokens
that differ become variable fields. A template found in many documents is
boilerplate: its lines are dropped from all documents but the first. A line that is
repeated word for word is dropped from the second document on, unless it is short.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinigrid.llm.arrow_text import chunks
from clinigrid.llm.staging import join_small_or_shuffled, stage

#: Leading tokens that choose a line's leaf.
LEADING_TOKENS = 4
#: Share of a line's tokens that must equal those of a template.
SIMILARITY = 0.6
#: A template in at least this many documents recurs.
RECURRING_FROM = 10
#: Lines with fewer characters, without the space around them, are short: they recur by chance, so only their template counts.
SHORT_LINE = 20
VARIABLE = "<*>"


def masked_tokens(line: str) -> list[str]:
    """The line's tokens, those with a digit as variable fields."""
    return [VARIABLE if any(c.isdigit() for c in t) else t for t in line.split()] if _has_digit(line) else line.split()


def _has_digit(line: str) -> bool:
    return any(map(line.__contains__, "0123456789"))


def leaf_of(tokens: list[str]) -> str:
    """The tree path of a line: number of tokens and leading tokens."""
    return " ".join([str(len(tokens)), *tokens[:LEADING_TOKENS]])


def merge_templates(lines: list[list[str]], similarity: float = SIMILARITY) -> list[int]:
    """For each line of a leaf (all of one length), the number of its template. Equal lines always share one."""
    codes: dict[str, int] = {VARIABLE: 0}
    rows = np.array([[codes.setdefault(t, len(codes)) for t in line] for line in lines], np.int64).reshape(len(lines), -1)
    templates, chosen = np.zeros_like(rows), []
    used = 0
    for row in rows:
        same = ((templates[:used] == row) & (row > 0)).sum(axis=1)
        # Fields that are variable in both say nothing against a match.
        free = ((templates[:used] == 0) & (row == 0)).sum(axis=1)
        share = (same + free) / max(1, len(row))
        best = int(share.argmax()) if used else -1
        if best >= 0 and share[best] >= similarity:
            templates[best][templates[best] != row] = 0
        else:
            best = used
            templates[used] = row
            used += 1
        chosen.append(best)
    return chosen


def _leaf_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        counts: Counter[str] = Counter()
        for text in batch.column("text").to_pylist():
            counts.update({leaf_of(tokens) for line in (text or "").split("\n") if (tokens := masked_tokens(line))})
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["leaf", "n"])


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        rows, numbers, leaves, lines = [], [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            for number, line in enumerate((text or "").split("\n")):
                if tokens := masked_tokens(line):
                    rows.append(row)
                    numbers.append(number)
                    leaves.append(leaf_of(tokens))
                    lines.append(" ".join(tokens))
        keys = batch.column("key").take(pa.array(rows, pa.int64()))
        columns = [keys, pa.array(numbers, pa.int32()), pa.array(leaves, pa.string()), pa.array(lines, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "number", "leaf", "line"])


def _templates(leaf: pa.Table) -> pa.Table:
    leaf = leaf.sort_by([("rows", "descending"), ("line", "ascending")])
    chosen = merge_templates([line.split(" ") for line in leaf.column("line").to_pylist()])
    return pa.table({"leaf": leaf.column("leaf"), "line": leaf.column("line"), "template": pa.array(chosen, pa.int32())})


def _exact_repeats(rows: DataFrame) -> DataFrame:
    """``key`` and ``number`` of every line, short ones aside, that a document with a smaller key has too."""
    lines = rows.select("key", F.posexplode(F.split("text", "\n", -1)).alias("number", "line"))
    lines = lines.where(F.col("line").rlike(rf"(?sU)\S.{{{SHORT_LINE - 2},}}\S"))
    lines = stage(lines.select("key", "number", F.unhex(F.md5("line")).alias("digest")), "line-digests")
    holders = lines.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    repeated = stage(holders.where("first <> last").select("digest", "first"), "repeated-lines")
    return join_small_or_shuffled(lines, repeated, "digest", "inner").where("key <> first").select("key", "number")


def drop_recurring_lines(
    docs: DataFrame, text: str = "text", key: str = "doc_id", recurring_from: int = RECURRING_FROM
) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and their number in ``n_dropped`` (replacing such a column).

    A line stays in the document with the smallest key among those that hold it,
    or its template if that is in ``recurring_from`` documents or more. Blank lines always stay. Null texts stay null. Rows without a key
    keep all lines; rows that share a key count as one document.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key IS NOT NULL")
    counts = rows.select("text").mapInArrow(_leaf_counts, "leaf string, n long").groupBy("leaf").agg(F.sum("n").alias("n"))
    leaves = stage(counts.where(F.col("n") >= recurring_from).select("leaf"), "leaves")
    lines = rows.mapInArrow(_lines, "key long, number int, leaf string, line string")
    lines = stage(join_small_or_shuffled(lines, leaves, "leaf", "left_semi"), "lines")
    distinct = lines.groupBy("leaf", "line").agg(F.count("*").alias("rows"))
    merged = stage(distinct.groupBy("leaf").applyInArrow(_templates, "leaf string, line string, template int"), "templates")
    placed = lines.join(merged, ["leaf", "line"])
    documents = placed.select("leaf", "template", "key").distinct().groupBy("leaf", "template")
    recurring = documents.agg(F.count("*").alias("n"), F.min("key").alias("first")).where(F.col("n") >= recurring_from)
    dropped = placed.join(recurring, ["leaf", "template"]).where("key <> first")
    dropped = dropped.select("key", "number").unionByName(_exact_repeats(rows))
    dropped = stage(dropped.groupBy("key").agg(F.collect_set("number").alias("numbers")), "dropped-lines")

    packed = docs.select(F.col(key).cast("long").alias("key"), F.struct(*docs.columns).alias("row"))
    found = join_small_or_shuffled(packed, dropped, "key", "left", "numbers")
    whole = F.col(f"row.`{text}`")
    kept = F.filter(F.split(whole, "\n", -1), lambda line, i: ~F.array_contains("numbers", i))
    cleaned = F.when(F.col("numbers").isNull(), whole).otherwise(F.array_join(kept, "\n"))
    columns = [cleaned.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c != "n_dropped"]
    return found.select(*columns, F.coalesce(F.array_size("numbers"), F.lit(0)).alias("n_dropped"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines whose template recurs across documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(docs)
