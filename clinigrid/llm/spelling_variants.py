"""Group spelling variants: words that differ by one letter from a much more frequent word.

Words are compared through a bit-sliced index: for every place and letter, one
bitset over the vocabulary says which words have that letter there. One pass over
the letters of a word then follows all candidates at once. One bitset tracks those
without an error so far, three more those with one replaced, added or missing letter.

Two words with one difference agree in the first half or the second half of the
shorter one. So the vocabulary is dealt out by halves, and each index covers only
words that share one. Halves that very many words share are split into pairs of
parts, so no task holds more than two parts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinigrid.llm.arrow_text import chunks
from clinigrid.llm.staging import stage

#: Words in one part of an index.
PART_WORDS = 16_384
#: Characters of one text, and distinct words of one task, handled at once.
PIECE_CHARACTERS = 1 << 20
HELD_WORDS = 200_000

WORD = re.compile("[a-zÀ-ÿ]+")
NO_LETTER = re.compile("[^A-Za-zÀ-ÿ]")


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces that end where no word is cut."""
    start = 0
    while start < len(text):
        cut = NO_LETTER.search(text, start + PIECE_CHARACTERS)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def count_words(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in the whole texts, for words of some length and frequency.

    A word is a run of ASCII and Latin-1 letters with A-Z in lower case. Counts
    are summed in each task first, so a frequent word costs one row for each task.
    Null and empty texts hold no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in chunks(batches, "text"):
            for value in pc.ascii_lower(batch.column("text")).drop_null().to_pylist():
                for piece in _pieces(value):
                    held.update(w for w in WORD.findall(piece) if len(w) >= min_length)
            if len(held) > HELD_WORDS:
                yield _counted(held)
                held.clear()
        yield _counted(held)

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counted(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])


class BitSlicedIndex:
    """Bitsets over a list of different words, by place and letter and by length."""

    def __init__(self, words: Iterable[str]):
        self.letters: dict[tuple[int, str], int] = defaultdict(int)
        self.lengths: dict[int, int] = defaultdict(int)
        self.all = 0
        for number, word in enumerate(words):
            bit = 1 << number
            self.all |= bit
            self.lengths[len(word)] |= bit
            for place, letter in enumerate(word):
                self.letters[place, letter] |= bit

    def near(self, word: str, shorter_length: int, unshared: int | None = None) -> int:
        """The bitset of words with exactly one letter replaced, added or missing against ``word``.

        Only pairs count whose shorter word has ``shorter_length`` letters and
        that differ within their first ``unshared`` letters, if given.
        """
        at, same = self.letters.get, self.all
        replaced = added = missing = shared = 0
        for place, letter in enumerate(word):
            if place == unshared:
                shared = same
            here = at((place, letter), 0)
            replaced = replaced & here | same
            added = (added | same) & at((place + 1, letter), 0)
            missing = missing & at((place - 1, letter), 0) | same
            same &= here
        found = missing & self.lengths.get(len(word) - 1, 0)
        if len(word) == shorter_length:
            equal = same & self.lengths.get(len(word), 0)
            found = replaced & self.lengths.get(len(word), 0) & ~equal
            found |= (added | same) & self.lengths.get(len(word) + 1, 0)
        return found & ~shared


def _dealt_by_halves(words: DataFrame) -> DataFrame:
    """Each word under the halves that it may share with a near word, split into parts where many words share one.

    A word can be the shorter one of a pair or have the same length
    (``shorter`` is its own length), or be one letter longer.
    """
    length = F.length("word")
    start = F.expr("substring(word, 1, shorter div 2)")
    end = F.expr("right(word, shorter - shorter div 2)")
    halves = (
        words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter")).where("shorter > 0")
        .select("word", "n", "shorter", F.explode(F.array(F.struct(F.lit(True).alias("first"), start.alias("half")),
                                                          F.struct(F.lit(False).alias("first"), end.alias("half")))).alias("h"))
        .select("word", "n", "shorter", "h.first", "h.half")
    )
    block = ["shorter", "first", "half"]
    large = halves.groupBy(*block).count().where(F.col("count") > PART_WORDS)
    large = stage(large.select(*block, F.ceil(F.col("count") / PART_WORDS).alias("parts")), "large-halves")
    dealt = halves.join(large, block, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    pairs = F.expr("""array_distinct(flatten(transform(sequence(0L, parts - 1),
        other -> array(struct(part AS asking, other AS asked), struct(other AS asking, part AS asked)))))""")
    return dealt.select(*block, "word", "n", "part", F.explode(pairs).alias("pair")).select(
        *block, "pair.asking", "pair.asked", "word", "n",
        (F.col("part") == F.col("pair.asking")).alias("asks"), (F.col("part") == F.col("pair.asked")).alias("answers"),
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``less``: minus its count, ``form``: the word) for words that have near ones.

    A word comes once for each half it shares with near words, with other near
    words each time, so sums and minima over its rows are exact.
    """
    group = ["shorter", "first", "half", "asking", "asked"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out: list[tuple] = []
        for (shorter, first, *_), members in groupby(rows, key=lambda row: row[: len(group)]):
            members = [row[len(group) :] for row in members]
            if len(members) == 1:
                continue
            # Frequent words come first, so the lowest bit is the best near word.
            asked = [(word, n) for word, n, _, answers in members if answers]
            index = BitSlicedIndex(word for word, _ in asked)
            for word, _, asks, _ in members:
                found = index.near(word, shorter, None if first else shorter // 2) if asks else 0
                if found:
                    form, n = asked[(found & -found).bit_length() - 1]
                    out.append((word, found.bit_count(), -n, form))
            if len(out) >= 10_000:
                yield _found(out)
                out = []
        yield _found(out)

    dealt = _dealt_by_halves(words).repartition(*group).sortWithinPartitions(*group, F.desc("n"), "word")
    found = dealt.mapInArrow(search, "word string, n_near long, less long, form string")
    return found.select("word", "n_near", F.struct("less", "form").alias("best"))


def _found(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "n_near", "less", "form"])


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last word reached from ``word`` by following ``form``.

    Each round doubles the steps behind every row. Counts grow along a path, so
    paths are short and end.
    """
    paths = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stage(paths.join(onward, "root", "left"), "spelling-roots")
        paths = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return paths


def spelling_variants(words: DataFrame, min_ratio: int = 5) -> DataFrame:
    """The usual form of every word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` holds different words and their counts ``n``. ``form`` is the most
    frequent word that differs by one letter (ties: the smallest in code-point
    order) if it is at least ``min_ratio`` times (2 or more) as frequent, else
    null. ``root`` follows the forms to the last one, the word itself if it has
    none. Rows with a null word are dropped. An empty table gives an empty result.
    """
    words = stage(words.where("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n")), "words")
    none = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<less:long,form:string>").alias("best"))
    found = near_words(words).select("word", F.lit(None).cast("long").alias("n"), "n_near", "best")
    judged = none.unionByName(found).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )
    usual = -F.col("best.less") >= min_ratio * F.col("n")
    judged = stage(judged.select(
        "word", "n", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
    ), "spelling-forms")
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
