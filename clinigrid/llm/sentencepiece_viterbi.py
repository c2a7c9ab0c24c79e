"""SentencePiece encoding and decoding.

Encoding finds the segmentation with the highest sum of piece scores. The pieces
form an Aho-Corasick automaton over bytes; one pass over the text follows, at
every position, the output links of the current state (all pieces that end
there, longest first) and relaxes the best score of that position. A character
that no piece covers becomes its byte pieces, so every text has an encoding.

White space marks only begin pieces, so the best segmentation splits into those
of the space-led units. Each distinct unit of a chunk is segmented once, and all
of them advance through the automaton together, one byte per step.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from clinigrid.llm.arrow_text import chunks, flat_bytes, list_array, ragged_take

#: The mark that stands for a space in piece texts.
SPACE_MARK = "▁"
#: An uncovered character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0

_UNIT = re.compile(rb" *[^ ]+| +")
#: Bytes of distinct units segmented together.
_BLOCK_BYTES = 1 << 18
#: Longer units are segmented one by one: too few of them share a step to make up for its cost.
_LONG_UNIT = 1024


@dataclass(frozen=True)
class PieceVocabulary:
    """A model's pieces: ``texts`` with spaces for marks, and ``None`` for control pieces."""

    texts: tuple[bytes | None, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]


def read_vocabulary(model_file: str) -> PieceVocabulary:
    """The vocabulary of a SentencePiece model file.

    The model must have byte pieces, an identity normaliser, the leading dummy
    space, and marks only at the start of a piece; any other raises ValueError.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    normal, byte, user_defined = 1, 6, 4
    rules = model.normalizer_spec
    plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
    inner_mark = any(SPACE_MARK in p.piece.lstrip(SPACE_MARK) for p in model.pieces)
    byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == byte}
    if not plain or inner_mark or len(byte_ids) != 256 or any(p.type == user_defined for p in model.pieces):
        raise ValueError(f"{model_file}: needs byte pieces, plain text, a dummy space and space marks only in front")
    texts = tuple(p.piece.replace(SPACE_MARK, " ").encode() if p.type == normal else None for p in model.pieces)
    return PieceVocabulary(texts, tuple(p.score for p in model.pieces), tuple(byte_ids[b] for b in range(256)))


class PieceAutomaton:
    """Aho-Corasick automaton over the pieces' bytes, as transition and output tables."""

    def __init__(self, vocabulary: PieceVocabulary):
        children: list[dict[int, int]] = [{}]
        piece_at: dict[int, int] = {}
        for piece, text in enumerate(vocabulary.texts):
            if text is None:
                continue
            state = 0
            for byte in text:
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                state = children[state][byte]
            piece_at[state] = piece
        n = len(children)
        self.next = np.zeros((n, 256), np.uint16 if n <= 1 << 16 else np.int32)
        self.piece = np.full(n, -1, np.int32)
        for state, piece in piece_at.items():
            self.piece[state] = piece
        #: The state of the longest piece that ends here, and from that one the next shorter; 0 ends the chain.
        self.output, self.shorter = np.zeros(n, np.int32), np.zeros(n, np.int32)
        fail = [0] * n
        queue = deque([0])
        while queue:
            state = queue.popleft()
            if state:
                self.next[state] = self.next[fail[state]]
                self.shorter[state] = self.output[fail[state]]
                self.output[state] = state if self.piece[state] >= 0 else self.shorter[state]
            for byte, child in children[state].items():
                fail[child] = int(self.next[state, byte]) if state else 0
                self.next[state, byte] = child
                queue.append(child)
        texts = [t or b"" for t in vocabulary.texts]
        self.length = np.array([len(t) for t in texts], np.int32)
        self.one_character = np.array([len(t.decode()) == 1 for t in texts])
        self.score = np.array(vocabulary.scores)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        used = [s for s, t in zip(vocabulary.scores, vocabulary.texts) if t is not None]
        self.unknown_score = min(used, default=0.0) - UNKNOWN_PENALTY

    def segment(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The best pieces of every unit one after another, and the bounds of each unit's."""
        lengths = np.array([len(u) for u in units], np.int64)
        order = np.argsort(-lengths, kind="stable")
        parts: list[np.ndarray] = [np.empty(0, np.int32)] * len(units)
        start = int((lengths > _LONG_UNIT).sum())
        for row in order[:start]:
            parts[row] = self._segment_long(units[row])
        while start < len(order):
            rows = order[start : start + max(1, _BLOCK_BYTES // int(lengths[order[start]] + 1))]
            for row, ids in zip(rows, self._segment_block([units[i] for i in rows], lengths[rows])):
                parts[row] = ids
            start += len(rows)
        bounds = np.zeros(len(units) + 1, np.int64)
        np.cumsum([len(p) for p in parts], out=bounds[1:])
        return np.concatenate([np.empty(0, np.int32), *parts]), bounds

    def _segment_long(self, unit: bytes) -> np.ndarray:
        """Pieces of one unit, such as a text in a script without spaces."""
        following, byte_ids = memoryview(self.next.reshape(-1)), memoryview(self.byte_ids)
        output, shorter, piece_at = memoryview(self.output), memoryview(self.shorter), memoryview(self.piece)
        length, score, one_character = memoryview(self.length), memoryview(self.score), memoryview(self.one_character)
        best, piece, step = [0.0], [0], [0]
        state = 0
        for end, byte in enumerate(unit, 1):
            state = following[state * 256 + byte]
            character_ends = end == len(unit) or unit[end] & 0xC0 != 0x80
            top, won, size, covered = -np.inf if character_ends else best[-1], byte_ids[byte], 1, False
            at = output[state]
            while at:
                own = piece_at[at]
                total = best[end - length[own]] + score[own]
                if total > top:
                    top, won, size = total, own, length[own]
                covered = covered or one_character[own]
                at = shorter[at]
            if character_ends and not covered and best[-1] + self.unknown_score > top:
                top, won, size = best[-1] + self.unknown_score, byte_ids[byte], 1
            best.append(top)
            piece.append(won)
            step.append(size)
        found, at = [], len(unit)
        while at:
            found.append(piece[at])
            at -= step[at]
        return np.array(found[::-1], np.int32)

    def _segment_block(self, units: list[bytes], lengths: np.ndarray) -> list[np.ndarray]:
        """Pieces of units that are sorted by length, longest first."""
        width = int(lengths[0])
        text = np.frombuffer(b"".join(u.ljust(width + 1, b"\0") for u in units), np.uint8).reshape(len(units), width + 1).T
        best = np.full((width + 1, len(units)), -np.inf)
        best[0] = 0.0
        piece = np.zeros((width + 1, len(units)), np.int32)
        step = np.ones((width + 1, len(units)), np.int32)
        state = np.zeros(len(units), np.int32)
        alive = np.searchsorted(-lengths, -np.arange(width), side="left")  # units longer than each position
        for at in range(width):
            n = alive[at]
            state = self.next[state[:n], text[at, :n]]
            end = at + 1
            character_ends = (text[end, :n] & 0xC0) != 0x80
            # Bytes of an uncovered character carry the score of its start, and the last one pays for it.
            piece[end, :n] = self.byte_ids[text[at, :n]]
            best[end, :n] = np.where(character_ends, -np.inf, best[at, :n])
            covered = np.zeros(n, bool)
            rows, outputs = np.arange(n), self.output[state]
            while True:
                live = outputs > 0
                rows, outputs = rows[live], outputs[live]
                if not len(rows):
                    break
                ids = self.piece[outputs]
                scores = best[end - self.length[ids], rows] + self.score[ids]
                better = scores > best[end, rows]
                won = rows[better]
                best[end, won], piece[end, won], step[end, won] = scores[better], ids[better], self.length[ids[better]]
                covered[rows] |= self.one_character[ids]
                outputs = self.shorter[outputs]
            unknown = best[at, :n] + self.unknown_score
            won = np.flatnonzero(character_ends & ~covered & (unknown > best[end, :n]))
            best[end, won], piece[end, won], step[end, won] = unknown[won], self.byte_ids[text[at, won]], 1
        found = np.zeros((width, len(units)), np.int32)
        position, rows, count = lengths.copy(), np.arange(len(units)), np.zeros(len(units), np.int64)
        while len(rows):
            at = position[rows]
            found[width - 1 - count[rows], rows] = piece[at, rows]
            count[rows] += 1
            position[rows] -= step[at, rows]
            rows = rows[position[rows] > 0]
        return [found[width - c :, i].copy() for i, c in enumerate(count)]


def encode_texts(automaton: PieceAutomaton, texts: pa.Array) -> pa.Array:
    """The pieces of each text, as lists. Each distinct space-led unit is segmented once; null stays null."""
    data, bounds = flat_bytes(texts)
    units: dict[bytes, int] = {}
    found, counts = [], []
    for start, end in zip(bounds[:-1], bounds[1:]):
        own = data[start:end].tobytes().replace(SPACE_MARK.encode(), b" ")
        own_units = _UNIT.findall(b" " + own) if own else []
        found.append(np.fromiter((units.setdefault(u, len(units)) for u in own_units), np.int64, len(own_units)))
        counts.append(len(own_units))
    ids, unit_bounds = automaton.segment(list(units))
    tokens, lengths = ragged_take(ids, unit_bounds, np.concatenate([np.empty(0, np.int64), *found]))
    ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
    column = list_array(pa.array(tokens, pa.int32()), np.diff(ends))
    return pc.if_else(texts.is_valid(), column, pa.scalar(None, column.type)) if texts.null_count else column


def piece_bytes(vocabulary: PieceVocabulary) -> list[bytes]:
    """What each piece stands for in a text; control pieces stand for nothing."""
    texts = [t or b"" for t in vocabulary.texts]
    for value, piece in enumerate(vocabulary.byte_ids):
        texts[piece] = bytes([value])
    return texts


def decode_ids(pieces: list[bytes], ids: list[int]) -> bytes:
    """The text of ``ids``, without the space that encoding puts in front."""
    return b"".join([pieces[i] for i in ids])[1:]


def encode_documents(docs: DataFrame, vocabulary: PieceVocabulary, text: str = "text", checked: str | None = None) -> DataFrame:
    """``docs`` with the pieces of each text in ``token_ids`` (array of int), which replaces a column of that name.

    A null text has null ``token_ids``; an empty one has none. With ``checked``
    set, a column of that name tells whether decoding gives the text back.
    The automaton is built anew in each task, so that workers that wait for
    other work do not hold its tables.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = docs.drop("token_ids", *([checked] if checked else []))
    added = [StructField("token_ids", ArrayType(IntegerType()))]
    if checked:
        added.append(StructField(checked, BooleanType()))
    schema = StructType([*kept.schema.fields, *added])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, pieces = PieceAutomaton(shared.value), piece_bytes(shared.value)
        for batch in chunks(batches, text):
            texts = batch.column(text)
            columns = [*batch.columns, encode_texts(automaton, texts)]
            if checked:
                pairs = zip(columns[-1], texts)
                same = [not t.is_valid or decode_ids(pieces, ids.values.to_pylist()) == t.as_buffer().to_pybytes() for ids, t in pairs]
                columns.append(pa.array(same, pa.bool_()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.mapInArrow(encode, schema)


def decode_documents(docs: DataFrame, vocabulary: PieceVocabulary, into: str = "decoded") -> DataFrame:
    """``docs`` with the text of ``token_ids`` in column ``into``; null stays null, control pieces have no text."""
    shared = docs.sparkSession.sparkContext.broadcast(piece_bytes(vocabulary))

    @F.pandas_udf("string")
    def decode(column):
        pieces = shared.value
        return column.map(lambda ids: None if ids is None else decode_ids(pieces, ids).decode("utf-8", "replace"))

    return docs.withColumn(into, decode("token_ids"))


def encode_corpus(docs: DataFrame, model_file: str) -> DataFrame:
    """For every document, its tokens, their number, and whether decoding them gives the text back.

    Only texts with a literal U+2581, which the format uses for a space, decode to something else.
    """
    encoded = encode_documents(docs.select("doc_id", "text"), read_vocabulary(model_file), checked="round_trip")
    return encoded.select("doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"), "round_trip", "token_ids")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
