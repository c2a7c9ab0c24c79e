"""Piece encoding against trying every segmentation, and exact round trips."""

import os
from functools import lru_cache

import pytest

from clinigrid.llm import sentencepiece_viterbi
from clinigrid.llm.sentencepiece_viterbi import PieceAutomaton, decode_documents, encode_corpus, read_vocabulary

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")


def test_best_score_equals_exhaustive_search():
    vocabulary = read_vocabulary(MODEL)
    automaton = PieceAutomaton(vocabulary)
    ids = {t: i for i, t in enumerate(vocabulary.texts) if t is not None}

    def best(unit: bytes) -> float:
        @lru_cache(None)
        def rest(i: int) -> float:
            if i == len(unit):
                return 0.0
            return max(
                (vocabulary.scores[ids[unit[i:j]]] + rest(j) for j in range(i + 1, len(unit) + 1) if unit[i:j] in ids),
                default=float("-inf"),
            )

        return rest(0)

    units = [b" the", b" retitioning", b" shttps", "▁été".replace("▁", " ").encode(), b" xxxxxxx", b" Anblewh,"]
    pieces, bounds = automaton.segment(units)
    for unit, a, b in zip(units, bounds[:-1], bounds[1:]):
        assert b"".join(vocabulary.texts[i] for i in pieces[a:b]) == unit
        assert sum(vocabulary.scores[i] for i in pieces[a:b]) == best(unit)


def test_round_trip(spark):
    texts = ["a  b", " lead", "trail ", "\n\t", "日本 €😀𒀀", "", None, "x" * 5000, "Two\nlines of text."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = decode_documents(encode_corpus(docs, MODEL), read_vocabulary(MODEL)).collect()
    assert {r.doc_id: r.decoded for r in rows} == dict(enumerate(texts))
    assert len(rows) == len(texts) and all(r.round_trip for r in rows)
    assert {r.doc_id: r.n_tokens for r in rows}[5] == 0 and {r.doc_id: r.token_ids for r in rows}[6] is None


def test_long_units_are_segmented_as_short_ones(monkeypatch):
    automaton = PieceAutomaton(read_vocabulary(MODEL))
    units = [t.encode() for t in (" theorem", " 日本語のテキスト€😀", "x" * 700, " aGVsbG8gd29ybGQ=" * 40, " été", " ")]
    pieces, bounds = automaton.segment(units)
    monkeypatch.setattr(sentencepiece_viterbi, "_LONG_UNIT", 0)
    long_pieces, long_bounds = automaton.segment(units)
    assert pieces.tolist() == long_pieces.tolist() and bounds.tolist() == long_bounds.tolist()
