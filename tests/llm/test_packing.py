"""Tests for length-based packing plans and the document-to-sequence round trip."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobtide.llm import packing, tokens
from jobtide.llm.jobs import packed_pieces
from jobtide.llm.packing_plan import best_fit_decreasing, plan_sequences
from tests.compare import rows
from tests.llm.made_up import documents, generate_text, table

COUNTS = st.dictionaries(st.integers(1, 30), st.integers(1, 12))
EDGE_CASE_TEXT = "It's  Á ́b\xa0ΟΔΟΣ İ <|endoftext|>\x1c12,5\r\n" + "x" * 90


def expand_patterns(patterns):
    return sorted(
        sorted(p.lengths.elements()) for p in patterns for _ in range(p.sequences)
    )


@settings(deadline=None)
@given(COUNTS)
def test_plan_assigns_each_piece_once_within_capacity(counts):
    sequences = expand_patterns(plan_sequences(counts, 30))
    assert Counter(length for lengths in sequences for length in lengths) == counts
    assert all(0 < sum(lengths) <= 30 for lengths in sequences)


@given(COUNTS)
def test_batched_best_fit_matches_sequential_best_fit(counts):
    bin_loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 30), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assert sorted(map(sum, expand_patterns(best_fit_decreasing(counts, 30)))) == sorted(
        bin_loads
    )


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert len(expand_patterns(best_fit_decreasing(counts, 100))) == 11
    assert (
        expand_patterns(plan_sequences(counts, 100))
        == [[23, 23, 27, 27]] * 3 + [[23, 26, 51]] * 6
    )


def test_plan_for_trillion_pieces_is_compact_and_efficient():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**9) + 1 for length in range(1, 2049)}
    patterns = plan_sequences(counts, 2048)
    assert len(patterns) < 3 * 2048
    best_fit_count = sum(
        pattern.sequences for pattern in best_fit_decreasing(counts, 2048)
    )
    assert sum(pattern.sequences for pattern in patterns) <= 1.001 * best_fit_count


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 16)
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    encoder = tokens.Encoder(tokenizer.to_str())
    for texts in (
        [EDGE_CASE_TEXT, generate_text(0, 300)],
        ["end \x01 mark\x01", EDGE_CASE_TEXT],
        ["", None],
    ):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        actual = encoder.encode(pa.array(texts))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected
    assert len(encoder.remembered) <= 16


def test_documents_round_trip_through_sequences(spark, no_broadcast):
    docs = [(i, generate_text(i, i % 40)) for i in range(150)]
    docs += [
        (150, None),
        (151, EDGE_CASE_TEXT),
        (152, generate_text("long", 20_000)),
        (None, "nameless"),
    ]
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(documents(spark, docs), capacity=64), 64
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(len(ids) <= 64 * 4 for ids in sequences.values())

    reconstructed = {doc_id: [] for doc_id, _ in docs}
    for piece in packed_df.orderBy("piece").collect():
        assert piece.start == len(reconstructed[piece.doc_id]) == 64 * piece.piece
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        reconstructed[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_path())
    for doc_id, text in docs:
        assert reconstructed[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]


def test_duplicate_pieces_get_distinct_positions(spark):
    schema = "doc_id long, piece int, length long, offset string, row string"
    packed_df = packing.pack_pieces(
        table(spark, [(1, 0, 5, "old", "own")] * 4, schema), capacity=10
    )
    positions = rows(packed_df.select("sequence_id", "offset", "row"))
    assert positions == [(0, 0, "own"), (0, 5, "own"), (1, 0, "own"), (1, 5, "own")]


def test_rejects_oversized_and_null_length_pieces(spark):
    schema = "doc_id long, piece int, length long"
    pieces_df = table(spark, [(1, 0, 11), (2, 0, None), (3, 0, 4)], schema)
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(pieces_df, capacity=10)


def test_sample_documents_pack_near_optimally(spark, data_dir):
    packed_df = packed_pieces(spark, data_dir)
    num_sequences, num_tokens = packed_df.agg(
        F.max("sequence_id") + 1, F.sum("length")
    ).first()
    assert num_sequences <= 1.005 * math.ceil(num_tokens / packing.CAPACITY)


def test_handles_empty_input(spark):
    assert not rows(
        packing.pack_pieces(packing.tokenize_and_split(documents(spark, [])))
    )
