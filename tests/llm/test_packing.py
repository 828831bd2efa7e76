"""Tests that chunked encoding matches the reference tokenizer and that sequence packing round-trips."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridload.llm.encoding import Encoder, default_tokenizer_path, encoder
from gridload.llm.packing import (
    BestFitPacker,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_documents,
)
from gridload.llm.queries import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)

SPACES_AND_MARKS = map(
    chr, [0x00, 0x09, 0x0A, 0x0B, 0x0D, 0x1C, 0x85, 0xA0, 0x301, 0x180E, 0x2003, 0x3000]
)
FRAGMENTS = [
    *SPACES_AND_MARKS,
    *"aZé я日😀1²'.|<>×",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


def tokenize_in_chunks(text_encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = text_encoder.encode([text.encode() for text in texts])
    return [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenize_in_chunks(encoder(default_tokenizer_path()), texts) == expected


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [generate_prose(1, 50), "It's  A\ntest.", ""]
    expected = [
        encoded.ids
        for encoded in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert tokenize_in_chunks(Encoder(path), texts) == expected


def test_packer_uses_best_fit_and_evicts_fullest_sequence():
    packer = BestFitPacker(PackingConfig(length=10, max_padding=10), most_open=2)
    closed_sequences = packer.pack(
        Piece(None, 0, length, length, bytes(4 * length)) for length in (5, 7, 2, 6, 4)
    )
    assert [[piece.length for piece in pieces] for pieces in closed_sequences] == [
        [7, 2],
        [6, 4],
    ]
    assert [piece.length for piece in packer.leftovers()] == [5]


def verify_packing_and_count_tokens(
    pieces: list, texts: dict, tokenizer: Tokenizer, sequence_length: int
) -> list[int]:
    """Assert that the pieces are contiguous and reconstruct every document; return sorted per-sequence token counts."""
    tokens_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and 4 * piece.length == len(piece.ids) > 0
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    assert tokens_by_doc == expected
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    token_counts = []
    for spans in map(sorted, spans_by_sequence.values()):
        *offsets, n_tokens = accumulate((size for _, size in spans), initial=0)
        assert (
            offsets == [offset for offset, _ in spans] and n_tokens <= sequence_length
        )
        token_counts.append(n_tokens)
    return sorted(token_counts)


def test_edge_case_texts_and_sizes_leave_at_most_one_underfilled_sequence(
    spark, tokenizer
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(2, 30_000), *[" the" * 64] * 200]
    config = PackingConfig(length=128, open_sequences=4, max_padding=3)
    pieces = pack_documents(
        with_conflicting_columns(
            make_numbered_documents_df(spark, texts), "ids", "pool"
        ),
        packing=config,
    ).collect()
    assert (
        verify_packing_and_count_tokens(pieces, dict(enumerate(texts)), tokenizer, 128)[
            1
        ]
        >= 125
    )


def test_sample_packs_with_little_padding_and_few_splits(spark, data_dir, tokenizer):
    texts = dict(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    packed_df = pack_documents(
        read_corpus_table(spark, str(data_dir / "sf0.001"), "documents").repartition(5)
    )
    pieces = packed_df.collect()
    token_counts = verify_packing_and_count_tokens(pieces, texts, tokenizer, 2048)
    assert sum(token_counts) > 0.98 * 2048 * len(token_counts) and len(
        pieces
    ) < 1.4 * len(texts)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7).collect()
    }
    assert all(
        row.ids[4 * row.n_tokens :] == b"\7\0\0\0" * (2048 - row.n_tokens)
        for row in sequences.values()
    )
    assert all(
        sequences[piece.sequence_id].ids.startswith(piece.ids, 4 * piece.offset)
        for piece in pieces
    )


def test_packs_duplicate_rows_and_rows_with_null_ids(spark):
    pieces = pack_documents(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, None)])
    ).collect()
    assert sorted((row.offset, row.doc_id, row.length) for row in pieces) == [
        (0, 1, 2),
        (2, 1, 2),
        (4, None, 1),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []
