"""Unit tests for tokenization, anchors, suffix arrays and batching. No Spark session is needed."""

from __future__ import annotations

from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridload.llm import anchors
from gridload.llm.runtime import iter_text_blocks, rebatch_by_key
from gridload.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from gridload.llm.words import WHITESPACE_TABLE, ALPHANUMERIC_TABLE, TokenizedTexts
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
small_alphabet_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abab", b"a" * 9]), max_size=60
).map(b"".join)


@pytest.mark.parametrize(
    ("folding", "split"),
    [
        (WHITESPACE_TABLE, brute_force.spaced_words),
        (ALPHANUMERIC_TABLE, brute_force.plain_words),
    ],
)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(folding, split):
    texts = [
        text or ""
        for text in [
            *EDGE_CASE_TEXTS,
            generate_prose(1, 300),
            "a\0 a a\0\0 abcdefgh abcdefgh\0",
            generate_prose(1, 200),
        ]
    ]
    tokenized = TokenizedTexts([text.encode() for text in texts], folding)
    assert tokenized.counts.tolist() == [len(split(text)) for text in texts]
    for n in (1, 3):
        expected = [
            ngram for text in texts for ngram in brute_force.get_ngrams(split(text), n)
        ]
        hashes = tokenized.ngrams(n)[1].tolist()
        assert (
            len(set(hashes))
            == len(set(expected))
            == len(set(zip(hashes, expected, strict=True)))
        )


def assert_suffix_and_lcp_arrays(text: bytes) -> None:
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    adjacent_pairs = zip([len(text), *suffix_array], suffix_array, strict=False)
    expected = [
        len(commonprefix([text[prev_start:], text[start:]]))
        for prev_start, start in adjacent_pairs
    ]
    assert compute_permuted_lcp(text, suffix_array)[suffix_array].tolist() == expected


@hypothesis_settings
@given(small_alphabet_bytes | st.binary(max_size=80))
def test_suffix_array_handles_arbitrary_bytes(text):
    assert_suffix_and_lcp_arrays(text)


@pytest.mark.parametrize(
    "text",
    [
        "a" * 1500,
        "ab" * 700 + "a",
        generate_prose(2, 150) * 3 + generate_prose(3, 2500),
    ],
    ids=len,
)
def test_suffix_array_handles_long_runs_and_repeats(text):
    assert_suffix_and_lcp_arrays(text.encode())


@hypothesis_settings
@given(st.lists(small_alphabet_bytes, min_size=1, max_size=5), st.integers(8, 12))
def test_equal_windows_share_anchor_and_segments_with_repeats_are_flagged(
    texts, anchor_bytes
):
    segments = anchors.split_segments(texts, 12, anchor_bytes)
    anchor_by_window = {}
    covered_positions = []
    for text_index, start, count, anchor, may_repeat in zip(*segments, strict=True):
        windows = [
            texts[text_index][offset : offset + 12]
            for offset in range(start, start + count)
        ]
        covered_positions += [
            (text_index, offset) for offset in range(start, start + count)
        ]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
    assert covered_positions == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 11)
    ]


@hypothesis_settings
@given(st.lists(st.binary(max_size=9), max_size=20), st.integers(1, 30))
def test_text_blocks_cover_every_row_once(texts, block_bytes):
    blocks = list(iter_text_blocks(pa.array(texts, pa.binary()), block_bytes))
    assert [text for _, block in blocks for text in block] == texts
    assert all(texts[row_slice] == block for row_slice, block in blocks)


@hypothesis_settings
@given(
    st.lists(st.integers(0, 6), max_size=30).map(sorted),
    st.integers(1, 7),
    st.integers(1, 60),
)
def test_rebatch_keeps_each_key_in_one_batch(keys, batch_rows, min_bytes):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    groups = [
        group["key"].to_pylist() for group in rebatch_by_key(batches, "key", min_bytes)
    ]
    assert [key for group in groups for key in group] == keys
    assert sum(len(set(group)) for group in groups) == len(set(keys))
    assert all(8 * group.index(group[-1]) < min_bytes for group in groups)
