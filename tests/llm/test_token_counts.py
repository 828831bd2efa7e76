"""Tests for per-document token counts in flat token files, compared with a sequential scan of the token ids."""

from __future__ import annotations

import numpy as np
import pytest

from gridload.llm.token_counts import (
    TokenFormat,
    count_document_tokens,
    list_token_files,
    summarize_token_files,
)
from gridload.session import create_local_df
from tests.llm.corpus import with_conflicting_columns

# The separator's bytes can appear across two adjacent tokens, which must not count as a separator.
END, HIGH_HALF, LOW_HALF = 0x0102, 0x0200, 0x0001

TOKEN_FILES = {
    "empty.bin": [],
    "only ends.bin": [END] * 9,
    "no end.bin": [HIGH_HALF, LOW_HALF] * 20,
    "long.bin": [5] * 100 + [END] + [6] * 3,
    "random.bin": np.random.default_rng(1)
    .choice([END, HIGH_HALF, LOW_HALF, 7, 8], 500)
    .tolist(),
}


def scan_document_boundaries(file_name: str, token_ids: list[int]) -> list[tuple]:
    documents, start = [], 0
    for offset, token in enumerate(token_ids):
        if token == END:
            documents.append((file_name, len(documents), start, offset - start, True))
            start = offset + 1
    return documents + [
        (file_name, len(documents), start, len(token_ids) - start, False)
    ] * (start < len(token_ids))


@pytest.mark.parametrize(
    "layout",
    [
        TokenFormat(END),
        TokenFormat(END, block_tokens=1),
        TokenFormat(END, ">u4", header_bytes=3, block_tokens=7),
    ],
    ids=["one block", "single ids", "wide with a header"],
)
def test_documents_are_merged_across_block_boundaries(spark, tmp_path, layout):
    for file_name, token_ids in TOKEN_FILES.items():
        trailing_byte = b"\2" if token_ids else b""
        (tmp_path / file_name).write_bytes(
            bytes(layout.header_bytes)
            + np.array(token_ids, layout.dtype).tobytes()
            + trailing_byte
        )
    actual = count_document_tokens(
        list_token_files(spark, str(tmp_path)), layout
    ).collect()
    expected = [
        document
        for file_name, token_ids in TOKEN_FILES.items()
        for document in scan_document_boundaries(file_name, token_ids)
    ]
    assert sorted((row.path.rpartition("/")[2], *row[1:]) for row in actual) == sorted(
        expected
    )


def test_file_summary_ignores_duplicate_and_null_rows(spark, tmp_path):
    path = tmp_path / "tokens.bin"
    path.write_bytes(np.array([4, 4, END, 4], "<u2").tobytes())
    rows = [(str(path), 8), (str(path), 8), (None, 8), (str(path), None)]
    files_df = with_conflicting_columns(
        create_local_df(spark, rows, "path string, length long"), "first", "ends"
    )
    summary_df = summarize_token_files(
        count_document_tokens(files_df, TokenFormat(END))
    )
    assert summary_df.collect() == [(str(path), 2, 3, 2, True)]
    assert count_document_tokens(files_df.limit(0)).collect() == []


def test_rejects_separator_id_outside_dtype_range():
    with pytest.raises(ValueError, match="can't hold"):
        TokenFormat(separator_id=100_257)
