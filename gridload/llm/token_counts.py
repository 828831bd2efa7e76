"""Per-document token counts for flat, unindexed token files.

Each file contains fixed-width token ids, with a separator id after each document. Files are split into blocks that
tasks scan for separators independently. A prefix scan over one summary row per block then gives each block the
number of preceding documents and the start offset of its first document, which may be any number of blocks earlier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from gridload.functions.frames import aggregate
from gridload.llm.runtime import Columns, map_batches, stage_result

_BYTES_PER_TASK = 1 << 27
_SCAN_SCHEMA = "path string, first long, file_tokens long, n_ends long, last_end long, ends array<int>"


@dataclass(frozen=True)
class TokenFormat:
    """Token file layout: a skipped header of `header_bytes`, followed by ids of numpy type `dtype`.

    Each task holds `block_tokens` tokens in memory at a time.
    """

    separator_id: int = 50256
    dtype: str = "<u2"
    header_bytes: int = 0
    block_tokens: int = 1 << 22

    def __post_init__(self) -> None:
        if not 0 <= self.separator_id <= np.iinfo(self.dtype).max:
            raise ValueError(
                f"Ids of type {self.dtype} can't hold the separator {self.separator_id}."
            )

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize


def list_token_files(spark: SparkSession, location: str) -> DataFrame:
    """List the `path` and `length` in bytes of each file in a directory or glob, without reading its contents."""
    return spark.read.format("binaryFile").load(location).select("path", "length")


def open_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    if path.startswith("/"):
        path = f"file:{path}"
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def count_document_tokens(
    files: DataFrame, layout: TokenFormat = TokenFormat()
) -> DataFrame:
    """Return one row per document in the files described by the `path` and `length` columns.

    `doc_index` is the document's 0-based index in its file, `first_token` is its token offset in that file, and
    `n_tokens` excludes the separator. Two consecutive separators delimit an empty document. Tokens after a file's
    last separator form a document with `terminated` set to false.

    Empty files produce no documents. Trailing bytes too short to form an id are ignored, as are input rows with a
    null. Duplicate input rows are counted once.
    """
    token_count_expr = (
        f"(length - {layout.header_bytes}) DIV {layout.id_bytes} AS file_tokens"
    )
    file_sizes = (
        files.selectExpr("path", token_count_expr)
        .filter("path IS NOT NULL AND file_tokens > 0")
        .distinct()
    )
    blocks = file_sizes.selectExpr(
        "*", f"explode(sequence(0L, file_tokens - 1, {layout.block_tokens}L)) AS first"
    )
    total_bytes = (
        file_sizes.selectExpr("sum(file_tokens)").first()[0] or 0
    ) * layout.id_bytes
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    repartitioned = blocks.repartition(num_partitions, "path", "first")
    scanned = stage_result(
        map_batches(repartitioned, partial(_scan, layout=layout), _SCAN_SCHEMA)
    )

    preceding_window = "OVER (PARTITION BY path ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    block_offsets = scanned.selectExpr(
        "path",
        "first",
        f"coalesce(sum(n_ends) {preceding_window}, 0) AS docs_before",
        f"coalesce(max(last_end) {preceding_window} + 1, 0) AS opened",
    )
    terminated_docs = (
        scanned.select("path", "first", "ends")
        .join(block_offsets, ["path", "first"])
        .selectExpr(
            "path",
            """inline(transform(ends, (end, i) -> named_struct(
                'doc_index', docs_before + i,
                'first_token', IF(i = 0, opened, first + ends[i - 1] + 1),
                'stop', first + end,
                'terminated', true)))""",
        )
    )
    trailing_docs = aggregate(
        scanned,
        ["path"],
        "sum(n_ends) AS doc_index",
        "coalesce(max(last_end) + 1, 0) AS first_token",
        "max(file_tokens) AS stop",
        "false AS terminated",
    )
    return terminated_docs.unionByName(
        trailing_docs.filter("first_token < stop")
    ).selectExpr(
        "path",
        "doc_index",
        "first_token",
        "stop - first_token AS n_tokens",
        "terminated",
    )


def summarize_token_files(documents: DataFrame) -> DataFrame:
    """Aggregate `count_document_tokens` output by `path`: document and token counts, max length and truncation flag."""
    agg_exprs = [
        "count(*) AS n_documents",
        "sum(n_tokens) AS n_tokens",
        "max(n_tokens) AS longest",
    ]
    return aggregate(
        documents, ["path"], *agg_exprs, "NOT every(terminated) AS is_cut_off"
    )


def _scan(blocks: pa.RecordBatch, layout: TokenFormat) -> Iterator[Columns]:
    for block in blocks.to_pylist():
        file_system, path = open_file_system(block["path"])
        size = (
            min(layout.block_tokens, block["file_tokens"] - block["first"])
            * layout.id_bytes
        )
        with file_system.open_input_file(path) as file:
            data = file.read_at(
                size, layout.header_bytes + block["first"] * layout.id_bytes
            )
        if len(data) < size:
            raise OSError(f"{block['path']} is shorter than when it was listed.")
        ends = np.flatnonzero(np.frombuffer(data, layout.dtype) == layout.separator_id)
        last_end = block["first"] + int(ends[-1]) if len(ends) else None
        summary = {
            **block,
            "n_ends": len(ends),
            "last_end": last_end,
            "ends": ends.astype(np.int32),
        }
        yield {name: [value] for name, value in summary.items()}
