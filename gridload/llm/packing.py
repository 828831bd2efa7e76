"""Pack documents into fixed-length training sequences in a single pass with bounded memory.

Each partition keeps a fixed number of sequences open. A piece goes into the best-fitting sequence; if none has room,
the fullest is closed to free a slot (bounded-space best fit: Csirik and Johnson, 2001). Sequences still open at the
end of each partition are then merged. Only those sequences are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, chain, count, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.frames import aggregate
from gridload.llm import encoding
from gridload.llm.runtime import (
    Columns,
    select_keyed_texts,
    map_partitions,
    stage_result,
    iter_text_blocks,
    rebatch_by_key,
)

_ID_BYTES = encoding.TOKEN_ID_DTYPE.itemsize
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, pool long"
_SEQUENCES_PER_BATCH = 512
# Number of partitions whose open sequences are merged together. Each pool leaves one underfilled sequence.
_PARTITIONS_PER_POOL = 16


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Each sequence holds `length` tokens, and `end_id` is appended to every document.

    A document is split into full sequences and a remainder. The remainder is split again only to fill a sequence
    that would otherwise be closed with more than `max_padding` padding tokens.
    """

    length: int = 2048
    end_id: int = 1
    open_sequences: int = 64
    max_padding: int = 16

    def __post_init__(self) -> None:
        if self.length < 1 or self.open_sequences < 1 or self.max_padding < 0:
            raise ValueError(
                "length and open_sequences must be positive, and max_padding not negative."
            )


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, offset: int, length: int) -> Piece:
        ids = self.ids[offset * _ID_BYTES : (offset + length) * _ID_BYTES]
        return Piece(
            self.doc_id,
            self.start + offset,
            len(ids) // _ID_BYTES,
            self.doc_tokens,
            ids,
        )


@dataclass
class _Sequence:
    room: int
    pieces: list[Piece] = field(default_factory=list)


class BestFitPacker:
    """Best-fit bin packer with at most `most_open` open sequences, sorted by ascending remaining capacity."""

    def __init__(self, packing: PackingConfig, most_open: int) -> None:
        self._packing = packing
        self._most_open = most_open
        self._open: list[_Sequence] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces and yield each sequence as it is closed. No piece may exceed the sequence length."""
        remaining_capacity = attrgetter("room")
        for piece in pieces:
            if (
                len(self._open) == self._most_open
                and self._open[-1].room < piece.length < self._packing.length
            ):
                fullest = self._open.pop(0)
                if fullest.room > self._packing.max_padding:
                    fullest.pieces.append(piece.part(0, fullest.room))
                    piece = piece.part(fullest.room, piece.length)
                yield fullest.pieces
            best_idx = bisect_left(self._open, piece.length, key=remaining_capacity)
            sequence = (
                self._open.pop(best_idx)
                if best_idx < len(self._open)
                else _Sequence(self._packing.length)
            )
            sequence.pieces.append(piece)
            sequence.room -= piece.length
            if sequence.room:
                insort(self._open, sequence, key=remaining_capacity)
            else:
                yield sequence.pieces

    def leftovers(self) -> list[Piece]:
        """Return the pieces of all sequences that are still open."""
        return [piece for sequence in self._open for piece in sequence.pieces]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents (`doc_id`, `text`), returning one row per piece with its position in a sequence.

    `start` is the piece's token offset in the document, and `doc_tokens` is the document's token count, including the
    end token. `ids` holds the piece's `length` tokens as little-endian 32-bit integers. Within a `sequence_id`, pieces
    are contiguous from `offset` 0. Sequence ids are unique but not consecutive, and depend on the input partitioning.

    Null or empty text produces only the end token. Every row is packed, including duplicates and rows with a null id.
    """
    pack_fn = partial(
        _pack_partition,
        tokenizer_path=tokenizer_path or encoding.default_tokenizer_path(),
        packing=packing,
    )
    pieces = stage_result(
        map_partitions(select_keyed_texts(docs).drop("variant"), pack_fn, _PIECE_SCHEMA)
    )
    sort_cols = ["pool", F.desc("length"), "doc_id", "start", "ids"]
    leftovers = (
        pieces.filter("pool IS NOT NULL")
        .repartition("pool")
        .sortWithinPartitions(*sort_cols)
    )
    merged = map_partitions(
        leftovers, partial(_merge_pools, packing=packing), _PIECE_SCHEMA
    )
    return pieces.filter("pool IS NULL").unionByName(merged).drop("pool")


def assemble_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `ids` padded to `length`, `n_tokens`, and `piece_offsets` for masking."""
    padding_expr = f"unhex(repeat('{pad_id.to_bytes(_ID_BYTES, 'little').hex()}', CAST({length} - n_tokens AS int)))"
    parts_expr = "sort_array(collect_list(struct(offset, ids))) AS parts"
    return aggregate(
        pieces, ["sequence_id"], parts_expr, "sum(length) AS n_tokens"
    ).selectExpr(
        "sequence_id",
        f"concat(aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)), {padding_expr}) AS ids",
        "n_tokens",
        "parts.offset AS piece_offsets",
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, packing: PackingConfig
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    packer = BestFitPacker(packing, packing.open_sequences)
    documents = chain.from_iterable(
        _tokenize_batch(batch, tokenizer_path, packing.end_id) for batch in batches
    )
    pieces = (
        doc.part(offset, packing.length)
        for doc in documents
        for offset in range(0, doc.length, packing.length)
    )
    yield from _rows(packer.pack(pieces), first_id=(2 * partition_id) << 32)
    yield from _rows(
        [packer.leftovers()], first_id=0, pool=partition_id // _PARTITIONS_PER_POOL
    )


def _tokenize_batch(
    batch: pa.RecordBatch, tokenizer_path: str, end_id: int
) -> Iterator[Piece]:
    end_token = end_id.to_bytes(_ID_BYTES, "little")
    for row_slice, texts in iter_text_blocks(batch["text"], encoding.BLOCK_BYTES):
        ids, offsets = encoding.encoder(tokenizer_path).encode(texts)
        for doc_id, (start, stop) in zip(
            batch["doc_id"][row_slice].to_pylist(),
            pairwise(offsets.tolist()),
            strict=True,
        ):
            yield Piece(
                doc_id,
                0,
                stop - start + 1,
                stop - start + 1,
                ids[start:stop].tobytes() + end_token,
            )


def _merge_pools(
    batches: Iterator[pa.RecordBatch], packing: PackingConfig
) -> Iterator[Columns]:
    for pool in rebatch_by_key(batches, "pool", 1):
        pieces = map(Piece, *(pool[name].to_pylist() for name in Piece._fields))
        yield from _rows(
            _merged(pieces, packing), first_id=(2 * pool["pool"][0].as_py() + 1) << 32
        )


def _merged(
    sorted_pieces: Iterable[Piece], packing: PackingConfig
) -> Iterator[list[Piece]]:
    """Repack pieces sorted by descending length, then pack the leftovers one sequence at a time (next fit)."""
    best_fit_packer = BestFitPacker(packing, packing.open_sequences)
    next_fit_packer = BestFitPacker(packing, 1)
    yield from best_fit_packer.pack(sorted_pieces)
    yield from next_fit_packer.pack(best_fit_packer.leftovers())
    yield next_fit_packer.leftovers()


def _rows(
    sequences: Iterable[list[Piece]], first_id: int, pool: int | None = None
) -> Iterator[Columns]:
    column_names = [*Piece._fields, "sequence_id", "offset", "pool"]
    for sequence_batch in batched(
        zip(count(first_id), sequences, strict=False), _SEQUENCES_PER_BATCH
    ):
        rows = []
        for sequence_id, pieces in sequence_batch:
            offset = 0
            for piece in pieces:
                rows.append((*piece, sequence_id, offset, pool))
                offset += piece.length
        yield {
            name: [row[col_idx] for row in rows]
            for col_idx, name in enumerate(column_names)
        }
