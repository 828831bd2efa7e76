"""Filter out text whose compression ratio is outside the expected range for prose.

Repetitive text compresses to almost nothing, while encoded or random data barely compresses. Short texts compress
less than long ones, so the thresholds depend on length. Fixed-size chunks are also checked, because a mix of
repetitive and random content can average out to a normal ratio over the whole text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import log
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.frames import aggregate
from gridload.llm.arrays import GOLDEN_RATIO_64
from gridload.llm.runtime import Columns, get_unique_column_name, with_text_metrics
from gridload.llm.words import WHITESPACE_TABLE, SPACE, TokenizedTexts

REPEAT_WORDS = 8
SYMBOLS = b"#*$%&|<>"

_NON_SYMBOL_BYTES = bytes(set(range(256)) - set(SYMBOLS))
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_bytes long, compression_ratio double, chunk_ratios array<double>"""


class CompressionBand(NamedTuple):
    """Accepted range of compression ratios (compressed size / original size) for prose of length `n_bytes`."""

    n_bytes: int
    low: float
    high: float


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratio limits assume zstandard at `level` and are interpolated between `bands` by log length."""

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: tuple[CompressionBand, ...] = (
        CompressionBand(32, 0.55, 1.40),
        CompressionBand(128, 0.42, 1.08),
        CompressionBand(256, 0.37, 0.93),
        CompressionBand(512, 0.33, 0.82),
        CompressionBand(1024, 0.29, 0.76),
        CompressionBand(4096, 0.23, 0.70),
        CompressionBand(16384, 0.18, 0.67),
        CompressionBand(65536, 0.15, 0.65),
    )
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 30
    level: int = 3

    def limit(self, bound: str, n_bytes: Column) -> Column:
        """Return the `low` or `high` compression ratio limit for a text of length `n_bytes`."""
        first, last = self.bands[0], self.bands[-1]
        limit = F.when(n_bytes <= first.n_bytes, getattr(first, bound))
        for shorter, longer in pairwise(self.bands):
            slope = (getattr(longer, bound) - getattr(shorter, bound)) / log(
                longer.n_bytes / shorter.n_bytes
            )
            interpolated = getattr(shorter, bound) + slope * F.log(
                n_bytes / shorter.n_bytes
            )
            limit = limit.when(n_bytes <= longer.n_bytes, interpolated)
        return limit.otherwise(getattr(last, bound))


@dataclass(frozen=True)
class CalibrationConfig:
    """Calibration settings. Each band trims the `tail` fraction of ratios at each end, then adds a relative `margin`.

    Lengths are bucketed by rounding to powers of two. Buckets with fewer than `min_ratios` samples are not fitted.
    """

    tail: float = 0.002
    margin: float = 0.03
    min_ratios: int = 100

    def __post_init__(self) -> None:
        if not (0 <= self.tail < 0.5 and 0 <= self.margin < 1):
            raise ValueError(
                "tail must lie between 0 and 0.5, and margin between 0 and 1."
            )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for `text` and a pass/fail result, replacing columns of the same name. Requires no shuffle.

    - `n_words`, `word_chars`: number of words delimited by ASCII whitespace, and their total code points;
    - `n_symbols`: number of characters that are in `SYMBOLS`;
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: number of words covered by repeated 8-grams, including the first occurrence;
    - `n_bytes`, `compression_ratio`, `chunk_ratios`: the last chunk is end-aligned and may overlap the previous one;
    - `base_failed`: whether the text has too few words or too many repeated words;
    - `reject_reason`, `kept`: the first failed rule (or null), and whether all rules passed.

    Null text is treated as empty: it has a null ratio and fails the minimum word count. Duplicate rows get the same
    result.
    """
    metrics_df = with_text_metrics(
        docs, "text", partial(_compute_metrics, rules=rules), _METRICS_SCHEMA
    )
    ratio = F.col("compression_ratio")
    n_bytes = F.col("n_bytes")
    chunk_bytes = F.lit(rules.chunk_bytes)
    low = rules.limit("low", chunk_bytes)
    high = rules.limit("high", chunk_bytes)
    n_outlier_chunks = F.size(
        F.filter("chunk_ratios", lambda chunk_ratio: ~chunk_ratio.between(low, high))
    )
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    reject_reason = (
        F.when(too_short, "too_few_words")
        .when(too_repetitive, "repeated_words")
        .when(ratio < rules.limit("low", n_bytes), "repetitive")
        .when(ratio > rules.limit("high", n_bytes), "incompressible")
        .when(
            100 * n_outlier_chunks
            > rules.max_odd_chunk_percent * F.size("chunk_ratios"),
            "odd_chunks",
        )
    )
    result_cols = {
        "base_failed": too_short | too_repetitive,
        "reject_reason": reject_reason,
    }
    return metrics_df.withColumns(result_cols).withColumn(
        "kept", F.col("reject_reason").isNull()
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns unchanged."""
    row_col = get_unique_column_name(docs, "row")
    return (
        evaluate_quality(docs.select("text", F.struct("*").alias(row_col)), rules)
        .filter("kept")
        .select(f"{row_col}.*")
    )


def calibrate_bands(
    reference_docs: DataFrame,
    rules: QualityRules = QualityRules(),
    calibration: CalibrationConfig = CalibrationConfig(),
) -> QualityRules:
    """Return `rules` with bands fitted to the `text` of known-good documents, such as code or another writing system.

    Every text that passes the word rules contributes its own ratio and its chunk ratios. Duplicates count each time;
    null and empty texts are excluded. Ratios are rounded to three decimals, so each task shuffles at most a few
    thousand counts.

    Outside the fitted length range, the existing bands are scaled to match the nearest fitted band. If no band can
    be fitted, `rules` is returned unchanged.
    """
    doc_ratio_expr = "array(struct(n_bytes, compression_ratio AS ratio))"
    chunk_ratios_expr = f"transform(chunk_ratios, ratio -> struct({rules.chunk_bytes}L AS n_bytes, ratio AS ratio))"
    ratios = (
        evaluate_quality(reference_docs.select("text"), rules)
        .selectExpr(
            f"inline(IF(base_failed, NULL, concat({doc_ratio_expr}, {chunk_ratios_expr})))"
        )
        .selectExpr(
            "shiftleft(1L, int(round(log2(n_bytes)))) AS n_bytes",
            "round(ratio, 3) AS ratio",
        )
    )
    bounds_expr = f"percentile(ratio, array({calibration.tail}D, {1 - calibration.tail}D)) AS ends"
    bucket_stats = aggregate(ratios, ["n_bytes"], bounds_expr, "count(*) AS n").filter(
        F.col("n") >= calibration.min_ratios
    )
    fitted = [
        CompressionBand(
            n_bytes, low * (1 - calibration.margin), high * (1 + calibration.margin)
        )
        for n_bytes, (low, high), _ in sorted(bucket_stats.collect())
    ]
    if not fitted:
        return rules
    shorter = [
        band
        for band in _scale_bands(fitted[0], rules.bands)
        if band.n_bytes < fitted[0].n_bytes
    ]
    longer = [
        band
        for band in _scale_bands(fitted[-1], rules.bands)
        if band.n_bytes > fitted[-1].n_bytes
    ]
    return replace(rules, bands=(*shorter, *fitted, *longer))


def _scale_bands(
    target: CompressionBand, bands: Sequence[CompressionBand]
) -> list[CompressionBand]:
    """Scale `bands` so that their interpolated limits match those of `target` at its length."""
    lengths, lows, highs = zip(*bands, strict=True)
    low, high = (
        float(np.interp(log(target.n_bytes), np.log(lengths), limits))
        for limits in (lows, highs)
    )
    return [
        CompressionBand(
            band.n_bytes, band.low * target.low / low, band.high * target.high / high
        )
        for band in bands
    ]


def _compute_metrics(texts: Sequence[bytes], rules: QualityRules) -> Columns:
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    data = np.frombuffer(words.data, np.uint8)
    is_char_start = (data != SPACE) & (data & 0xC0 != 0x80)
    compress = zstandard.ZstdCompressor(rules.level, write_content_size=False).compress
    chunk_size = rules.chunk_bytes
    return {
        "n_words": words.counts,
        "word_chars": [
            np.count_nonzero(is_char_start[start:stop])
            for start, stop in pairwise(words.offsets)
        ],
        "n_symbols": [len(text.translate(None, _NON_SYMBOL_BYTES)) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": _count_repeated_words(words),
        "n_bytes": [len(text) for text in texts],
        "compression_ratio": [
            len(compress(text)) / len(text) if text else None for text in texts
        ],
        "chunk_ratios": [
            [
                len(compress(chunk)) / chunk_size
                for chunk in _split_chunks(text, chunk_size)
            ]
            for text in texts
        ],
    }


def _split_chunks(text: bytes, size: int) -> list[bytes]:
    if len(text) < size:
        return []
    return [
        *(text[start : start + size] for start in range(0, len(text) - size, size)),
        text[-size:],
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    ngram_starts, hashes = words.ngrams(REPEAT_WORDS)
    hashes += np.repeat(
        np.arange(len(words.counts), dtype=np.uint64) * GOLDEN_RATIO_64,
        words.ngram_counts(REPEAT_WORDS),
    )
    order = np.argsort(hashes)
    duplicate_idx = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = ngram_starts[order[np.append(duplicate_idx, duplicate_idx + 1)]]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WORDS):
        is_repeated[repeated_starts + offset] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_repeated), words.bounds))
