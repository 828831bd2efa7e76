"""Detect licenses named or quoted in documents, using only native Spark expressions.

Signatures are defined in `license_rules.txt`. Each text is tokenized once and matched only against rules whose
keywords it contains, so most texts skip pattern matching entirely. Overlapping detections are resolved by priority and
containment. Only word counts and detections are shuffled, never the text.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cache
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.frames import aggregate
from gridload.functions.sql import literal
from gridload.llm.runtime import text_or_empty, variant_hash

# Confidence for each kind of evidence, in ascending priority order. Base phrases are never suppressed.
CONFIDENCE = {
    "base": 0.6,
    "mention": 0.5,
    "name": 0.8,
    "notice": 0.95,
    "tag": 1.0,
    "denial": 0.0,
}

_PRIORITY = {kind: priority for priority, kind in enumerate(CONFIDENCE)}
_PATTERN_MACROS = {
    "{v}": "(?:version |ver |v ?)?",
    "{lic}": "licen[cs]e",
    "{later}": "or (?:at your option )?(?:any )?later",
}
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_SCHEMA = "struct<rule:int,label:string,priority:int,confidence:double,keywords:array<string>,pattern:string>"
_DOCUMENT_KEYS = ["doc_id", "variant"]


class Signature(NamedTuple):
    """A regex `pattern` over lowercase, single-spaced words. Every match must contain all `keywords`."""

    kind: str
    label: str | None
    keywords: Sequence[str]
    pattern: str


BASE_PHRASES = (
    Signature("base", "cc-by", ["cc"], "cc by"),
    Signature(
        "base", "gpl", ["general", "public", "license"], "general public license"
    ),
    Signature("base", "reserved", ["rights", "reserved"], "all rights reserved"),
)


@cache
def builtin_signatures() -> tuple[Signature, ...]:
    """Load the bundled license rules in file order."""
    signatures, kind = [], ""
    for line in (
        (files(__package__) / "license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if line.startswith("["):
            kind = line.strip("[]")
        elif line and not line.startswith("#"):
            label, keywords, pattern = map(str.strip, line.split(";"))
            for macro, expansion in _PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            signatures.append(Signature(kind, label or None, keywords.split(), pattern))
    return tuple(signatures)


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Detect licenses in a DataFrame of `doc_id` and `text`, returning one row per document.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Word offsets are zero-based.

    - `n_words`: the word count.
    - `n_base`, `first_word`, `last_word`, `base_labels`: the count, offsets and labels of `BASE_PHRASES` matches.
    - `detections`: the `start`, `stop` and `label` of each retained match. A match is suppressed if it overlaps one
      of higher priority or is contained in one of equal priority. For identical spans, the earlier rule wins.
    - `labels`: the sorted, distinct labels of the detections.
    - `score`: the highest confidence among the detections, or 0 if there are none.

    Null text has no words. Rows are deduplicated by id (null-safe) and text; `variant` distinguishes different texts
    with the same id.
    """
    rules = [
        *BASE_PHRASES,
        *(builtin_signatures() if signatures is None else signatures),
    ]
    resolved_df = _resolve_overlaps(_find_matches(_prefilter_by_keywords(docs, rules)))
    base_start = f"IF(priority = {_PRIORITY['base']}, start, NULL)"
    return aggregate(
        resolved_df.selectExpr(
            "*", f"{base_start} AS base_start", "stands AND label IS NOT NULL AS counts"
        ),
        _DOCUMENT_KEYS,
        "max(n_words) AS n_words",
        "count(base_start) AS n_base",
        "min(base_start) AS first_word",
        "max(base_start) AS last_word",
        "sort_array(collect_set(label) FILTER (WHERE base_start IS NOT NULL)) AS base_labels",
        "sort_array(collect_list(struct(start, stop, label)) FILTER (WHERE counts)) AS detections",
        "sort_array(collect_set(label) FILTER (WHERE counts)) AS labels",
        "max(IF(counts, confidence, 0D)) AS score",
    )


def _prefilter_by_keywords(docs: DataFrame, rules: Sequence[Signature]) -> DataFrame:
    """Return one row per document and rule whose keywords it contains, with the normalized text in `normal`.

    Documents with no candidate rules get a single row with null `normal` and rule columns.
    """
    rule_records = [
        {
            "rule": rule_id,
            "label": rule.label,
            "priority": _PRIORITY[rule.kind],
            "confidence": CONFIDENCE[rule.kind],
            "keywords": list(rule.keywords),
            "pattern": f" (?:{rule.pattern})(?= )",
        }
        for rule_id, rule in enumerate(rules)
    ]
    keywords = F.split(
        F.lit(" ".join(sorted({word for rule in rules for word in rule.keywords}))), " "
    )
    words = F.split(F.lower("text"), _SEPARATORS)
    candidate_rules = F.filter(
        F.from_json(F.lit(json.dumps(rule_records)), f"array<{_RULE_SCHEMA}>"),
        lambda rule: F.forall(
            rule["keywords"], lambda word: F.array_contains("present", word)
        ),
    )
    # `lower` maps a few non-ASCII letters to ASCII. That is harmless in the prefilter, but must not produce a match.
    lowercase_text = (
        f"concat(' ', translate(text, '{_CAPITALS}', '{_CAPITALS.lower()}'), ' ')"
    )
    return (
        docs.select(
            "doc_id", variant_hash().alias("variant"), text_or_empty().alias("text")
        )
        .withColumn("words", words)
        .select(
            *_DOCUMENT_KEYS,
            "text",
            F.size(F.array_remove("words", "")).cast("long").alias("n_words"),
            F.array_intersect("words", keywords).alias("present"),
        )
        .withColumn("rules", F.when(F.size("present") > 0, candidate_rules))
        .selectExpr(
            "*",
            f"IF(size(rules) > 0, regexp_replace({lowercase_text}, {literal(_SEPARATORS)}, ' '), NULL) AS normal",
        )
        .selectExpr(*_DOCUMENT_KEYS, "n_words", "normal", "inline_outer(rules)")
    )


def _find_matches(candidates_df: DataFrame) -> DataFrame:
    """Return each match with its `start` and `stop` word offsets. Every document also has a row with null offsets.

    Each word in the normalized text is preceded by one space, so offsets are computed by counting the spaces in the
    matches and in the gaps between them.
    """

    def count_words(text: str) -> str:
        return f"octet_length({text}) - octet_length(replace({text}, ' '))"

    span_lengths = f"""zip_with(split(normal, pattern), regexp_extract_all(normal, pattern, 0),
        (gap, hit) -> named_struct('skipped', {count_words("gap")}, 'length', {count_words("hit")}))"""
    end_offset = "sum(step.skipped + step.length) OVER (PARTITION BY doc_id, variant, rule ORDER BY turn)"
    passthrough_cols = [
        *_DOCUMENT_KEYS,
        "n_words",
        "rule",
        "label",
        "priority",
        "confidence",
    ]
    return (
        candidates_df.selectExpr(
            *passthrough_cols, f"posexplode_outer({span_lengths}) AS (turn, step)"
        )
        .distinct()
        .repartition(*_DOCUMENT_KEYS)
        .selectExpr(
            *passthrough_cols, "step.length", f"{end_offset} - step.length AS start"
        )
        .selectExpr(*passthrough_cols, "start", "start + length AS stop")
    )


def _resolve_overlaps(detections_df: DataFrame) -> DataFrame:
    """Flag retained detections in `stands`, using running min/max windows to avoid pairwise comparisons."""

    def over_preceding(
        agg: str, order_by: str, partition_by: str = "doc_id, variant"
    ) -> str:
        return f"{agg} OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def build_overlap_clause(priority: int) -> str:
        max_stop = over_preceding(
            f"max(IF(priority > {priority}, stop, NULL))", "start, rule"
        )
        min_start = over_preceding(
            f"min(IF(priority > {priority}, start, NULL))", "start DESC, rule DESC"
        )
        return f"WHEN {priority} THEN {max_stop} > start OR {min_start} < stop"

    overlaps_higher = f"CASE priority {' '.join(map(build_overlap_clause, range(1, len(_PRIORITY) - 1)))} END"
    is_contained = (
        over_preceding(
            "max(stop)",
            "start, stop DESC, rule",
            partition_by="doc_id, variant, priority",
        )
        + " >= stop"
    )
    is_retained = f"start IS NOT NULL AND (priority = {_PRIORITY['base']} OR ({overlaps_higher} OR {is_contained}) IS NOT TRUE)"
    return detections_df.selectExpr("*", f"{is_retained} AS stands")
