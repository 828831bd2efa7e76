"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions.

    <s>[SYS]Be brief.[/SYS][INST]Hello.[MORE]Anyone there?[/INST][REPLY]Yes.</s>[ROLE]tool[TEXT]42[/ROLE]

Consecutive turns with the same role share a block, separated by `[MORE]`. A literal marker in a text or role is
escaped with a backslash after its first character, which prevents turn injection and keeps the format reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.frames import aggregate
from gridload.functions.sql import literal
from gridload.llm.runtime import stage_result, text_or_empty, flatten_struct, workspace
from gridload.operators.ranking import with_row_number

TURNS_PER_PART = 1024
LOSS_ROLE = "assistant"

BEGIN, MORE = "<s>", "[MORE]"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_END = "[/ROLE]"
MARKERS = (
    BEGIN,
    MORE,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    OTHER_ROLE,
    OTHER_TEXT,
    OTHER_END,
)

_PART_KEYS = ["conv_id", "part", "n_parts"]
_TURN_ORDER = ["is_unnumbered", "turn", "role", "text"]

_MARKER_SUFFIX_PATTERN = "|".join(re.escape(marker[1:]) for marker in MARKERS)
_ESCAPE_PATTERN = literal(rf"([<\[])(?=\\*+(?:{_MARKER_SUFFIX_PATTERN}))")
_UNESCAPE_PATTERN = literal(rf"([<\[])\\(?=\\*+(?:{_MARKER_SUFFIX_PATTERN}))")


def _escape(text_expr: str) -> str:
    return f"regexp_replace({text_expr}, {_ESCAPE_PATTERN}, {literal(r'$1\\')})"


def _unescape(text_expr: str) -> str:
    return f"regexp_replace({text_expr}, {_UNESCAPE_PATTERN}, {literal('$1')})"


def _role_marker(role_expr: str, marker_idx: int, default_expr: str) -> str:
    cases = " ".join(
        f"WHEN {literal(role)} THEN {literal(pair[marker_idx])}"
        for role, pair in ROLE_MARKERS.items()
    )
    return f"CASE {role_expr} {cases} ELSE {default_expr} END"


_MERGED_BLOCKS_EXPR = """aggregate(
    turns,
    CAST(array() AS array<struct<role: string, texts: array<string>>>),
    (blocks, turn) -> IF(
        try_element_at(blocks, -1).role <=> turn.role,
        array_append(
            slice(blocks, 1, size(blocks) - 1),
            named_struct('role', turn.role, 'texts', array_append(element_at(blocks, -1).texts, turn.text))),
        array_append(blocks, named_struct('role', turn.role, 'texts', array(turn.text)))))"""

_OPENING_MARKER_EXPR = _role_marker(
    "block.role", 0, f"concat('{OTHER_ROLE}', {_escape('block.role')}, '{OTHER_TEXT}')"
)
_PIECES_EXPR = f"""flatten(transform(blocks, block -> transform(block.texts, (text, i) -> named_struct(
    'lead', IF(i = 0, {_OPENING_MARKER_EXPR}, '{MORE}'),
    'text', {_escape("text")},
    'tail', IF(i = size(block.texts) - 1, {_role_marker("block.role", 1, literal(OTHER_END))}, ''),
    'is_learned', block.role = '{LOSS_ROLE}'))))"""

_TEXT_EXPR = f"concat_ws('', '{BEGIN}', transform(pieces, piece -> concat(piece.lead, piece.text, piece.tail)))"
_LOSS_SPANS_EXPR = f"""aggregate(
    pieces,
    named_struct('at', {len(BEGIN)}, 'spans', CAST(array() AS array<struct<start: int, length: int>>)),
    (done, piece) -> named_struct(
        'at', done.at + length(piece.lead) + length(piece.text) + length(piece.tail),
        'spans', IF(
            piece.is_learned,
            array_append(done.spans, named_struct('start', done.at + length(piece.lead), 'length', length(piece.text))),
            done.spans)),
    done -> done.spans)"""


def format_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`) as `conv_id`, `part`, `n_parts`, `text` and `loss_spans`.

    Each loss span holds the zero-based `start` and the `length`, in code points, of an assistant text. Conversations
    are split into parts of at most `turns_per_part` turns, numbered from 0, so that no task has to hold an entire
    oversized conversation in memory.

    A null text or role is treated as empty. Turns are ordered by `turn` (nulls last), then role, then text. Gaps in
    the numbering are ignored. Duplicate rows are kept as separate turns. Rows with a null `conv_id` form one
    conversation.
    """
    order_cols = F.col("turn").isNull().alias("is_unnumbered"), F.col("turn").cast(
        "long"
    ).alias("turn")
    normalized = turns.select(
        "conv_id",
        *order_cols,
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    return (
        _with_parts(normalized, turns_per_part)
        .groupBy(*_PART_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"))
        .selectExpr(*_PART_KEYS, f"{_MERGED_BLOCKS_EXPR} AS blocks")
        .selectExpr(*_PART_KEYS, f"{_PIECES_EXPR} AS pieces")
        .selectExpr(
            *_PART_KEYS, f"{_TEXT_EXPR} AS text", f"{_LOSS_SPANS_EXPR} AS loss_spans"
        )
    )


def _with_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part` and `n_parts`. Only turns of long conversations are ranked, range-partitioned across tasks."""
    single_part = df.selectExpr("*", "0L AS part", "1L AS n_parts")
    turn_counts = aggregate(df, ["conv_id"], "count(*) AS n_turns")
    long_ids = stage_result(
        turn_counts.filter(f"n_turns > {turns_per_part}").selectExpr(
            "conv_id AS long_id"
        )
    )
    if long_ids.isEmpty():
        return single_part
    join_condition = F.expr("conv_id <=> long_id")
    with workspace(df.sparkSession) as work:
        long_conv_turns = df.join(long_ids, join_condition, "left_semi").withColumn(
            "tie", F.monotonically_increasing_id()
        )
        ranked = with_row_number(
            work.stage(long_conv_turns), "place", ["conv_id", *_TURN_ORDER, "tie"]
        )
    conv_stats = aggregate(
        ranked,
        ["conv_id"],
        "min(place) AS first",
        f"ceil(count(*) / {turns_per_part}) AS n_parts",
    )
    joined = ranked.join(
        stage_result(conv_stats.withColumnRenamed("conv_id", "long_id")), join_condition
    )
    multi_part = joined.selectExpr(
        *df.columns, f"(place - first) DIV {turns_per_part} AS part", "n_parts"
    )
    return single_part.join(long_ids, join_condition, "left_anti").unionByName(
        multi_part
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Add unescaped `turns` (`role`, `text`) and `loss_text` columns, parsed from `text` and `loss_spans` only."""
    closing_pattern = "|".join(
        map(re.escape, [*(closing for _, closing in ROLE_MARKERS.values()), OTHER_END])
    )
    opening_pattern = "|".join(
        map(re.escape, [*(opening for opening, _ in ROLE_MARKERS.values()), OTHER_TEXT])
    )
    role_cases = " ".join(
        f"WHEN startswith(block, '{pair[0]}') THEN '{role}'"
        for role, pair in ROLE_MARKERS.items()
    )
    other_role_expr = _unescape(
        f"substring(substring_index(block, '{OTHER_TEXT}', 1), {len(OTHER_ROLE) + 1})"
    )
    turns = f"""flatten(transform(
        array_remove(split(substring(text, {len(BEGIN) + 1}), {literal(closing_pattern)}), ''),
        block -> transform(
            split(split(block, {literal(opening_pattern)}, 2)[1], {literal(re.escape(MORE))}),
            said -> named_struct('role', CASE {role_cases} ELSE {other_role_expr} END, 'text', {_unescape("said")}))))"""
    span_text_expr = _unescape("substring(text, span.start + 1, span.length)")
    loss_text = f"concat_ws('', transform(loss_spans, span -> {span_text_expr}))"
    return flatten_struct(
        formatted, F.expr(f"named_struct('turns', {turns}, 'loss_text', {loss_text})")
    )
