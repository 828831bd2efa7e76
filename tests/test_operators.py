"""Tests for ranking, joins, merges, rules, cursors, mappings and connected components against plain Python results."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from gridload.operators import cursors, joins, merge, ranking, rules
from gridload.operators.components import connected_components
from gridload.operators.cursors import Cursor
from gridload.operators.mapping import ColumnMapping, apply_mapping
from gridload.session import create_local_df
from tests.builders import utc_timestamp, collect_as_dict, collect_sorted_rows

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_latest_per_key_ranks_null_lowest_and_removes_duplicates(spark):
    rows = [
        ("a", None, 1),
        ("a", 5, 2),
        ("a", 5, 2),
        ("a", 3, 3),
        ("b", None, 4),
        ("b", None, 4),
        (None, 1, 5),
    ]
    latest_df = ranking.get_latest_per_key(
        create_local_df(spark, rows, "k string, version int, v int"), ["k"], ["version"]
    )
    assert collect_sorted_rows(latest_df, "v") == [(2,), (4,), (5,)]


def test_flag_first_marks_one_eligible_row_per_key(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", None, f"k{n % 90}"]),
            rng.randrange(9),
            rng.choice([True, True, False, None]),
        )
        for n in range(9000)
    ]
    df = create_local_df(
        spark, rows, "id int, k string, rank int, ok boolean"
    ).repartition(5)
    first_id_by_key = {}
    for row_id, key, _, _ in sorted(
        (row for row in rows if row[3]), key=lambda row: (row[2], row[0])
    ):
        first_id_by_key.setdefault(key, row_id)
    flags = collect_as_dict(
        ranking.flag_first_per_key(df, "first", ["k"], ["rank", "id"], "id", "ok"),
        "id",
        "first",
    )
    assert flags == {n: n in first_id_by_key.values() for n in range(9000)}


@pytest.mark.parametrize("ascending", [True, False])
def test_with_row_number_is_contiguous_across_partitions(
    spark, with_settings, ascending
):
    rows = [(0 if n % 3 else n % 7, f"id{n}") for n in range(3000)]
    df = create_local_df(spark, rows, "ts int, id string").repartition(4)
    with with_settings(NO_COALESCE_CONFIG):
        numbered_df = ranking.with_row_number(
            df, "n", ["ts", "id"], start=10, ascending=ascending
        )
        assert numbered_df.rdd.getNumPartitions() > 1
        assert [tuple(row) for row in numbered_df.collect()] == [
            (*row, n) for n, row in enumerate(sorted(rows, reverse=not ascending), 10)
        ]


def test_with_row_number_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            ranking.with_row_number(
                create_local_df(spark, [], "id string"), "n", ["id"]
            )
        )
        == []
    )


def test_key_joins_ignore_duplicate_parents_and_never_match_null(spark):
    child_df = create_local_df(
        spark, [(1, "a"), (2, "a"), (3, "a "), (4, None)], "n int, k string"
    )
    parent_df = create_local_df(spark, [("a",), ("a",), ("z",), (None,)], "k string")
    assert collect_sorted_rows(joins.filter_by_keys(child_df, parent_df, "k"), "n") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        joins.get_orphan_rows(child_df, parent_df, "k"), "n"
    ) == [(3,), (4,)]
    assert collect_as_dict(
        joins.with_parent_flag(child_df, parent_df, "k", "known"), "n", "known"
    ) == {1: True, 2: True, 3: False, 4: False}
    assert collect_as_dict(
        joins.with_child_counts(parent_df.distinct(), child_df, "k", "n"), "k", "n"
    ) == {"a": 2, "z": 0, None: 0}


def test_upsert_overwrites_with_null_and_preserves_insert_only_and_omitted_columns(
    spark,
):
    existing_df = create_local_df(
        spark,
        [
            (1, "old", "born", "kept"),
            (2, "old", None, "kept"),
            (3, "old", "born", "kept"),
        ],
        "id int, v string, created string, other string",
    )
    changes_df = create_local_df(
        spark,
        [(1, None, "now"), (2, "new", "now"), (4, "new", "now")],
        "id int, v string, created string",
    )
    assert collect_sorted_rows(
        merge.upsert(existing_df, changes_df, ["id"], ["created"])
    ) == [
        (1, None, "born", "kept"),
        (2, "new", None, "kept"),
        (3, "old", "born", "kept"),
        (4, "new", "now", None),
    ]


@pytest.mark.parametrize(
    ("update_if", "updated"),
    [
        ("newer", {"later", "dated"}),
        ("different", {"later", "dated", "earlier", "undated"}),
    ],
)
def test_classify_changes_compares_versions_with_null_lowest(spark, update_if, updated):
    versions = {
        "later": (1, 2),
        "tied": (1, 1),
        "earlier": (2, 1),
        "dated": (None, 1),
        "undated": (1, None),
        "both": (None, None),
    }
    existing_df = create_local_df(
        spark,
        [(name, old) for name, (old, _) in versions.items()],
        "id string, version int",
    )
    changes_df = create_local_df(
        spark,
        [("new", None), *((name, new) for name, (_, new) in versions.items())],
        "id string, version int",
    )
    assert collect_as_dict(
        merge.classify_changes(changes_df, existing_df, ["id"], ["version"], update_if),
        "id",
        "action",
    ) == {
        "new": "INSERTED",
        **{name: "UPDATED" if name in updated else "SKIPPED" for name in versions},
    }


def test_fill_nulls_adds_missing_column_or_fills_only_nulls(spark):
    df = create_local_df(spark, [(1, 5), (2, None)], "id int, v int")
    assert collect_sorted_rows(
        merge.fill_nulls(merge.fill_nulls(df, "v", "0"), "w", "id * 2")
    ) == [(1, 5, 2), (2, 0, 4)]


def test_first_failure_is_not_overwritten_by_later_rules(spark):
    df = create_local_df(spark, [(-1,), (0,), (1,), (None,)], "v int")
    first_pass_df = rules.first_failure(
        df, [rules.Rule("NEGATIVE", "v < 0", "below zero")]
    )
    validated_df = rules.first_failure(
        first_pass_df, [rules.Rule("SMALL", "v < 1", "below one")]
    )
    assert collect_sorted_rows(validated_df) == [
        (None, None, None),
        (-1, "NEGATIVE", "below zero"),
        (0, "SMALL", "below one"),
        (1, None, None),
    ]


def test_apply_all_rules_sets_defaults_only_on_accepted_rows(spark):
    validation_rules = [
        rules.Rule("B", "v <= 0", "", rules.Action.DEFAULT, {"v": "1"}),
        rules.Rule("A", "name = ''", ""),
    ]
    df = create_local_df(
        spark,
        [(1, "x", Decimal("-2.5")), (2, "", Decimal("-2.5")), (3, None, None)],
        "id int, name string, v decimal(4,1)",
    )
    validated_df = rules.apply_all_rules(df, validation_rules)
    assert validated_df.schema["v"].dataType == df.schema["v"].dataType
    assert collect_sorted_rows(
        validated_df, "id", "v", "violations.error_code", "is_rejected"
    ) == [
        (1, 1, ["B"], False),
        (2, Decimal("-2.5"), ["A", "B"], True),
        (3, None, [], False),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], None),
        ([("A", None)], None),
        (
            [
                ("ID-1", utc_timestamp(2)),
                ("ID-9", utc_timestamp(2)),
                ("ID-3", utc_timestamp(2)),
                ("ZZZ", None),
            ],
            Cursor(utc_timestamp(2), "ID-9"),
        ),
        (
            [("ZZZ", utc_timestamp(1)), ("AAA", utc_timestamp(2))],
            Cursor(utc_timestamp(2), "AAA"),
        ),
    ],
)
def test_high_watermark(spark, rows, expected):
    assert cursors.get_high_watermark(
        create_local_df(spark, rows, "id string, ts timestamp"), "ts", "id"
    ) == (expected, len(rows))


def test_only_rows_after_cursor_are_extracted(spark):
    rows = [
        ("C100", utc_timestamp(2)),
        ("C200", utc_timestamp(2)),
        ("C099", utc_timestamp(2)),
        ("A", utc_timestamp(3)),
        ("Z", utc_timestamp(1)),
        ("Z", None),
    ]
    extracted_df = cursors.filter_after_cursor(
        create_local_df(spark, rows, "id string, ts timestamp"),
        Cursor(utc_timestamp(2), "C100"),
        "ts",
        "id",
    )
    assert collect_sorted_rows(extracted_df, "id") == [("A",), ("C200",)]


def test_pagination_resumes_within_tied_timestamps(spark):
    df = create_local_df(
        spark,
        [(f"U{n}", utc_timestamp(1 + n % 2)) for n in range(10)],
        "id string, ts timestamp",
    )
    cursor, pages = Cursor(), []
    while cursor:
        page_df = cursors.get_next_page(df, cursor, "ts", "id", 4)
        pages.append([row.id for row in page_df.collect()])
        cursor, _ = cursors.get_high_watermark(page_df, "ts", "id")
    assert pages == [
        ["U0", "U2", "U4", "U6"],
        ["U8", "U1", "U3", "U5"],
        ["U7", "U9"],
        [],
    ]


def test_apply_mapping_supports_arbitrary_schema(spark):
    rows = [
        (1, " y", " Mixed ", Decimal("0.125"), "12"),
        (2, "N", None, Decimal("0.135"), "x"),
        (3, None, "", None, None),
    ]
    df = create_local_df(
        spark,
        rows,
        "id int, `yes no` string, word string, amount decimal(6,3), digits string",
    )
    mappings = [
        ColumnMapping("id"),
        ColumnMapping("flag", source="yes no", as_flag=True),
        ColumnMapping("word", case="upper", default="NONE"),
        ColumnMapping("amount", scale=2),
        ColumnMapping("number", source="digits", type="int"),
    ]
    assert collect_sorted_rows(apply_mapping(df, mappings)) == [
        (1, 1, "MIXED", Decimal("0.12"), 12),
        (2, 0, "NONE", Decimal("0.14"), None),
        (3, 0, "", None, None),
    ]


def test_connected_components_match_union_find(spark, scratch):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 2000), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(2000, 2300)),
        (7, 7),
        (8, None),
    ]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(180)] * 2

    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parent:
            node = parent[node]
        return node

    for src, dst in edges:
        if dst is not None and find_root(src) != find_root(dst):
            low, high = sorted((find_root(src), find_root(dst)))
            parent[high] = low

    components_df = connected_components(
        create_local_df(spark, edges, "a int, b int"), scratch
    )
    assert collect_as_dict(components_df, "node", "root") == {
        node: find_root(node) for node in parent
    }
