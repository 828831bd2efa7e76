"""Tests for license signatures, keyword prefilters and match suppression. The notices are synthetic."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridload.llm import queries
from gridload.llm.licenses import Signature, builtin_signatures, scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_numbered_documents_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.plans import get_physical_plan

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def test_keyword_prefilter_has_no_false_negatives():
    assert len(builtin_signatures()) > 200
    for signature in builtin_signatures():

        @settings(
            max_examples=12,
            deadline=None,
            derandomize=True,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(signature.pattern, fullmatch=True), st.just(signature))
        def assert_contains_keywords(match, rule):
            assert set(rule.keywords) <= set(match.split())

        assert_contains_keywords()


def test_base_phrases_in_edge_case_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC BY",
        "...cc--by, cc cc by by; acc by, cc bye. ALL\nRIGHTS_RESERVED",
        "general public licenses, GENERAL PUBLİC LICENSE, cc\N{NO-BREAK SPACE}by",
        f"{generate_prose(1, 100_000)} general public license "
        + "all rights reserved. " * 20_000,
    ]
    result_df = scan_licenses(make_numbered_documents_df(spark, texts)).selectExpr(
        *BASE_COLUMNS[:-1], "array_join(base_labels, ',')"
    )
    assert collect_by_id(result_df) == {
        doc_id: brute_force.match_base_phrases(text)
        for doc_id, text in enumerate(texts)
    }


def test_sample_matches_brute_force_without_python_udfs(spark, data_dir):
    result_df = queries.get_license_labels(spark, str(data_dir / "sf0.01"))
    texts = read_sample_rows(data_dir, "documents", "doc_id", "text", scale="sf0.01")
    assert collect_by_id(result_df, *BASE_COLUMNS) == {
        doc_id: brute_force.match_base_phrases(text) for doc_id, text in texts
    }
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", get_physical_plan(result_df)
    )


def test_keeps_most_specific_detection(spark):
    cases = {
        "Nothing to see in this license plate.": ([], 0.0),
        "Licensed under CC BY-NC-SA 4.0.": (["cc-by", "cc-by-nc-sa"], 0.8),
        "See the GNU Lesser General Public License, version 2.1.": (
            ["gpl", "lgpl-2.1"],
            0.8,
        ),
        "SPDX-License-Identifier: GPL-2.0-or-later": (["gpl-2.0-or-later"], 1.0),
        "Apache License, Version 2.0, or the MIT licence.": (
            ["apache-2.0", "mit"],
            0.8,
        ),
        "It is not licensed under the MIT License, but under the GPL.": (["gpl"], 0.5),
        "© 2031 Exemple. Tous droits réservés.": (["copyright", "reserved"], 0.95),
    }
    result_df = scan_licenses(make_numbered_documents_df(spark, list(cases)))
    assert collect_by_id(result_df, "doc_id", "labels", "score") == dict(
        enumerate(cases.values())
    )


def test_resolves_overlaps_by_priority_then_length_then_rule_order(spark):
    rules = [
        Signature("name", "long", ["b"], "a b c"),
        Signature("name", "tied", ["b"], "a b c"),
        Signature("name", "inner", ["b"], "b c"),
        Signature("name", "crossing", ["d"], "c d"),
        Signature("tag", "urgent", ["x"], "c x|x a"),
    ]
    detections = collect_by_id(
        scan_licenses(
            make_numbered_documents_df(spark, ["a b c d b c", "a b c x", "x a b c"]),
            rules,
        ),
        "doc_id",
        "detections",
    )
    assert detections[0] == [(0, 3, "long"), (2, 4, "crossing"), (4, 6, "inner")]
    assert (detections[1], detections[2]) == ([(2, 4, "urgent")], [(0, 2, "urgent")])


def test_deduplicates_rows_and_handles_conflicting_columns(spark):
    rows = [(1, "cc by"), (1, "cc by"), (1, "x cc by cc by"), (None, "cc by")]
    result_rows = scan_licenses(
        with_conflicting_columns(
            make_documents_df(spark, rows), "words", "label", "rule"
        )
    ).collect()
    assert sorted(
        (row.doc_id or 0, row.n_base, row.last_word) for row in result_rows
    ) == [(0, 1, 0), (1, 1, 0), (1, 2, 3)]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
