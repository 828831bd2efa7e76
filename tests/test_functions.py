"""Tests for the SQL expression helpers."""

from __future__ import annotations

import hashlib
import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from gridload.functions import dates, decimals, sql, text
from gridload.session import create_local_df
from tests.builders import collect_as_dict, collect_sorted_rows


def evaluate_expression(
    spark, expression: str, values, data_type: str = "string"
) -> dict:
    """Evaluate the expression for each value of column `v` and return the results keyed by input."""
    return collect_as_dict(
        create_local_df(spark, [(value,) for value in values], f"v {data_type}"),
        "v",
        expression,
    )


def test_literals_round_trip(spark):
    values = [
        "it's",
        "a\\b\\",
        "${env:HOME}",
        'line\n"two"',
        "",
        7,
        True,
        Decimal("0.10"),
        None,
        date(2026, 6, 1),
    ]
    values.append(datetime(2026, 3, 8, 2, 30, 0, 1, tzinfo=UTC))
    assert collect_sorted_rows(
        spark.range(1),
        *(f"{sql.literal(value)} AS c{n}" for n, value in enumerate(values)),
    ) == [tuple(values)]


def test_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        sql.literal(datetime(2026, 6, 1))


def test_is_null_or_not_in_handles_null_and_empty_list(spark):
    assert evaluate_expression(
        spark, sql.is_null_or_not_in("v", ["A"]), ["A", "a", None]
    ) == {"A": False, "a": True, None: True}
    assert evaluate_expression(spark, sql.is_null_or_not_in("v", []), ["A"]) == {
        "A": True
    }


def test_any_blank_matches_whitespace_except_no_break_spaces(spark):
    expected = {
        None: True,
        "": True,
        " \t\r\n": True,
        "\N{IDEOGRAPHIC SPACE}\N{EM SPACE}": True,
        " a": False,
    }
    expected |= {
        "\N{NO-BREAK SPACE}": False,
        "\N{NARROW NO-BREAK SPACE}": False,
        "\N{FIGURE SPACE}": False,
    }
    assert evaluate_expression(spark, text.any_blank("v"), expected) == expected


def test_is_valid_month_requires_full_match(spark):
    expected = {
        "2026-05": True,
        "2026-05\n": False,
        "x2026-05": False,
        "2026-13": False,
        "2026-5": False,
    }
    assert evaluate_expression(spark, dates.is_valid_month("v"), expected) == expected


def test_title_case(spark):
    expected = {
        "JOHN PAUL": "John Paul",
        "SMITH-JONES": "Smith-Jones",
        " o'NEIL ": "O'neil",
        "a- b--c": "A- B--C",
        "éva\tmay": "Éva\tmay",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, text.title_case("v"), expected) == expected


def test_truncate_text_counts_characters_and_appends_ellipsis(spark):
    assert evaluate_expression(
        spark, text.truncate_text("v", 5), ["ééééé", "éééééé"]
    ) == {"ééééé": "ééééé", "éééééé": "éé..."}


def test_padded_id_does_not_truncate_long_numbers(spark):
    assert evaluate_expression(
        spark, text.padded_id("K", "v", 3), [7, 12345], "bigint"
    ) == {7: "K007", 12345: "K12345"}


def test_stable_hash_matches_md5_prefix(spark):
    expected = {
        value: int(hashlib.md5(f"{value}:salt".encode()).hexdigest()[:15], 16)
        for value in ("A1", "é", "")
    }
    assert (
        evaluate_expression(spark, text.stable_hash("v", "salt"), expected) == expected
    )


def test_ratio_rounds_exactly_once(spark):
    rng = random.Random(3)
    pairs = [
        (
            rng.randint(-(10**20) + 1, 10**20 - 1),
            rng.randint(1, 10 ** rng.randint(1, 19)),
        )
        for _ in range(300)
    ]
    # Exact rounding ties, and a value so close below a tie that Spark's own division would round it up to one.
    pairs += [
        (1, 2_000_000),
        (-1, 2_000_000),
        (1, -2_000_000),
        (10**13, 2 * 10**19 + 1),
        (5, 0),
    ]

    def compute_expected_ratio(numerator: int, denominator: int) -> Decimal | None:
        if denominator == 0:
            return None
        quotient = Fraction(numerator, denominator)
        return Decimal(
            f"{'-' if quotient < 0 else ''}{math.floor(abs(quotient) * 10**6 + Fraction(1, 2))}E-6"
        )

    rows = [
        (n, Decimal(f"{numerator}E-6"), Decimal(f"{denominator}E-6"))
        for n, (numerator, denominator) in enumerate(pairs)
    ]
    df = create_local_df(spark, rows, "n int, a decimal(21,6), b decimal(20,6)")
    assert collect_as_dict(df, "n", decimals.ratio("a", "b", 6)) == {
        n: compute_expected_ratio(*pair) for n, pair in enumerate(pairs)
    }


def test_latest_timestamp_treats_null_as_epoch(spark):
    pre_epoch = datetime(1960, 1, 1, tzinfo=UTC)
    recent = datetime(2026, 1, 1, tzinfo=UTC)
    rows = [
        (1, pre_epoch, pre_epoch),
        (2, pre_epoch, None),
        (3, None, recent),
        (4, None, None),
    ]
    df = create_local_df(spark, rows, "n int, a timestamp, b timestamp")
    assert collect_as_dict(df, "n", dates.latest_timestamp("a", "b")) == {
        1: pre_epoch,
        2: dates.EPOCH,
        3: recent,
        4: dates.EPOCH,
    }


def test_previous_billing_months_cross_year_boundary():
    assert dates.previous_billing_months(date(2026, 2, 28), 3) == [
        "2025-11",
        "2025-12",
        "2026-01",
    ]
    assert dates.previous_month(date(2026, 1, 1)) == "2025-12"
