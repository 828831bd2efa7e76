"""Tests for detecting overlaps, duplicate start dates and gaps between periods."""

from __future__ import annotations

import re
from datetime import date

from gridload.operators.periods import find_gaps_and_overlaps
from gridload.plans import audits
from gridload.session import create_local_df
from tests.builders import TODAY, collect_as_dict, make_meter, make_source
from tests.plans import get_physical_plan


def test_period_is_compared_with_all_earlier_periods_of_same_parent(spark):
    periods = {
        "long": ("a", 1, 20),
        "inside": ("a", 3, 4),
        "still inside": ("a", 20, 20),
        "follows": ("a", 21, 22),
        "backwards": ("a", 24, 23),
        "late": ("a", 24, None),
        "after an open one": ("a", 31, 31),
        "twin": ("", 1, 2),
        "other twin": ("", 1, None),
        "alone": ("b", 3, 4),
    }
    rows = [
        (name, parent, date(2026, 5, first_day), last_day and date(2026, 5, last_day))
        for name, (parent, first_day, last_day) in periods.items()
    ]
    periods_df = create_local_df(
        spark, rows, "name string, parent string, first_day date, last_day date"
    )
    assert collect_as_dict(
        find_gaps_and_overlaps(periods_df, ["parent"]), "name", "finding"
    ) == {
        "inside": "OVERLAP",
        "still inside": "OVERLAP",
        "backwards": "NO_DAYS",
        "late": "GAP",
        "after an open one": "OVERLAP",
        "twin": "SAME_START",
        "other twin": "SAME_START",
    }


def test_same_day_meter_swap_is_not_a_conflict(spark):
    meters = [
        make_meter("M1", "P1", removal_date=TODAY),
        make_meter("M2", "P1", install_date=TODAY),
        make_meter("M3", "P2"),
        make_meter("M4", "P2", install_date=TODAY),
    ]
    conflicts_df = audits.find_period_conflicts(make_source(spark, meter=meters))
    assert collect_as_dict(conflicts_df, "record_id", "finding") == {"M4": "OVERLAP"}


def test_skewed_parent_key_shuffles_one_row_per_task_and_day(spark):
    day_expr = "date_add(DATE '2026-05-01', int(id % 10))"
    periods_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "string(id DIV 20000) AS parent", f"{day_expr} AS first_day"
    )
    findings_df = find_gaps_and_overlaps(
        periods_df.selectExpr("*", "first_day AS last_day"), ["parent"]
    )
    assert len(findings_df.collect()) == 20_000
    assert (
        max(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage .*rowCount=([\d.E+]+)",
                    get_physical_plan(findings_df),
                ),
            )
        )
        == 40
    )
