"""Tests for approximate results: model accuracy and sketch error bounds."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from statistics import median

import pytest

from gridload.functions.dates import previous_billing_months
from gridload.functions.frames import aggregate, with_columns
from gridload.plans import estimates, profiles, rating, seasonal
from gridload.sources.source import Source
from tests.builders import (
    TODAY,
    account,
    bill,
    make_df,
    collect_as_dict,
    make_meter,
    make_premise,
    collect_sorted_rows,
    make_source,
    make_tariff,
)
from tests.dirty_source import DirtySource

MONTHS = previous_billing_months(TODAY, 12)
NUM_HOUSEHOLDS = 40


@pytest.fixture(scope="module")
def sample(spark, data_dir) -> Source:
    return Source.parquet(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module", params=["sample", "dirty"])
def source(request, spark, sample) -> Source:
    return (
        sample
        if request.param == "sample"
        else make_source(spark, **DirtySource(4).tables())
    )


def generate_household_bills() -> dict[str, dict]:
    """Generate a year of bills keyed by id, `<household>/<month>`. Households alternate summer and winter peaks."""
    rng, bills = random.Random(1), {}
    for household in range(NUM_HOUSEHOLDS):
        for month in MONTHS:
            seasonality = (0.4 if household % 2 else -0.2) * math.cos(
                2 * math.pi * int(month[5:]) / 12
            )
            kwh = (300 + 20 * household) * math.exp(seasonality + rng.gauss(0, 0.03))
            service_ids = {"premise_id": f"P{household}", "meter_id": f"M{household}"}
            bills[f"{household}/{month}"] = bill(
                f"{household}/{month}",
                f"A{household}",
                month,
                kwh_usage=f"{kwh:.3f}",
                **service_ids,
            )
    return bills


def test_model_outperforms_premise_mean_on_holdout_month(sample, scratch):
    backtest_df = seasonal.backtest(sample.latest("monthly_usage"), MONTHS, scratch)
    error_exprs = (
        f"median(abs({column} - actual_kwh) / actual_kwh) AS {column}"
        for column in ("estimated_kwh", "baseline_kwh")
    )
    ((model_error, baseline_error),) = collect_sorted_rows(backtest_df, *error_exprs)
    assert model_error < baseline_error


def test_holdout_month_does_not_leak_into_estimates(source, scratch):
    usage_df = source.latest("monthly_usage")
    altered_df = with_columns(
        usage_df,
        {
            "kwh_usage": f"IF(billing_month = '{MONTHS[-1]}' AND kwh_usage > 0, 1, kwh_usage)"
        },
    )
    original_estimates, altered_estimates = (
        collect_as_dict(
            seasonal.backtest(df, MONTHS, scratch), "usage_id", "estimated_kwh"
        )
        for df in (usage_df, altered_df)
    )
    assert original_estimates == pytest.approx(altered_estimates)
    assert original_estimates and all(
        0 <= estimate < math.inf for estimate in original_estimates.values()
    )


def test_flags_only_injected_anomalies_with_their_causes(spark, scratch):
    anomalies = {
        "1/2025-08": (10, "MISPLACED_DECIMAL"),
        "2/2026-01": (1 / 40, "MULTIPLIER_OMITTED"),
        "3/2026-03": (4.5, "SPIKE"),
        "4/2025-11": (0.25, "DROP"),
        **dict.fromkeys(
            ["7/2025-09", "8/2025-12", "9/2026-04", "10/2025-06", "10/2026-02"],
            (2.7, "SPIKE"),
        ),
    }
    bills = generate_household_bills()
    for usage_id, (factor, _) in anomalies.items():
        bills[usage_id][
            "kwh_usage"
        ] = f"{float(bills[usage_id]['kwh_usage']) * factor:.3f}"
    bills["5/2025-07"]["kwh_usage"], bills["6/2025-07"]["kwh_usage"] = "0", "-9000"

    usage_df = make_df(spark, "monthly_usage", bills.values())
    meters_df = make_df(spark, "meter", [make_meter("M2", multiplier="40")])
    flagged = collect_as_dict(
        estimates.implausible_reads(usage_df, meters_df, scratch),
        "usage_id",
        "likely_cause",
    )
    assert flagged == {usage_id: cause for usage_id, (_, cause) in anomalies.items()}


def test_scores_every_bill_and_falls_back_to_peer_group_for_new_premises(
    spark, scratch
):
    new_premise = {"premise_id": "new"}
    edge_cases = [
        bill("first", **new_premise),
        bill("second", billing_month="2026-05", kwh_usage="500000", **new_premise),
        bill("no month", billing_month="soon", premise_id="P1"),
        bill(
            "rare tariff", premise_id="other", rate_plan="RARE", read_type="ESTIMATED"
        ),
    ]
    usage_df = make_df(
        spark, "monthly_usage", [*generate_household_bills().values(), *edge_cases]
    )
    scored_df = estimates.score_reads(usage_df, scratch).dropna(
        subset=["excess", "deviation"]
    )
    basis_by_id = collect_as_dict(scored_df, "usage_id", "basis")
    assert len(basis_by_id) == usage_df.count()
    assert [basis_by_id[row["usage_id"]] for row in edge_cases] == [
        "RATE_PLAN",
        "RATE_PLAN",
        "PREMISE",
        "ALL_BILLS",
    ]
    assert collect_sorted_rows(
        estimates.implausible_reads(usage_df, make_df(spark, "meter", []), scratch),
        "usage_id",
    ) == [("second",)]


def test_flagged_bills_are_unique_and_meet_anomaly_threshold(source, scratch):
    flagged_df = estimates.implausible_reads(
        source.latest("monthly_usage"), source.latest("meter"), scratch
    )
    factors = collect_as_dict(flagged_df, "usage_id", "times_expected").values()
    assert factors and not any(
        1 / estimates.MIN_ANOMALY_FACTOR < factor < estimates.MIN_ANOMALY_FACTOR
        for factor in factors
    )


def test_missing_bill_estimates_are_complete_and_accurate_on_demand_tariff(
    spark, scratch
):
    bills = generate_household_bills()
    tariffs = [
        make_tariff(
            1, "HOME", {"fixed": 8.5, "energy": 0.115, "demand": 12, "tax": 0.08}
        )
    ]
    for row in bills.values():
        row["peak_demand_kw"] = (
            f"{float(row['kwh_usage']) / (100 + 10 * int(row['premise_id'][1:])):.3f}"
        )
    holdout_bills = {
        f"A{household}": bills.pop(f"{household}/{MONTHS[household % 12]}")
        for household in range(NUM_HOUSEHOLDS)
    }
    accounts = [
        *map(account, [*holdout_bills, "never billed"]),
        account("unheard of", rate_class="OTHER"),
    ]
    tables = {
        "energy_account": accounts,
        "premise": [make_premise("vacant", "never billed")],
        "code_value": tariffs,
    }
    source = make_source(spark, monthly_usage=list(bills.values()), **tables)
    estimated_bills = estimates.estimate_missing_bills(
        source, MONTHS, TODAY, scratch
    ).collect()

    holdout_estimates = [
        row for row in estimated_bills if row.energy_account_id in holdout_bills
    ]
    assert len(holdout_estimates) == NUM_HOUSEHOLDS and len(
        estimated_bills
    ) == NUM_HOUSEHOLDS + 2 * len(MONTHS)
    assert {
        (row.premise_id, row.basis)
        for row in estimated_bills
        if row not in holdout_estimates
    } == {
        ("vacant", "RATE_CLASS"),
        (None, "ALL_BILLS"),
    }
    assert all(row.estimated_billed > 20 for row in estimated_bills)
    rated_df = rating.apply_rating(
        make_df(spark, "monthly_usage", holdout_bills.values()),
        source.rows("code_value"),
    )
    for estimate_column, actual_column in (
        ("estimated_kwh", "kwh_usage"),
        ("estimated_billed", "calc_total_billed"),
    ):
        actual = collect_as_dict(rated_df, "energy_account_id", actual_column)
        assert (
            median(
                abs(row[estimate_column] / actual[row.energy_account_id] - 1)
                for row in holdout_estimates
            )
            < 0.08
        )


def test_approx_distinct_counts_are_within_five_percent(source):
    usage_df = source.rows("monthly_usage")
    count_exprs = [
        "count(*)",
        *(
            f"count(DISTINCT {column})"
            for column in ("usage_id", "energy_account_id", "meter_id")
        ),
    ]
    exact_rows = [
        (None, *collect_sorted_rows(usage_df, *count_exprs)[0]),
        *collect_sorted_rows(aggregate(usage_df, ["billing_month"], *count_exprs)),
    ]
    for approx_row, exact_row in zip(
        collect_sorted_rows(profiles.approx_distinct_by_month(usage_df)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_approx_quantiles_are_group_values_within_rank_error(source):
    usage_df = source.latest("monthly_usage")
    kwh_by_group = {}
    for rate_plan, month, kwh in collect_sorted_rows(
        usage_df.filter("kwh_usage >= 0"), "rate_plan", "billing_month", "kwh_usage"
    ):
        kwh_by_group.setdefault((rate_plan, month), []).append(kwh)
    result = collect_sorted_rows(profiles.compute_usage_quantiles(usage_df))
    assert len(result) == len(kwh_by_group)
    for rate_plan, month, n_bills, *approx_quantiles in result:
        values = kwh_by_group[rate_plan, month]
        for quantile, estimate in zip((0.01, 0.5, 0.99), approx_quantiles, strict=True):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * n_bills) <= 0.002 * n_bills + 1 for rank in ranks
            )
