"""Tests that loads stay correct and shuffle few rows when the key set is too large to broadcast."""

from __future__ import annotations

import pytest

from gridload.jobs import all_entities, loads, posted_usage, reconcile, retry
from gridload.jobs.runs import MONTHLY
from gridload.operators import bloom, merge
from gridload.plans import constraints, integrity, validation
from gridload.session import create_local_df
from gridload.sources.schemas import columns
from gridload.sources.source import Source
from gridload.targets import tables
from tests.builders import (
    CODES,
    account,
    utc_timestamp,
    bill,
    customer,
    collect_sorted_rows,
    write_source,
)
from tests.plans import count_shuffled_rows
from tests.scenario import run

ACCOUNTS = 1000
MONTHS = ("2026-01", "2026-02", "2026-03", "2026-04")
NUM_VALID_BILLS = ACCOUNTS * len(MONTHS)
NUM_EDGE_CASES = 20

AMOUNTS_TABLE = tables.Table(
    "amounts", ("id",), columns("id, billing_month, amount int"), (), tables.BY_MONTH
)


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(with_settings):
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> Source:
    """Build a source of valid bills plus `NUM_EDGE_CASES` each of corrections, account-month duplicates and orphans."""
    bills = [
        bill(f"U{n}-{month}", f"A{n}", month, kwh_usage=str(n))
        for n in range(ACCOUNTS)
        for month in MONTHS
    ]
    for n in range(NUM_EDGE_CASES):
        bills += [
            bill(
                f"U{n}-2026-01",
                f"A{n}",
                "2026-05",
                kwh_usage=str(n),
                total_billed=None,
                updated_at=utc_timestamp(20),
            ),
            bill(f"second{n}", f"A{n}", "2026-02", updated_at=utc_timestamp(2)),
            bill(f"stray{n}", f"unknown{n}"),
        ]
    parents = {
        "utility_customer": [customer()],
        "energy_account": [account(f"A{n}") for n in range(ACCOUNTS)],
    }
    rows = {"code_value": CODES, "monthly_usage": bills, **parents}
    return Source.parquet(spark, write_source(tmp_path_factory.mktemp("source"), rows))


@pytest.fixture
def shuffles_of(spark, monkeypatch):
    """Return a function that starts recording, per staged or written DataFrame, how many shuffled rows carry a column."""
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def start_recording(column: str) -> list[float]:
        counts = []

        def spy_write(df):
            counts.append(count_shuffled_rows(df, column))
            return original_write(df)

        monkeypatch.setattr(df_class, "write", property(spy_write))
        return counts

    return start_recording


def make_amounts_df(spark, num_rows: int, amount: int):
    return spark.range(0, num_rows, 1, 1).selectExpr(
        "md5(string(id)) AS id",
        "'2026-0' || (1 + id % 4) AS billing_month",
        f"{amount} AS amount",
    )


@pytest.mark.parametrize("words", [bloom.WORDS, 1], ids=["roomy", "overfull"])
def test_bloom_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(bloom, "WORDS", words)
    df = spark.range(1030).selectExpr("id", "nullif(id % 1000, 0) AS key")
    keys_df = df.filter("id >= 1000").select("key")
    for unmatched_df, candidates_df in (
        bloom.split(df, keys_df),
        bloom.split_duplicate_candidates(df, ["key"], df),
    ):
        assert collect_sorted_rows(
            unmatched_df.union(candidates_df)
        ) == collect_sorted_rows(df)
        assert (
            unmatched_df.filter("key IS NULL OR key < 30").count()
            == 0
            < unmatched_df.count()
        )


def test_upsert_does_not_shuffle_unchanged_rows(spark, target, scratch, shuffles_of):
    target.upsert(AMOUNTS_TABLE, make_amounts_df(spark, NUM_VALID_BILLS, 0))
    shuffle_counts = shuffles_of("amount")
    target.upsert(
        AMOUNTS_TABLE, scratch.stage(make_amounts_df(spark, NUM_EDGE_CASES, 1))
    )
    assert 0 < sum(shuffle_counts) < NUM_VALID_BILLS / 10
    assert collect_sorted_rows(
        target.read(AMOUNTS_TABLE), "count(*)", "sum(amount)"
    ) == [(NUM_VALID_BILLS, NUM_EDGE_CASES)]


def test_latest_where_does_not_shuffle_ids_from_other_months(source):
    january_df = source.latest_where("monthly_usage", "billing_month = '2026-01'")
    assert 0 < count_shuffled_rows(january_df, "usage_id") < 1.2 * ACCOUNTS
    assert january_df.count() == ACCOUNTS - NUM_EDGE_CASES


def test_overlay_matches_upsert(spark):
    existing_df = create_local_df(
        spark,
        [("a", 1, 1, "x"), ("b", 2, None, "y")],
        "id string, amount int, born int, note string",
    )
    changes_df = create_local_df(
        spark, [("b", None, 9), ("c", 3, 9)], "id string, amount int, born int"
    )
    for merge_fn in (merge.overlay, merge.upsert):
        merged_df = merge_fn(existing_df, changes_df, ["id"], ["born"])
        assert collect_sorted_rows(merged_df) == [
            ("a", 1, 1, "x"),
            ("b", None, None, "y"),
            ("c", 3, 9, None),
        ]


def test_backfill_shuffles_full_rows_once_to_merge_and_once_to_write(
    source, target, scratch, shuffles_of
):
    target.upsert(
        tables.POSTED_USAGE.without("rate_attributes"), source.latest("monthly_usage")
    )
    shuffle_counts = shuffles_of("(?:stored_)?read_type")
    num_bills = NUM_VALID_BILLS + 2 * NUM_EDGE_CASES
    posted_usage.backfill_usage(source.rows("code_value"), target, scratch)
    assert 0 < sum(shuffle_counts) < 2.1 * num_bills
    count_exprs = (
        f"count({name})"
        for name in ("*", "read_type", "total_billed", "rate_attributes")
    )
    assert collect_sorted_rows(target.read(tables.POSTED_USAGE), *count_exprs) == [
        (num_bills,) * 4
    ]


def test_retry_avoids_full_shuffle_of_source_and_target_bills(
    source, target, shuffles_of
):
    corrupted_df = source.rows("energy_account").replace("N-A99", "", "account_number")
    loads.initial_load(
        source.replacing({"energy_account": corrupted_df}), target, run(1)
    )
    shuffle_counts = shuffles_of("usage_id")
    *_, usage_step = retry.retry_rejects(source, target, run(2))
    assert 0 < max(shuffle_counts) < NUM_VALID_BILLS / 4
    assert (usage_step.counters.inserted, usage_step.counters.rejected) == (
        len(MONTHS),
        2 * NUM_EDGE_CASES,
    )
    assert target.read(tables.USAGE).count() == NUM_VALID_BILLS


def test_rejected_bills_are_excluded_without_extra_shuffle(source, target, shuffles_of):
    loads.daily_load(source, target, run(1))
    shuffle_counts = shuffles_of("read_type")
    (usage_step,) = loads.monthly_load(source, target, run(2))
    assert NUM_VALID_BILLS <= max(shuffle_counts) < 1.1 * NUM_VALID_BILLS
    assert (target.read(tables.USAGE).count(), usage_step.counters.rejected) == (
        NUM_VALID_BILLS,
        2 * NUM_EDGE_CASES,
    )


def test_balance_reconciliation_shuffles_only_rejected_bills(
    source, target, scratch, shuffles_of
):
    loads.daily_load(source, target, run(1))
    (usage_step,) = loads.monthly_load(
        source, target, run(2), loads.LoadOptions(balance=True, scratch=scratch)
    )
    opening_df = reconcile.stage_opening_totals(usage_step, target, scratch).limit(0)
    shuffle_counts = shuffles_of("usage_id")
    balance_df = reconcile.reconcile_month_balances(
        usage_step, opening_df, target, run(2), MONTHLY, scratch
    )
    assert 0 < sum(shuffle_counts) < NUM_VALID_BILLS / 10
    counts_df = balance_df.filter("measure = 'COUNT'")
    assert collect_sorted_rows(
        counts_df, "sum(rejected_value)", "sum(closing_value)"
    ) == [(2 * NUM_EDGE_CASES, NUM_VALID_BILLS)]


def test_uniqueness_check_shuffles_only_duplicate_keys(source, target):
    target.upsert(tables.USAGE, source.latest("monthly_usage"))
    uniqueness_checks = [
        check
        for check in integrity.CONSTRAINT_CHECKS
        if check.check_id == "UNIQUE-USAGE"
    ]
    findings_df = integrity.verify_target(target, uniqueness_checks)
    assert (
        0 < count_shuffled_rows(findings_df, "energy_account_id") < NUM_VALID_BILLS / 10
    )
    assert collect_sorted_rows(findings_df, "offending_rows", "rows_checked") == [
        (NUM_EDGE_CASES, NUM_VALID_BILLS + 2 * NUM_EDGE_CASES)
    ]


def test_accepted_totals_are_aggregated_without_shuffling_bills(
    spark, source, target, monkeypatch
):
    shuffle_counts = []

    def spy_first(df):
        shuffle_counts.append(count_shuffled_rows(df, "kwh_usage"))
        return df.head()

    monkeypatch.setattr(type(spark.range(0)), "first", spy_first)
    all_entities.load_all_entities(source, target, run(1))
    assert 0 < sum(shuffle_counts) < NUM_VALID_BILLS / 10
    kwh_recon_df = target.read(tables.RECONCILIATION).filter("recon_metric = 'KWH'")
    assert collect_sorted_rows(kwh_recon_df, "source_value", "status") == [
        (len(MONTHS) * sum(range(ACCOUNTS)), "PASS")
    ]


def test_check_usage_ranks_only_account_month_duplicates(source, target, scratch):
    batch_df = scratch.stage(validation.judged_usage(source))
    checked_df = constraints.check_usage(
        batch_df, source.rows("energy_account"), target.read(tables.USAGE)
    )
    results_df = checked_df.select("usage_id", "error_code")
    assert 0 < count_shuffled_rows(results_df, "usage_id") < 1.1 * NUM_VALID_BILLS
    error_codes = {"second": "DUPLICATE_KEY", "stray": "NO_PARENT"}
    expected = [
        (f"{prefix}{n}", code)
        for prefix, code in error_codes.items()
        for n in range(NUM_EDGE_CASES)
    ]
    assert collect_sorted_rows(results_df.dropna()) == sorted(expected)


@pytest.mark.parametrize("load", [loads.initial_load, all_entities.load_all_entities])
def test_full_load_shuffles_full_rows_only_to_partition_by_month(
    source, target, shuffles_of, load
):
    shuffle_counts = shuffles_of("read_type")
    load(source, target, run(1))
    assert NUM_VALID_BILLS <= sum(shuffle_counts) < 1.1 * NUM_VALID_BILLS
    counts_by_month = dict(
        collect_sorted_rows(target.read(tables.USAGE).groupBy("billing_month").count())
    )
    assert counts_by_month == {
        **dict.fromkeys(MONTHS, ACCOUNTS),
        "2026-01": ACCOUNTS - NUM_EDGE_CASES,
        "2026-05": NUM_EDGE_CASES,
    }
