"""Tests for the physical plan properties required to scale on a large cluster."""

from __future__ import annotations

import inspect
import re
from unittest.mock import patch

import pytest

from gridload.jobs import billing_month, loads
from gridload.operators import merge
from gridload.operators.cursors import Cursor
from gridload.operators.joins import can_broadcast, lookup_join, prefilter_by_keys
from gridload.operators.ranking import flag_first_per_key, get_latest_per_key
from gridload.operators.rules import filter_valid_rows
from gridload.plans import changes, validation
from gridload.queries import billing
from gridload.queries.registry import all_queries
from gridload.session import TUNING_CONFIG, tune_session
from gridload.sources.source import Source
from gridload.targets import parquet, tables
from tests.builders import utc_timestamp, bill, collect_sorted_rows, make_source
from tests.plans import get_physical_plan
from tests.scenario import LAST_LOAD, run

NUM_ROWS = 90_000

READ_ONLY_QUERIES = [
    name
    for name, query in all_queries().items()
    if not {"target_dir", "output_dir"} & set(inspect.signature(query).parameters)
]

# Lower the thresholds so Spark treats test data as large: auto-broadcast is disabled and small partitions are split.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(scope="module")
def source_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one key accounts for a third of the rows."""
    return spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_counts = (
        df.selectExpr("spark_partition_id() AS task", "*")
        .toPandas()["task"]
        .value_counts()
    )
    return partition_counts.max() / partition_counts.sum()


def assert_scalable(plan: str) -> None:
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "partial_" in child_node


def count_first_input_shuffles(plan: str) -> int:
    """Count the shuffles required by joins and windows between the plan's first scan and its output."""
    return plan.partition("FileScan")[0].count("ENSURE_REQUIREMENTS")


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_query_avoids_cross_joins_python_udfs_and_global_windows(
    spark, source_dir, with_settings, name
):
    with with_settings(LARGE_SCALE_CONFIG):
        plan = get_physical_plan(all_queries()[name](spark, source_dir), "simple")
    assert_scalable(plan)


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame staged or written during the test."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def write_with_plan_capture(df):
        plans.append(get_physical_plan(df, "simple"))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_with_plan_capture))
    return plans


def test_load_plans_are_scalable_and_scan_existing_ids_once(
    spark, source_dir, target, with_settings, written_plans
):
    source = Source.parquet(spark, source_dir)
    with with_settings(
        {**LARGE_SCALE_CONFIG, "spark.sql.maxMetadataStringLength": "5000"}
    ):
        loads.initial_load(source.before(LAST_LOAD), target, run(1))
        loads.daily_load(source, target, run(2))
        account_id = target.read(tables.ACCOUNT).first().energy_account_id
        new_bill_source = make_source(
            spark,
            monthly_usage=[
                bill(
                    "new", account_id, "2030-01", updated_at=utc_timestamp(1, month=12)
                )
            ],
        )
        num_prior_plans = len(written_plans)
        with patch.object(
            parquet, "_partitions_of", wraps=parquet._partitions_of
        ) as lookup_spy:
            loads.monthly_load(new_bill_source, target, run(3))
        monthly_plans = written_plans[num_prior_plans:] + [
            get_physical_plan(call.args[0], "simple")
            for call in lookup_spy.call_args_list
        ]
    assert sum("tgt_monthly_usage/part=2026-01" in plan for plan in monthly_plans) == 1
    for plan in written_plans:
        assert_scalable(plan)


def test_billing_month_load_shuffles_full_rows_twice(
    spark, source_dir, target, with_settings, written_plans
):
    with with_settings(
        {**LARGE_SCALE_CONFIG, "spark.sql.debug.maxToStringFields": "1000"}
    ):
        options = loads.LoadOptions(constrained=False)
        billing_month.load_billing_month(
            Source.parquet(spark, source_dir), target, run(1), options=options
        )
    rating_plan, write_plan = (
        plan for plan in written_plans if "correction_reason" in plan
    )
    assert [count_first_input_shuffles(plan) for plan in (rating_plan, write_plan)] == [
        1,
        1,
    ]
    for plan in written_plans:
        assert_scalable(plan)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_splits_skewed_key_across_partitions(skewed, with_settings, how):
    lookup_df = get_latest_per_key(
        skewed.selectExpr("key", "id AS version"), ["key"], ["version"]
    )
    with with_settings(LARGE_SCALE_CONFIG):
        assert get_max_partition_share(skewed.join(lookup_df, "key", how)) > 1 / 3
        assert (
            get_max_partition_share(lookup_join(skewed, lookup_df, "key", how)) < 0.15
        )


def test_flag_first_per_key_splits_skewed_key_across_partitions(skewed, with_settings):
    with with_settings(LARGE_SCALE_CONFIG):
        assert (
            get_max_partition_share(
                flag_first_per_key(skewed, "is_first", ["key"], ["id"], "id")
            )
            < 0.2
        )


def test_get_latest_per_key_partially_deduplicates_before_shuffle(skewed):
    plan = get_physical_plan(get_latest_per_key(skewed, ["key"], ["id"]), "simple")
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


@pytest.fixture
def large_table(spark, scratch, with_settings):
    """Yield a staged table that exceeds the session's broadcast threshold."""
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        yield scratch.stage(
            spark.range(NUM_ROWS).selectExpr(
                "md5(string(id)) AS id", "0 AS amount", "id AS created"
            )
        )


def test_small_upsert_does_not_shuffle_target_table(large_table, scratch):
    batch_df = scratch.stage(
        large_table.where("created < 2").selectExpr("id", "1 AS amount").coalesce(1)
    )
    merged_df = merge.upsert(large_table, batch_df, ["id"])
    assert len(merged_df.collect()) == NUM_ROWS
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_physical_plan(merged_df)
    )
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) == 2
    assert collect_sorted_rows(merged_df.where("amount = 1"), "created") == [(0,), (1,)]


def test_prefilter_is_skipped_for_large_batch(large_table):
    assert prefilter_by_keys(large_table, large_table, "id") is large_table


def test_small_subset_is_broadcastable_after_size_is_measured(large_table, scratch):
    subset_df = large_table.where("created < 2")
    assert [can_broadcast(subset_df), can_broadcast(scratch.measured(subset_df))] == [
        False,
        True,
    ]
    assert not can_broadcast(scratch.measured(large_table))


def test_code_change_impact_scans_usage_only_when_tariff_changed(spark, source_dir):
    source = Source.parquet(spark, source_dir)
    plans = [
        get_physical_plan(changes.compute_code_change_impact(source, cursor))
        for cursor in (Cursor(), Cursor(utc_timestamp(1, month=12)))
    ]
    assert ["monthly_usage" in plan for plan in plans] == [True, False]


def test_cursor_predicate_is_pushed_down(spark, source_dir):
    changed_df = Source.parquet(spark, source_dir).changed("monthly_usage", Cursor())
    assert "GreaterThanOrEqual(updated_at" in get_physical_plan(changed_df)


def test_unused_columns_are_pruned(spark, source_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(billing.billing_periods(spark, source_dir)),
    )
    expected_columns = [
        "usage_id",
        "billing_month",
        "bill_start_date",
        "bill_end_date",
        "billing_days",
        "updated_at",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected_columns


def test_rating_shuffles_bills_once_and_respects_broadcast_threshold(
    spark, source_dir, with_settings
):
    plan = get_physical_plan(billing.usage_billing_export(spark, source_dir), "simple")
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "usage_id",
        "domain",
    ]
    with with_settings(LARGE_SCALE_CONFIG):
        assert "Broadcast" not in get_physical_plan(
            billing.usage_billing_export(spark, source_dir)
        )


def test_filtering_valid_rows_does_not_recompute_charges(
    spark, source_dir, with_settings
):
    valid_df = filter_valid_rows(
        validation.judged_usage(Source.parquet(spark, source_dir))
    )
    with with_settings({"spark.sql.debug.maxToStringFields": "1000"}):
        assert (
            len(
                re.findall(
                    r"kwh_usage#\d+ \* energy_rate_per_kwh",
                    get_physical_plan(valid_df, "simple"),
                )
            )
            == 1
        )


def test_tune_session_preserves_explicit_config(spark):
    session = spark.newSession()
    override_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(override_key, "7")
    tune_session(session)
    assert {name: session.conf.get(name) for name in TUNING_CONFIG} == {
        **TUNING_CONFIG,
        override_key: "7",
    }


def test_query_does_not_modify_session_config(spark, source_dir):
    session = spark.newSession()
    original_config = session.conf.getAll
    all_queries()["load_reference_codes"](session, source_dir).count()
    assert session.conf.getAll == original_config
