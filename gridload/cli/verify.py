"""Check a target's keys and references. With a source, also find the records on which the two differ."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from gridload.cli import options
from gridload.functions.sql import literal
from gridload.operators.joins import union_all
from gridload.plans import drift, integrity, reconciliation, validation
from gridload.scratch import ScratchSpace, working_scratch
from gridload.sources.files import write_table
from gridload.targets import tables
from gridload.targets.target import Target


def add_options(parser: ArgumentParser) -> None:
    options.add_target_argument(parser)
    options.add_source_arguments(parser, required=False)
    options.add_business_date_argument(parser)
    parser.add_argument(
        "--output",
        help="with a source: a new folder for the records that differ; default: count them",
    )


def _find_mismatched_records(
    target: Target, scratch: ScratchSpace, args: Namespace
) -> DataFrame:
    source = options.open_source(target.spark, args)
    account_drift_df = drift.detect_account_drift(
        drift.loadable_rows(source, args.business_date, scratch),
        drift.get_current_target_rows(target),
    )
    usage_drift_df = reconciliation.detect_usage_drift(
        validation.judged_usage(source), target.read(tables.USAGE)
    )
    labeled_df = usage_drift_df.selectExpr(
        "*", f"{literal(tables.USAGE.name)} AS table_name"
    )
    return union_all(
        [account_drift_df, labeled_df.withColumnRenamed("usage_id", "record_id")],
        fill_missing=True,
    )


def run(spark: SparkSession, args: Namespace) -> bool:
    target = options.open_target(spark, args.target)
    with working_scratch(spark) as scratch:
        if args.source:
            mismatches_df = _find_mismatched_records(target, scratch, args)
            if args.output:
                mismatches_df = write_table(mismatches_df, args.output)
            options.show(
                mismatches_df.groupBy("table_name", "finding")
                .count()
                .orderBy("table_name", "finding")
            )
        results_df = scratch.stage(
            integrity.verify_target(target, integrity.TARGET_CHECKS)
        )
        options.show(
            results_df.drop("entity").orderBy("check_id"), len(integrity.TARGET_CHECKS)
        )
        return results_df.filter("status = 'FAIL'").isEmpty()
