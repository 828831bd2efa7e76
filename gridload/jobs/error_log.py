"""Error and warning logs. Entries identify a record by its ids and store none of its other fields."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from gridload.functions.sql import literal
from gridload.functions.text import truncate_text, fingerprint
from gridload.jobs.runs import Job, Run
from gridload.operators.joins import union_all
from gridload.plans.history import UNKNOWN_ID
from gridload.targets import tables
from gridload.targets.target import Target

# Maximum length of each text column in the log.
MAX_LENGTHS = {
    "job_name": 100,
    "step_name": 100,
    "source_entity": 100,
    "source_record_id": 100,
    "error_code": 50,
    "error_message": 1000,
    "payload_excerpt": 2000,
}


@dataclass(frozen=True, eq=False)
class RecordOrigin:
    """Source metadata for logged rows.

    also_shown:  additional id columns for the payload excerpt, keyed by label.
    version:     columns that distinguish rows with the same id within a run.
    """

    step: str
    source_entity: str
    id_column: str
    also_shown: Mapping[str, str] = field(default_factory=dict)
    version: tuple[str, ...] = ()

    @property
    def shown(self) -> dict[str, str]:
        return {self.id_column.upper(): self.id_column, **self.also_shown}

    @property
    def logged_id(self) -> str:
        """SQL expression for a row's id as truncated in the log, for looking up its entries."""
        return truncate_text(self.id_column, MAX_LENGTHS["source_record_id"])


def build_error_records(df: DataFrame, job: Job, origin: RecordOrigin) -> DataFrame:
    """Build log records from rows that have audit columns, an `error_code` and an `error_message`.

    `error_id` is derived from the run and the record, so logging the same run again is idempotent.
    """
    excerpt_args = ", ".join(
        f"'{label}=' || coalesce({column}, '{UNKNOWN_ID}')"
        for label, column in origin.shown.items()
    )
    text_exprs = {
        "job_name": literal(job.name),
        "step_name": literal(origin.step),
        "source_entity": literal(origin.source_entity),
        "source_record_id": f"coalesce(CAST({origin.id_column} AS string), '{UNKNOWN_ID}')",
        "error_code": "error_code",
        "error_message": "error_message",
        "payload_excerpt": f"concat_ws(' ', {excerpt_args})",
    }
    error_id_expr = fingerprint(
        "etl_run_id",
        literal(origin.step),
        origin.id_column,
        "error_code",
        *origin.version,
    )
    return df.selectExpr(
        f"{error_id_expr} AS error_id",
        "etl_run_id AS run_id",
        *(
            f"{truncate_text(expr, MAX_LENGTHS[column])} AS {column}"
            for column, expr in text_exprs.items()
        ),
        "etl_load_ts AS error_timestamp",
        "0 AS is_retryable",
    )


def _build_log_entries(
    run: Run, job: Job, rows_by_origin: Mapping[RecordOrigin, DataFrame]
) -> DataFrame:
    return union_all(
        build_error_records(run.stamp(df), job, origin)
        for origin, df in rows_by_origin.items()
    )


def log_rejects(
    target: Target,
    run: Run,
    job: Job,
    rejects: Mapping[RecordOrigin, DataFrame],
    compute_once: bool = False,
) -> None:
    """Write rejected rows to the error log. `compute_once` is passed through to `Target.upsert`."""
    target.upsert(tables.ERROR, _build_log_entries(run, job, rejects), compute_once)


def log_warnings(
    target: Target, run: Run, job: Job, warnings: Mapping[RecordOrigin, DataFrame]
) -> None:
    """Write non-blocking data quality issues for loaded rows to the warning log."""
    target.upsert(tables.WARNING, _build_log_entries(run, job, warnings))
