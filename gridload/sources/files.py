"""Readers and writers for inbound and outbound files. Writers fail if the output directory already exists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridload.functions.dates import month_partition
from gridload.scratch import ScratchSpace
from gridload.sources import large_csv
from gridload.sources.filesystem import escape_glob
from gridload.sources.schemas import ddl, require_columns

# RFC 4180 CSV: quotes are escaped by doubling, values may span lines, and surrounding whitespace is preserved.
# An unquoted empty field is null, and a quoted one is the empty string.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    # Validate every file's header against the schema instead of relying on column position.
    "enforceSchema": "false",
    # Spark's default null marker is the empty string, which would also read quoted empty strings as null.
    "nullValue": "\0",
    # Applies to timestamps without a UTC offset.
    "timeZone": "UTC",
}


def read_csv(
    spark: SparkSession, path: str, layout: dict[str, str], **options: object
) -> DataFrame:
    """Read CSV files whose columns exactly match `layout`, in the same order."""
    return (
        spark.read.options(**{**_CSV_READ_OPTIONS, **options})
        .schema(ddl(layout))
        .csv(path)
        .select(*layout)
    )


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    """Detect the line ending (LF or CRLF) from the first file's header."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    layout: dict[str, str],
    multi_line: bool = True,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Read CSV files, matching columns by header name and applying the types in `layout`.

    Any column order and either LF or CRLF line endings are supported, but both must be consistent across files.
    Undeclared columns are ignored. A missing required column raises immediately; a value that can't be parsed
    as its type fails the job that reads it.

    Files larger than `spark.sql.files.maxPartitionBytes` are read in parallel, unless their compression codec
    isn't splittable. The input lines are then staged in `scratch` to detect multiline values. If the producer
    guarantees there are none, disable `multi_line` to skip this step.
    """
    options = {"lineSep": _detect_line_ending(spark, path), "multiLine": multi_line}
    header = [
        name.lower()
        for name in spark.read.options(**{**_CSV_READ_OPTIONS, **options})
        .csv(path)
        .columns
    ]
    require_columns(f"The delivery in {path}", layout, header)
    file_schema = {f"`{name}`": layout.get(name, "string") for name in header}
    if multi_line and large_csv.has_large_file(spark, path):
        df = large_csv.read(
            spark,
            path,
            file_schema,
            {**_CSV_READ_OPTIONS, **options},
            scratch or ScratchSpace(spark),
        )
    else:
        df = read_csv(spark, path, file_schema, **options)
    return df.selectExpr(
        *(
            name if name in header else f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in layout.items()
        )
    )


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as Parquet and return a DataFrame that reads it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


def _write_partitioned(df: DataFrame, folder: str, partition_col: str) -> DataFrame:
    df.write.partitionBy(partition_col).parquet(folder)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(escape_glob(folder))
        .drop(partition_col)
    )


def write_by_month(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as Parquet partitioned by billing month and return a DataFrame that reads it back."""
    with_month_df = df.selectExpr(
        "*", f"{month_partition('billing_month')} AS month"
    ).hint("rebalance", "month")
    return _write_partitioned(with_month_df, folder, "month")


def write_by_validation_status(
    validated_df: DataFrame, folder: str, rejected_when: str = "error_code IS NOT NULL"
) -> DataFrame:
    """Write rows to `verdict=accepted` or `verdict=rejected`, and return both sides as read back.

    It is a single pass, so every row lands on exactly one side even if the source changes meanwhile.
    """
    with_status_df = validated_df.selectExpr(
        "*", f"IF({rejected_when}, 'rejected', 'accepted') AS verdict"
    )
    return _write_partitioned(with_status_df, folder, "verdict")
