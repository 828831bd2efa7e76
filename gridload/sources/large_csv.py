"""Parallel reader for CSV files that are too large for one task and may contain multiline values.

Spark can split such a file into blocks only as plain text, and a block alone doesn't show whether it starts inside
a quoted value. Each line is therefore evaluated for both initial quote states: `opens` means it ends inside quotes
if it starts outside, and `stays` means it ends inside quotes if it starts inside. Composing these state transitions
within each block, and then across blocks, identifies the lines of multiline records. Only those lines are
concatenated; every other line is already a complete record.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.functions.frames import aggregate, with_columns
from gridload.scratch import ScratchSpace
from gridload.sources.schemas import ddl

# A quote opens a quoted value only at the start of a field. Elsewhere, as in `5" pipe`, it is a literal character.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z"

_BLOCK_WINDOW = "OVER (PARTITION BY block, file ORDER BY line)"
_FILE_WINDOW = "OVER (PARTITION BY file ORDER BY block)"


def has_large_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds `spark.sql.files.maxPartitionBytes`. Reads only file metadata."""
    max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .filter(f"length > {max_bytes}")
        .isEmpty()
    )


def read(
    spark: SparkSession,
    path: str,
    layout: dict[str, str],
    options: Mapping[str, str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Read CSV files with one task per block, producing the same rows as Spark's CSV reader.

    The columns must exactly match `layout`, with partition columns (from directories such as `day=1`) listed
    last. The result remains readable until `scratch` is discarded.
    """
    names = list(layout)
    num_fields = len(names) - len(spark.read.text(path).columns[1:])
    fields = names[:num_fields]
    partition_aliases = {
        name: f"folder_{i}" for i, name in enumerate(names[num_fields:])
    }
    reader = spark.read.schema(
        ddl({"value": "string", **{name: layout[name] for name in partition_aliases}})
    )
    has_quote = F.col("value").contains('"')
    flagged_df = reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (has_quote & F.col("value").rlike(_ENDS_IN_QUOTES_PATTERN)).alias("opens"),
        (
            ~has_quote | F.concat(F.lit('"'), "value").rlike(_ENDS_IN_QUOTES_PATTERN)
        ).alias("stays"),
        "value",
        *(F.col(name).alias(alias) for name, alias in partition_aliases.items()),
    )
    # Block boundaries and line IDs depend on the current cluster size, so materialize them to keep them stable.
    lines_df = scratch.stage(flagged_df, compact=True)

    records_df = _assemble_records(lines_df, list(partition_aliases.values()), scratch)
    if options["lineSep"] == "\r\n":
        records_df = records_df.withColumn(
            "value", F.regexp_replace("value", r"\r\z", "")
        )
    records_df = _validate_and_drop_headers(
        records_df.filter("value != ''"), lines_df, fields, options
    )
    parsed_col = _parse_record({name: layout[name] for name in fields}, options).alias(
        "parsed"
    )
    return records_df.select(parsed_col, *partition_aliases.values()).selectExpr(
        "parsed.*", *(f"{alias} AS {name}" for name, alias in partition_aliases.items())
    )


def _accumulate_quote_state(df: DataFrame, window: str) -> DataFrame:
    """Compute cumulative `opens` and `stays` flags from the window start through each line or block.

    Each row either resets the quote state to a fixed value, toggles it, or leaves it unchanged. The cumulative
    state is therefore the value of the last reset, inverted once for each toggle since.
    """
    df = df.selectExpr(
        "*", f"count_if(opens AND NOT stays) {window} % 2 = 1 AS flipped"
    )
    df = df.selectExpr(
        "*",
        f"last(IF(opens = stays, opens != flipped, NULL), true) {window} AS settled",
    )
    end_states = {
        "opens": "coalesce(settled, false) != flipped",
        "stays": "coalesce(settled, true) != flipped",
    }
    return with_columns(df, end_states).drop("flipped", "settled")


def _find_multiline_records(lines_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each `line` of a multiline record to `record`, the ID of that record's first line."""
    states_df = _accumulate_quote_state(
        lines_df.select("file", "block", "line", "opens", "stays"), _BLOCK_WINDOW
    )
    blocks_df = aggregate(
        states_df,
        ["block", "file"],
        "max_by(opens, line) AS opens",
        "max_by(stays, line) AS stays",
    )
    start_states_df = _accumulate_quote_state(blocks_df, _FILE_WINDOW).selectExpr(
        "block", "file", f"lag(opens, 1, false) {_FILE_WINDOW} AS inside"
    )
    multiline_df = scratch.stage(
        states_df.join(F.broadcast(start_states_df), ["block", "file"])
        .selectExpr("*", "IF(inside, stays, opens) AS unfinished")
        .selectExpr(
            "*", f"coalesce(lag(unfinished) {_BLOCK_WINDOW}, inside) AS continues"
        )
        .filter("continues OR unfinished")
        .selectExpr(
            "block",
            "file",
            "line",
            f"max(IF(continues, NULL, line)) {_BLOCK_WINDOW} AS record",
        )
    )
    # A block's first lines may continue a record that started any number of blocks earlier.
    last_record_df = aggregate(multiline_df, ["block", "file"], "max(record) AS record")
    prev_record_df = last_record_df.selectExpr(
        "block", "file", f"lag(record) IGNORE NULLS {_FILE_WINDOW} AS earlier"
    )
    joined_df = multiline_df.join(F.broadcast(prev_record_df), ["block", "file"])
    return scratch.stage(
        joined_df.selectExpr("line", "coalesce(record, earlier) AS record")
    )


def _assemble_records(
    lines_df: DataFrame, partition_cols: list[str], scratch: ScratchSpace
) -> DataFrame:
    """Return one row per record with its first `line` ID, its `partition_cols`, and its full text as `value`."""
    multiline_df = _find_multiline_records(lines_df, scratch)
    concat_expr = r"array_join(sort_array(collect_list(struct(block, line, value))).value, '\n') AS value"
    assembled_df = aggregate(
        lines_df.join(multiline_df, "line"), ["record", *partition_cols], concat_expr
    )
    return (
        lines_df.join(multiline_df, "line", "left_anti")
        .select("line", *partition_cols, "value")
        .union(assembled_df)
    )


def _validate_and_drop_headers(
    records_df: DataFrame,
    lines_df: DataFrame,
    fields: list[str],
    options: Mapping[str, str],
) -> DataFrame:
    """Drop each file's header record. The job fails unless every header matches `fields` in order."""
    non_empty_df = lines_df.filter(r"block = 0 AND value NOT IN ('', '\r')")
    headers_df = aggregate(non_empty_df, ["file"], "min(line) AS line")
    actual = F.to_csv(_parse_record(dict.fromkeys(fields, "string"), options))
    expected = F.to_csv(F.struct(*(F.lit(name.strip("`")) for name in fields)))
    error_message = F.concat(
        F.lit("The header of "),
        "file",
        F.lit(" differs from that of another file: "),
        "value",
    )
    return records_df.join(F.broadcast(headers_df), "line", "left").filter(
        F.when(F.col("file").isNull(), True)
        .when(F.lower(actual) == F.lower(expected), False)
        .otherwise(F.raise_error(error_message))
    )


def _parse_record(layout: dict[str, str], options: Mapping[str, str]) -> Column:
    """Parse the CSV record in `value` into a struct."""

    # `from_csv` treats an unquoted U+FFFF as the end of the record.
    def quote_if_needed(field: Column) -> Column:
        quoted_field = F.concat(
            F.lit('"'), F.regexp_replace(field, '"', '""'), F.lit('"')
        )
        return F.when(
            field.contains("\uffff") & ~field.startswith('"'), quoted_field
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat("value", F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    text = F.when(
        F.col("value").contains("\uffff"),
        F.array_join(F.transform(fields, quote_if_needed), ","),
    )
    return F.from_csv(text.otherwise(F.col("value")), ddl(layout), dict(options))
