"""Apply one corpus operator to Parquet input, and write its whole result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridload.llm.chat import format_conversations
from gridload.llm.classifier import classify, train_classifier
from gridload.llm.decontamination import drop_contaminated
from gridload.llm.html_text import extract_main_text
from gridload.llm.licenses import scan_licenses
from gridload.llm.near_duplicates import drop_near_duplicates
from gridload.llm.packing import assemble_sequences, pack_documents
from gridload.llm.quality import calibrate_bands, drop_low_quality
from gridload.llm.repeats import strip_repeats
from gridload.llm.token_counts import (
    TokenFormat,
    count_document_tokens,
    list_token_files,
)
from gridload.session import build_session

# Steps that take only the input DataFrame.
SIMPLE_STEPS = {
    "extract": lambda pages: extract_main_text(pages).drop("html"),
    "filter": drop_low_quality,
    "licenses": scan_licenses,
    "dedup-documents": drop_near_duplicates,
    "dedup-passages": strip_repeats,
    "chat": format_conversations,
}
# Remaining steps, mapped to their required CLI option, if any.
STEP_EXTRA_INPUTS = {
    "classify": "labels",
    "decontaminate": "benchmark",
    "pack": None,
    "count-tokens": None,
}


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser(prog="python -m gridload.llm", description=__doc__)
    parser.add_argument("step", choices=[*SIMPLE_STEPS, *STEP_EXTRA_INPUTS])
    parser.add_argument(
        "--input",
        required=True,
        help="a Parquet file or folder; for count-tokens, the token files",
    )
    parser.add_argument("--output", required=True, help="a new folder")
    parser.add_argument(
        "--trusted",
        help="for filter: a table of good texts to fit the compression bands to",
    )
    parser.add_argument(
        "--labels", help="for classify: a table of doc_id and a label of 0 or 1"
    )
    parser.add_argument("--label-column", default="quality", help="for classify")
    parser.add_argument(
        "--benchmark", help="for decontaminate: a table of item_id and text"
    )
    parser.add_argument(
        "--tokenizer",
        help="for pack: a tokenizers file on every executor; default: in TOKENIZER_DIR",
    )
    parser.add_argument(
        "--separator",
        type=int,
        default=TokenFormat.separator_id,
        help="for count-tokens",
    )
    parser.add_argument(
        "--dtype",
        default=TokenFormat.dtype,
        help="for count-tokens: the numpy type of the ids",
    )
    args = parser.parse_args(argv)
    if (required_option := STEP_EXTRA_INPUTS.get(args.step)) and not getattr(
        args, required_option
    ):
        parser.error(f"{args.step} needs --{required_option}")
    return args


def _run_step(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.step == "count-tokens":
        return count_document_tokens(
            list_token_files(spark, args.input), TokenFormat(args.separator, args.dtype)
        )
    df = spark.read.parquet(args.input)
    match args.step:
        case "filter" if args.trusted:
            return drop_low_quality(
                df, calibrate_bands(spark.read.parquet(args.trusted))
            )
        case "classify":
            labels = (
                spark.read.parquet(args.labels)
                .select("doc_id", args.label_column)
                .toDF("doc_id", "label")
            )
            return classify(df, train_classifier(df, labels))
        case "decontaminate":
            return drop_contaminated(df, spark.read.parquet(args.benchmark))
        case "pack":
            return assemble_sequences(pack_documents(df, args.tokenizer))
    return SIMPLE_STEPS[args.step](df)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parse_args(argv)
    _run_step(spark or build_session(), args).write.parquet(args.output)


if __name__ == "__main__":
    main()
