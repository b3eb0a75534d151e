"""CLI for running a corpus job on a directory of tables and writing the result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vigilist.llm import queries
from vigilist.llm.main_text import extract_main_text, train_extractor
from vigilist.llm.sharding import (
    ShardPlan,
    assign_shards,
    build_duplicate_links,
    write_shards,
)
from vigilist.session import build_session

_REPORTS = (
    queries.document_classes,
    queries.document_languages,
    queries.repeated_span_removal,
    queries.quality_rule_verdicts,
    queries.embedding_components,
    queries.training_mix,
    queries.piece_round_trip,
    queries.quality_scores,
    queries.shard_manifest,
    queries.token_alignments,
    queries.repaired_conversations,
    queries.embedding_neighbours,
)


def _run_extraction(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.labelled:
        return queries.page_texts(spark, args.data)
    pages_df = queries.read_corpus_table(spark, args.data, "pages")
    return extract_main_text(
        pages_df, train_extractor(spark.read.parquet(args.labelled))
    ).drop("html")


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--data", required=True, help="folder with the input tables, as <table>.parquet"
    )
    io_parser.add_argument("--output", required=True, help="new folder for the result")
    parser = argparse.ArgumentParser(
        prog="vigilist.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for report in _REPORTS:
        summary = inspect.getdoc(report).splitlines()[0]
        subparsers.add_parser(
            report.__name__, help=summary, parents=[io_parser]
        ).set_defaults(report=report)

    extract_parser = subparsers.add_parser(
        "extract", help="The main text of every page.", parents=[io_parser]
    )
    extract_parser.add_argument(
        "--labelled",
        help="Parquet table (html, text) to learn from, instead of practice pages",
    )
    shard_parser = subparsers.add_parser(
        "shard",
        help="Store the documents in shards of nearly equal size.",
        parents=[io_parser],
    )
    shard_parser.add_argument("--shards", type=int, required=True)
    shard_parser.add_argument(
        "--links",
        help="Parquet table (a, b) of ids to keep together, instead of equal texts",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session()
    if args.job == "shard":
        documents_df = queries.read_corpus_table(spark, args.data, "documents")
        links_df = (
            spark.read.parquet(args.links)
            if args.links
            else build_duplicate_links(documents_df)
        )
        write_shards(
            assign_shards(documents_df, links_df, ShardPlan(args.shards)), args.output
        )
    else:
        result_df = (
            _run_extraction(spark, args)
            if args.job == "extract"
            else args.report(spark, args.data)
        )
        result_df.write.parquet(args.output)
