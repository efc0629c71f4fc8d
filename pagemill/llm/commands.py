"""CLI commands that run the operators on Parquet tables. Existing output is never overwritten."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagemill.errors import PagemillError
from pagemill.llm import (
    exact_dedup,
    fingerprints,
    mixing,
    packing,
    simhash,
    substring_dedup,
    token_counts,
    token_store,
    toxicity,
    warc,
    warc_files,
)
from pagemill.runtime import build_session
from pagemill.sources.tables import write_table


def drop_copies(docs: DataFrame) -> DataFrame:
    """Drop exact duplicate documents, ignoring whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(
    docs: DataFrame, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Drop near duplicates, keeping the first document in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs, max_distance=max_distance)


def remove_repeats(
    docs: DataFrame, min_words: int = substring_dedup.MIN_WORDS
) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return substring_dedup.remove_repeats(docs, min_words)


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Count each document's bytes and tokens."""
    return token_counts.count_tokens(docs, tokenizer)


def overlap(
    docs: DataFrame, collection: DataFrame, scale: int = fingerprints.SCALE
) -> DataFrame:
    """Estimate the fraction of each document that also appears in another collection."""
    return fingerprints.containment_in_collection(docs, collection, scale=scale)


def train_toxicity(docs: DataFrame, labels: DataFrame, model: str) -> None:
    """Train a toxicity classifier on labelled documents and save it."""
    toxicity.train_toxicity(docs, labels).save(docs.sparkSession, model)


def drop_toxic(
    docs: DataFrame, model: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Drop documents flagged by a saved toxicity classifier."""
    classifier = toxicity.ToxicityModel.load(docs.sparkSession, model)
    return toxicity.drop_toxic(docs, classifier, threshold)


def mix(docs: DataFrame, weights: str, share: float = 1.0, seed: int = 0) -> DataFrame:
    """Resample documents to match source weights such as '{"web": 3, "code": 1}'."""
    return mixing.resample_documents(docs, json.loads(weights), share, seed=seed)


def pack(
    docs: DataFrame,
    end_id: int,
    tokenizer: str | None = None,
    length: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of token ids."""
    pieces = packing.split_into_pieces(docs, tokenizer, length, end_id)
    return packing.assemble_sequences(packing.pack_pieces(pieces, length))


def store_tokens(
    docs: DataFrame, store: str, end_id: int, tokenizer: str | None = None
) -> None:
    """Tokenize documents into a compressed store with random access by document."""
    token_store.write_token_store(docs, store, end_id, tokenizer)


def archive_pages(
    pages: DataFrame, archive: str, date: str = warc.UNKNOWN_DATE
) -> None:
    """Archive web pages as WARC records, deduplicating payloads."""
    warc.archive_pages(pages, archive, date)


def import_warc(folder: str, archive: str) -> None:
    """Import records from WARC files into an archive, deduplicating payloads."""
    warc.archive_records(
        warc_files.read_warc_files(SparkSession.active(), folder), archive
    )


def export_warc(archive: str, folder: str) -> None:
    """Write an archive's records as WARC files."""
    warc_files.write_warc_files(
        warc.read_archive(SparkSession.active(), archive), folder
    )


COMMANDS = (
    drop_copies,
    drop_near_copies,
    remove_repeats,
    count_tokens,
    overlap,
    train_toxicity,
    drop_toxic,
    mix,
    pack,
    store_tokens,
    archive_pages,
    import_warc,
    export_warc,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one option per command parameter and `--output` for DataFrame results."""
    parser = argparse.ArgumentParser(prog="pagemill.llm")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        signature = inspect.signature(command)
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in signature.parameters.values():
            param_type = parameter.annotation
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=param_type if param_type in (int, float) else str,
                required=required,
                default=None if required else parameter.default,
                help="a Parquet table" if param_type is DataFrame else None,
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", required=True, help="the Parquet table to create"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = build_parser().parse_args(argv)
    spark, kwargs = build_session(args.master), {}
    for name, parameter in inspect.signature(args.command).parameters.items():
        value = getattr(args, name)
        kwargs[name] = (
            spark.read.parquet(value) if parameter.annotation is DataFrame else value
        )
    try:
        if (result := args.command(**kwargs)) is not None:
            write_table(result, args.output)
    except PagemillError as error:
        print(f"pagemill.llm: {error}", file=sys.stderr)
        return 1
    return 0
