"""Command-line interface: parse options and open the resources they refer to."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagemill import commands
from pagemill.errors import PagemillError
from pagemill.functions.ocr import ENGINES
from pagemill.plans.catalog import PLANS
from pagemill.runtime import build_session
from pagemill.sources.dataset import read_stop_words, scan_labeled_dataset
from pagemill.sources.file_stores import FileStore, FolderStore, TableStore
from pagemill.sources.topics import FolderTopic, KafkaTopic, Topic

MAX_DISPLAY_ROWS = 50
MAX_COLUMN_WIDTH = 60


def open_topic(spark: SparkSession, address: str) -> Topic:
    """`kafka://SERVERS/NAME[?batch=MESSAGES]` or `FOLDER[?batch=BYTES][&offset=COLUMN]`."""
    location, _, query = address.partition("?")
    params = dict(parse_qsl(query))
    batch_size = int(params["batch"]) if "batch" in params else None
    if location.startswith("kafka://"):
        servers, _, name = location.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, name, batch_size)
    return FolderTopic(spark, location, params.get("offset", "offset"), batch_size)


def open_files(spark: SparkSession, location: str) -> FileStore:
    """Return a `TableStore` if the location ends in `.parquet`, otherwise a `FolderStore`."""
    is_table = location.rstrip("/").endswith(".parquet")
    return TableStore(spark, location) if is_table else FolderStore(spark, location)


@dataclass(frozen=True)
class Option:
    """Defines how a CLI option is parsed, and how it is resolved once a SparkSession exists."""

    help: str
    open: Callable[[SparkSession, Any], Any] = lambda spark, value: value
    type: Callable[[str], Any] = str
    choices: Collection[str] | None = None
    optional: bool = False


OPTIONS = {
    "dataset": Option(
        "labelled scans: a table, or a folder per split", scan_labeled_dataset
    ),
    "topic": Option(open_topic.__doc__, open_topic),
    "accepted": Option("the topic for well-formed messages", open_topic),
    "files": Option("a folder tree, or a file table named *.parquet", open_files),
    "zone": Option("the raw zone's folder", FolderStore),
    "archive": Option("the archive's folder", FolderStore),
    "engine": Option(
        "the OCR engine: tesseract (the default) or text-layer",
        lambda spark, name: ENGINES[name or "tesseract"](spark),
        choices=ENGINES,
        optional=True,
    ),
    "stop_words": Option(
        "a table of words (default: Spark's)", read_stop_words, optional=True
    ),
    "manifest": Option("the manifest's location"),
    "gold": Option("the gold table's location"),
    "scores": Option("the score log's location"),
    "model": Option("where the classifier's versions are saved"),
    "table": Option("the location of the table that the job writes"),
    "output": Option("the folder in which each run adds its result"),
    "reports": Option("the folder in which each run adds its evaluation tables"),
    "dead_letters": Option("the folder in which each run adds its malformed messages"),
    "jar": Option("the local file to create"),
    "progress": Option("the folder in which the stream keeps its progress"),
    "root": Option("the folder for all stages"),
    "data_dir": Option("the folder that holds the standard tables"),
    "zone_root": Option("the path under which the table's files lie"),
    "archive_root": Option("the absolute path under which the archive's files lie"),
    "intake_root": Option("the folder to which paths in inbound events are relative"),
    "store_uri": Option("what precedes a file's path in image_path"),
    "model_name": Option("the model whose scores count"),
    "interval": Option("keep running, with a batch every so often, e.g. '30 seconds'"),
    "lateness": Option(
        "bound the state by ignoring rows later than this, e.g. '3 days'"
    ),
    "start": Option("where a new subscriber begins", choices=("earliest", "latest")),
    "plan": Option("one of: " + ", ".join(PLANS), choices=PLANS),
    "since": Option(
        "read only files modified from this ISO time on", type=datetime.fromisoformat
    ),
    "cap": Option("take at most this many scans of each split", type=int),
    "folds": Option("cross-validation folds; 0 skips it", type=int),
    "trees": Option("trees in the forest", type=int),
    "depth": Option("the greatest depth of a tree", type=int),
    "max_pages": Option(
        "grow the forest on a draw of at most this many pages", type=int
    ),
    "classes": Option(
        "the 16 standard ones, or those in gold", choices=("standard", "discovered")
    ),
    "version": Option("the number of a saved version", type=int),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in `commands` and an option per parameter."""
    parser = argparse.ArgumentParser(prog="pagemill")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in vars(commands).items():
        if not inspect.isfunction(command) or command.__module__ != commands.__name__:
            continue
        doc = command.__doc__
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=doc, description=doc
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.name != "spark":
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = OPTIONS[parameter.name]
    has_default = parameter.default is not inspect.Parameter.empty
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        help=option.help,
        metavar=parameter.name.upper(),
        type=option.type,
        choices=option.choices,
        required=not (has_default or option.optional),
        default=parameter.default if has_default else None,
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pagemill").setLevel(logging.INFO)
    command = args.pop("command")
    spark = build_session(args.pop("master"))
    try:
        kwargs = {
            name: OPTIONS[name].open(spark, value) for name, value in args.items()
        }
        if "spark" in inspect.signature(command).parameters:
            kwargs["spark"] = spark
        result = command(**kwargs)
    except PagemillError as exc:
        print(f"pagemill: {exc}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=MAX_COLUMN_WIDTH)
    return 0
