"""Measure online forum sentiment about listed stocks."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from crowdtape.jobs import (
    archives,
    daily,
    erasure,
    ingest,
    refresh,
    scoring,
    validation,
    votes,
    whitelist,
)
from crowdtape.operators.classifier import LinearClassifier, Scorer
from crowdtape.operators.mentions import SymbolFilter
from crowdtape.operators.observations import DEFAULT_LIMIT, DEFAULT_LISTINGS
from crowdtape.operators.pretrained import OnnxModel, PretrainedClassifier
from crowdtape.plans.catalog import discover_queries
from crowdtape.session import build_session
from crowdtape.sources.directory import SYMBOL_HEADER, read_feed_files
from crowdtape.sources.folder import DataFolder
from crowdtape.sources.symbol_lists import default_stop_list, read_symbol_list
from crowdtape.storage import dimensions, tables
from crowdtape.storage.merge import compact
from crowdtape.storage.views import count_table_rows
from crowdtape.storage.warehouse import Warehouse
from crowdtape.streaming.refresh import land_delivery, read_deliveries, refresh_job


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_OPTIONS = {
    "--data": {"required": True, "help": "folder of input tables"},
    "--format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "file format of the input tables",
    },
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--listings": {
        "nargs": "*",
        "default": DEFAULT_LISTINGS,
        "help": "communities to load; name none to load all",
    },
    "--limit": {
        "type": int,
        "default": DEFAULT_LIMIT,
        "help": "posts per listing and scraper run; 0 for all",
    },
    "--load-name": {
        "help": "publish listing by listing, skipping those finished under this name"
    },
    "--kind": {"choices": ["post", "comment"], "help": "score only this kind"},
    "--mode": {
        "choices": [mode.value for mode in scoring.ScoringMode],
        "default": "new",
        "help": "which items to score",
    },
    "--look-back-days": {
        "type": float,
        "default": scoring.DEFAULT_LOOK_BACK.days,
        "help": "reach of a rescore",
    },
    "--clock": {
        "type": _parse_utc_time,
        "help": "ISO time to use as now; UTC unless it names a zone",
    },
    "--cutoff": {
        "type": _parse_utc_time,
        "help": "ISO time that divides earlier from later data",
    },
    "--classifier": {
        "choices": ["linear", "trained", "onnx"],
        "help": "score with a classifier too",
    },
    "--model-dir": {"help": "folder with model.onnx, tokenizer.json and config.json"},
    "--whitelist": {"help": "CSV file of the only symbols that count"},
    "--stop-list": {
        "help": "CSV file of symbols that do not count, or 'basic' for the built-in list"
    },
    "--landing": {"required": True, "help": "folder that deliveries land in"},
    "--name": {"required": True, "help": "a name that no earlier delivery has"},
    "--every": {
        "help": "keep running and look for deliveries at this interval, such as '5 minutes'"
    },
    "--feeds": {
        "nargs": "+",
        "required": True,
        "help": "downloaded symbol directory files",
    },
    "--symbol-columns": {
        "nargs": "+",
        "default": [SYMBOL_HEADER],
        "help": "header names to take symbols from",
    },
    "--output": {"required": True, "help": "CSV file to write"},
    "--superseded": {
        "action": "store_true",
        "help": "list the folders that no table uses any more",
    },
    "query": {
        "choices": discover_queries(),
        "metavar": "QUERY",
        "help": "a name that the command 'queries' lists",
    },
    "--output-dir": {"help": "folder for the tables that the query writes"},
    "--landing-dir": {"help": "folder that deliveries land in"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}

Command = Callable[["Run"], None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...], dict[str, object]]] = {}

_INPUT = ("--data", "--format", "--warehouse")
_SELECTION = ("--listings", "--limit")
_SCORER = ("--clock", "--classifier", "--model-dir")
_SYMBOLS = ("--whitelist", "--stop-list")


def _command(
    name: str, *options: str, **defaults: object
) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options, defaults
        return command

    return register


class Run:
    """Context for one CLI invocation: the parsed arguments and the objects built from them."""

    def __init__(self, args: Namespace):
        self.args = args

    @property
    def spark(self) -> SparkSession:
        """The active Spark session, or a new one if none is active."""
        return SparkSession.getActiveSession() or build_session()

    @property
    def data(self) -> DataFolder:
        """The folder of input tables."""
        return DataFolder(self.spark, self.args.data, self.args.format)

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse at the `--warehouse` path."""
        return Warehouse(self.spark, self.args.warehouse)

    def landed(self) -> tuple[DataFrame, DataFrame]:
        """Read the raw posts and comments and validate their schemas."""
        return self.data.read_checked("raw_posts"), self.data.read_checked(
            "raw_comments"
        )

    def selection(self) -> tuple[Sequence[str] | None, int | None]:
        """Return the listings to load and the post limit. `None` means no restriction."""
        return self.args.listings or None, self.args.limit or None

    def clock(self) -> datetime:
        """Return the `--clock` override, or the current UTC time."""
        return self.args.clock or datetime.now(timezone.utc)

    def scorer(self) -> Scorer:
        """Build a scorer from the lexicon and the selected classifier, if any."""
        classifier = None
        if self.args.classifier == "linear":
            classifier = LinearClassifier(self.data.read("classifier_weights"))
        elif self.args.classifier == "trained":
            classifier = LinearClassifier(
                self.warehouse.read(tables.TRAINED_CLASSIFIER), max_tokens=None
            )
        elif self.args.classifier == "onnx":
            if not self.args.model_dir:
                raise SystemExit("--classifier onnx needs --model-dir")
            classifier = PretrainedClassifier(
                self.spark, OnnxModel.load(self.spark, self.args.model_dir)
            )
        return Scorer(self.data.read("lexicon_words"), classifier)

    def symbols(self) -> SymbolFilter:
        """Build a symbol filter from the whitelist and stop list options."""
        allowed = (
            read_symbol_list(self.spark, self.args.whitelist)
            if self.args.whitelist
            else None
        )
        if self.args.stop_list == "basic":
            return SymbolFilter(allowed, default_stop_list(self.spark))
        return SymbolFilter(
            allowed,
            (
                read_symbol_list(self.spark, self.args.stop_list)
                if self.args.stop_list
                else None
            ),
        )


@_command("validate", *_INPUT)
def _validate(run: Run) -> None:
    """Validate raw posts and comments, and quarantine invalid rows."""
    validation.validate_landing(run.warehouse, run.data).show(truncate=False)


@_command("adopt", *_INPUT)
def _adopt(run: Run) -> None:
    """Import author ids and scores from a legacy system."""
    with run.warehouse.transaction() as transaction:
        dimensions.adopt(
            transaction, tables.AUTHORS, run.data.read_checked("known_authors")
        )
    scoring.import_scores(
        run.warehouse,
        run.data.read_checked("post_scores"),
        run.data.read_checked("comment_scores"),
    )


@_command("ingest", *_INPUT, *_SELECTION, "--load-name")
def _ingest(run: Run) -> None:
    """Load raw posts and comments into the forum tables."""
    if not run.args.load_name:
        ingest.ingest(run.warehouse, *run.landed(), *run.selection())
    elif run.args.listings:
        ingest.ingest_by_listing(
            run.warehouse, *run.landed(), run.args.load_name, *run.selection()
        )
    else:
        raise SystemExit("--load-name needs at least one listing")


@_command("backfill", *_INPUT)
def _backfill(run: Run) -> None:
    """Merge a JSON Lines archive into the stored posts."""
    archives.backfill_posts(run.warehouse, run.data.read_checked("archive_lines"))


@_command("threads", *_INPUT)
def _threads(run: Run) -> None:
    """Load the nested comment trees of stored posts."""
    archives.unpack_threads(
        run.warehouse,
        run.data.read_checked("raw_threads"),
        run.warehouse.read(tables.POSTS),
    )
    archives.load_flattened_threads(run.warehouse)


@_command("score", *_INPUT, *_SCORER, "--kind", "--mode", "--look-back-days")
def _score(run: Run) -> None:
    """Score new items in the warehouse, or rescore recent ones."""
    kinds = run.args.kind or scoring.ITEM_KINDS
    look_back = timedelta(days=run.args.look_back_days)
    scoring.score_items(
        run.warehouse, kinds, run.scorer(), run.clock(), run.args.mode, look_back
    )


@_command("rollup", "--warehouse", *_SYMBOLS)
def _rollup(run: Run) -> None:
    """Refresh the daily sentiment table."""
    daily.refresh_daily(run.warehouse, run.symbols())


@_command("refresh", *_INPUT, *_SELECTION, *_SCORER, *_SYMBOLS)
def _refresh(run: Run) -> None:
    """Ingest, score and roll up."""
    refresh.full_refresh(
        run.warehouse,
        *run.landed(),
        run.scorer(),
        run.clock(),
        *run.selection(),
        run.symbols(),
    )


@_command("votes", *_INPUT)
def _votes(run: Run) -> None:
    """Update only the votes of stored items from raw rows, and recompute the affected days."""
    votes.refresh_votes(run.warehouse, *run.landed())


@_command("erase", *_INPUT)
def _erase(run: Run) -> None:
    """Remove the items that were last seen as deleted by their authors."""
    erasure.erase_items(run.warehouse, erasure.find_deleted_items(*run.landed()))


@_command("land", "--data", "--format", "--landing", "--name")
def _land(run: Run) -> None:
    """Write complete scraper runs to the landing folder that 'follow' streams from."""
    land_delivery(*run.landed(), run.args.landing, run.args.name)


@_command(
    "follow",
    *_INPUT,
    "--landing",
    "--every",
    *_SELECTION,
    *_SCORER,
    *_SYMBOLS,
    listings=(),
    limit=0,
)
def _follow(run: Run) -> None:
    """Incrementally refresh all tables from deliveries in a landing folder. Includes all posts by default."""
    deliveries = read_deliveries(run.spark, run.args.landing)
    job = refresh_job(
        deliveries, run.scorer(), run.clock, *run.selection(), run.symbols()
    )
    job.start(run.warehouse, run.args.every).awaitTermination()


@_command("whitelist", "--feeds", "--symbol-columns", "--output")
def _whitelist(run: Run) -> None:
    """Build the list of equity symbols from the exchanges' directory files."""
    lines = read_feed_files(run.spark, {path: path for path in run.args.feeds})
    whitelist.write_whitelist(lines, run.args.output, run.args.symbol_columns)


@_command("status", "--warehouse", "--superseded")
def _status(run: Run) -> None:
    """Show the row count of each table."""
    snapshot = run.warehouse.snapshot()
    if run.args.superseded:
        print(*snapshot.superseded_paths(), sep="\n")
    else:
        count_table_rows(snapshot).show(truncate=False)


@_command("compact", "--warehouse")
def _compact(run: Run) -> None:
    """Compact partitions fragmented by many small loads."""
    with run.warehouse.transaction() as transaction:
        for table in tables.CORE_TABLES:
            ingest.log_progress(table, compact(transaction, table))


@_command("queries")
def _queries(run: Run) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


@_command(
    "query",
    "query",
    "--data",
    "--output-dir",
    "--landing-dir",
    "--model-dir",
    "--clock",
    "--cutoff",
    "--save",
)
def _query(run: Run) -> None:
    """Run a named query on a folder of Parquet input tables."""
    query = discover_queries()[run.args.query]
    options = ("output_dir", "landing_dir", "model_dir", "clock", "cutoff")
    query_kwargs = {
        name: value for name in options if (value := getattr(run.args, name))
    }
    try:
        inspect.signature(query).bind(None, run.args.data, **query_kwargs)
    except TypeError as error:
        raise SystemExit(f"{run.args.query}: {error}") from error
    result = query(run.spark, run.args.data, **query_kwargs)
    if run.args.save:
        result.write.parquet(run.args.save)
    else:
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = ArgumentParser(prog="crowdtape", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (command, options, defaults) in _COMMANDS.items():
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(**defaults)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crowdtape").setLevel(logging.INFO)
    command, *_ = _COMMANDS[args.command]
    command(Run(args))
