"""The command line: one subcommand per job, for a scheduler to call.

Every job works off what is new, logs what it did, and exits.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

from changeflow.feeds import FEEDS
from changeflow.functions.clock import calendar_day
from changeflow.functions.csv import TIMESTAMP_FORMAT
from changeflow.functions.names import normalize_schema
from changeflow.plans import maintenance
from changeflow.plans.batch import BatchMerge
from changeflow.plans.chain import Chain, SilverJob
from changeflow.plans.rebuild import rebuild_silver, roll_back
from changeflow.plans.targets import SequencedTarget, StrictOptions
from changeflow.plans.watermarks import CONTROL_TABLE
from changeflow.session import build_session
from changeflow.sources import catalog
from changeflow.sources.csv_feed import export_feeds
from changeflow.sources.lakehouse import Lakehouse, TableName
from changeflow.sources.logs import ParquetLog
from changeflow.spec import INGESTION_TIME, TableSpec
from changeflow.streaming.ingest import ingest_feed, ingest_feeds
from changeflow.streaming.silver import merge_stream, run_flow

type Arguments = argparse.Namespace

_SPEC_HELP = f"{', '.join(FEEDS)}, or a JSON file with the fields of a TableSpec"


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    lake = Lakehouse.under(build_session(f"changeflow {args.command}"), args.root)
    lake = replace(
        lake,
        landing=args.landing or lake.landing,
        checkpoints=args.checkpoints or lake.checkpoints,
        layers=dict(args.layer_location),
    )
    if path := getattr(args, "source_path", None):
        lake = replace(
            lake, external={_source_table(args): ParquetLog(lake.spark, path)}
        )
    args.run(lake, args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="changeflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[[Lakehouse, Arguments], None],
        *option_groups: Callable[[argparse.ArgumentParser], None],
    ) -> Callable[..., argparse.Action]:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for add_options in (_locations, *option_groups):
            add_options(sub)
        return sub.add_argument

    option = command(ingest, _one_table, _batch_size)
    option(
        "--spec",
        type=_spec,
        help="take column types from this spec instead of inferring them",
    )
    option(
        "--timestamp-format",
        help=f"a Spark datetime pattern; by default {TIMESTAMP_FORMAT}",
    )

    option = command(ingest_all)
    option("--layer", required=True)
    option("--schema", required=True)
    option(
        "--timestamp-format",
        action="append",
        default=[],
        type=_pair,
        metavar="FEED=PATTERN",
    )

    command(stream, _source_and_target, _strict_options)

    option = command(batch, _source_and_target, _strict_options)
    option(
        "--control-layer", required=True, help=f"the layer of the table {CONTROL_TABLE}"
    )
    option(
        "--watermark-column",
        default=INGESTION_TIME,
        help="the time that tells what is new",
    )
    option(
        "--span-hours",
        type=float,
        help="work off the backlog in batches of this length",
    )

    command(flow, _source_and_target, _batch_size)

    option = command(chain, _strict_options)
    option(
        "--environment",
        required=True,
        help="the prefix of the layers, such as dev or prod",
    )
    option("--schema", required=True)
    option("--table", required=True, help="the feed's landing folder and bronze table")
    option("--spec", type=_spec, required=True, help=_SPEC_HELP)
    option("--job", type=SilverJob, choices=list(SilverJob), required=True)

    option = command(rebuild, _source_and_target)
    option(
        "--as-of",
        type=datetime.fromisoformat,
        help="use only what had arrived by then (UTC)",
    )
    option(
        "--discard-later",
        action="store_true",
        help="let --as-of set back an existing table",
    )

    option = command(add_columns, _one_table)
    option("columns", nargs="+", type=_pair, metavar="NAME=TYPE")

    option = command(rollback, _source_and_target)
    option(
        "--day",
        type=date.fromisoformat,
        required=True,
        help="the ingestion day to withdraw",
    )

    option = command(purge, _one_table)
    option("--spec", type=_spec, required=True, help=_SPEC_HELP)
    option(
        "--before",
        type=datetime.fromisoformat,
        required=True,
        help="an ingestion time (UTC)",
    )

    option = command(export)
    option("datasets", nargs="+", type=_pair, metavar="NAME=PARQUET_PATH")

    option = command(compact, _one_table)
    option("--rows-per-file", type=int, default=maintenance.ROWS_PER_FILE)

    option = command(recluster, _one_table)
    option("--spec", type=_spec, required=True, help=_SPEC_HELP)
    option("--rows-per-file", type=int, default=maintenance.ROWS_PER_FILE)

    command(publish, _one_table)
    return parser


def ingest(lake: Lakehouse, args: Arguments) -> None:
    """Load the new CSV files of a landing folder into bronze."""
    declared, pattern = None, TIMESTAMP_FORMAT
    if args.spec:
        declared = args.spec.columns
        pattern = args.spec.timestamp_format
    ingest_feed(
        lake,
        _table(args),
        declared,
        args.timestamp_format or pattern,
        **_rate_limit_options(args),
    )


def ingest_all(lake: Lakehouse, args: Arguments) -> None:
    """Load every landing folder into the bronze table of its name."""
    ingest_feeds(lake, args.layer, args.schema, dict(args.timestamp_format))


def stream(lake: Lakehouse, args: Arguments) -> None:
    """Stream new bronze rows into silver under the strict rules."""
    merge_stream(
        lake,
        _source_table(args),
        _target_table(args),
        args.spec,
        _build_strict_options(args),
    )


def batch(lake: Lakehouse, args: Arguments) -> None:
    """Merge the bronze rows past a stored watermark into silver under the strict rules."""
    control = TableName(args.control_layer, args.schema, CONTROL_TABLE)
    job = BatchMerge(
        lake,
        _source_table(args),
        _target_table(args),
        control,
        args.spec,
        args.watermark_column,
        _build_strict_options(args),
    )
    if args.span_hours is None:
        job.run()
    else:
        job.catch_up(timedelta(hours=args.span_hours))


def flow(lake: Lakehouse, args: Arguments) -> None:
    """Stream new bronze rows into a declared silver table in which the highest sequence wins."""
    run_flow(
        lake,
        _source_table(args),
        _target_table(args),
        args.spec,
        **_rate_limit_options(args),
    )


def chain(lake: Lakehouse, args: Arguments) -> None:
    """Ingest a feed, then run one of the three silver jobs on it."""
    Chain(
        lake,
        args.environment,
        args.schema,
        args.table,
        args.spec,
        _build_strict_options(args),
    ).run(args.job)


def rebuild(lake: Lakehouse, args: Arguments) -> None:
    """Rebuild a silver table from bronze, as of now or of a past moment."""
    rebuild_silver(
        lake,
        _source_table(args),
        _target_table(args),
        args.spec,
        args.as_of,
        discard_later=args.discard_later,
    )


def add_columns(lake: Lakehouse, args: Arguments) -> None:
    """Add columns to a silver table. Its job fills them from the next run on."""
    columns = normalize_schema(
        {name.lower(): sql_type for name, sql_type in args.columns}
    )
    lake.keyed(_table(args), keys=()).add_columns(columns)


def rollback(lake: Lakehouse, args: Arguments) -> None:
    """Take one day's deliveries out of a table that the flow keeps."""
    silver = SequencedTarget(lake, _target_table(args), args.spec)
    roll_back(
        lake.source(_source_table(args)),
        silver,
        calendar_day(INGESTION_TIME) == args.day,
    )


def purge(lake: Lakehouse, args: Arguments) -> None:
    """Forget the old deletes of a table that the flow keeps."""
    maintenance.purge_tombstones(lake.keyed(_table(args), args.spec.keys), args.before)


def export(lake: Lakehouse, args: Arguments) -> None:
    """Write Parquet datasets into the landing folder as CSV change feeds."""
    datasets = {name: lake.spark.read.parquet(path) for name, path in args.datasets}
    export_feeds(datasets, lake.landing)


def compact(lake: Lakehouse, args: Arguments) -> None:
    """Pack the small files of a bronze table into a few large ones per day."""
    maintenance.compact_by_day(lake.log(_table(args)), args.rows_per_file)


def recluster(lake: Lakehouse, args: Arguments) -> None:
    """Rewrite a silver table as even files with disjoint key ranges."""
    maintenance.recluster(lake.keyed(_table(args), args.spec.keys), args.rows_per_file)


def publish(lake: Lakehouse, args: Arguments) -> None:
    """Enter a table in a catalog that doesn't know it yet, as every write does too."""
    name = lake.catalog_name(_table(args))
    catalog.show(name, lake.open(_table(args)))
    print(name)


def _locations(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--root", required=True, help="holds tables/, checkpoints/ and landing/"
    )
    parser.add_argument("--landing", help="the landing folder, if it lies elsewhere")
    parser.add_argument(
        "--checkpoints", help="the checkpoint folder, if it lies elsewhere"
    )
    parser.add_argument(
        "--layer-location",
        action="append",
        default=[],
        type=_pair,
        metavar="LAYER=PATH",
        help="a layer that lies elsewhere; may be repeated",
    )


def _one_table(parser: argparse.ArgumentParser) -> None:
    for part in ("layer", "schema", "table"):
        parser.add_argument(f"--{part}", required=True)


def _source_and_target(parser: argparse.ArgumentParser) -> None:
    for part in ("source-layer", "target-layer", "schema", "table"):
        parser.add_argument(f"--{part}", required=True)
    parser.add_argument(
        "--source-path", help="Parquet files that another writer keeps as bronze"
    )
    parser.add_argument(
        "--target-table", help="the silver table, if it isn't named as --table"
    )
    parser.add_argument("--spec", type=_spec, required=True, help=_SPEC_HELP)


def _batch_size(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--max-files", type=int, help="cut a backlog into batches of so many files"
    )


def _strict_options(parser: argparse.ArgumentParser) -> None:
    flags = {
        "--refuse-null-keys": "fail a batch that would insert a null key",
        "--load-by-load": "merge each ingestion time as a batch of its own",
    }
    for flag, meaning in flags.items():
        parser.add_argument(flag, action="store_true", help=meaning)


def _spec(text: str) -> TableSpec:
    try:
        return FEEDS.get(text) or TableSpec(**json.loads(Path(text).read_text()))
    except (OSError, TypeError, ValueError) as problem:
        raise argparse.ArgumentTypeError(str(problem)) from problem


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return name, value


def _table(args: Arguments) -> TableName:
    return TableName(args.layer, args.schema, args.table)


def _source_table(args: Arguments) -> TableName:
    return TableName(args.source_layer, args.schema, args.table)


def _target_table(args: Arguments) -> TableName:
    return TableName(args.target_layer, args.schema, args.target_table or args.table)


def _rate_limit_options(args: Arguments) -> dict[str, int]:
    return {"maxFilesPerTrigger": args.max_files} if args.max_files else {}


def _build_strict_options(args: Arguments) -> StrictOptions:
    return StrictOptions(args.refuse_null_keys, args.load_by_load)
