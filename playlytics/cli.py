"""The command line. Each command is one Spark job, ready for spark-submit and any scheduler."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from playlytics.maintenance.backfill import backfill_fields
from playlytics.maintenance.compaction import DEFAULT_TARGET_BYTES, compact_stage
from playlytics.maintenance.erasure import erase_closed_accounts
from playlytics.marts.views import MART_DATABASE
from playlytics.plans.catalog import publish
from playlytics.plans.load import Loader, parse_day
from playlytics.plans.migration import migrate
from playlytics.reports import QUERIES
from playlytics.session import build_session
from playlytics.sources.broker import KafkaBroker, MessageSource, follow_json_lines
from playlytics.sources.dataset import STAGE_FOLDER, WAREHOUSE_FOLDER, Dataset
from playlytics.sources.files import Location
from playlytics.sources.stage import Stage
from playlytics.sources.warehouse import CORE_DATABASE, Warehouse
from playlytics.streaming.ingest import ingest
from playlytics.streaming.live_jobs import DELTA_TABLES, LIVE_JOBS
from playlytics.streaming.runner import DEFAULT_INTERVAL, Pace
from playlytics.topics import TOPICS, topic_named

LIVE_FOLDER = "live"

_CATALOG_SETTING = "spark.sql.catalogImplementation"

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Parsed = TypeVar("Parsed")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Bad arguments end the process before a session is opened."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playlytics").setLevel(logging.INFO)
    args.run(spark or build_session(f"playlytics {args.command}"), args)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream the topics into the stage."""
    stage = replace(_stage(spark, args), retention=args.retention, archive=args.archive)
    replayed = args.replay and Dataset(spark, args.replay).source_for(args.root)
    ingest(
        replayed or _build_source(spark, args),
        stage,
        args.topic or TOPICS,
        _build_stream_config(args),
    )


def _live(spark: SparkSession, args: Arguments) -> None:
    """Keep a live table current in ROOT/live/TABLE. With --drain, show it in the end."""
    if args.salts and args.table != "login_listens":
        raise SystemExit("only login_listens takes --salts")
    folder = f"{args.root}/{LIVE_FOLDER}/{args.table}"
    pace = _build_stream_config(args, args.horizon)
    inputs = (_build_source(spark, args), _stage(spark, args).read)
    options = _drop_none_values(salts=args.salts)
    _write_or_show(
        LIVE_JOBS[args.table].start(*inputs, folder, pace, **options).result(), args
    )


def _read_live(spark: SparkSession, args: Arguments) -> None:
    """Read a live table that is stored as deltas, while its job goes on."""
    table = DELTA_TABLES[args.table](spark, f"{args.root}/{LIVE_FOLDER}/{args.table}")
    _write_or_show(table.read(), args)


def _create_tables(spark: SparkSession, args: Arguments) -> None:
    """Create the warehouse tables that are missing, or replace all three."""
    root = Location(spark, args.root).uri
    if args.replace_with and Location(spark, args.replace_with).uri == root:
        raise SystemExit("the tables cannot be replaced with themselves")
    _warn_if_catalog_is_in_memory(spark)
    warehouse = _warehouse(spark, args)
    if args.format and args.format != warehouse.file_format:
        if Location(spark, warehouse.root).exists():
            raise SystemExit(
                f"the warehouse is stored as {warehouse.file_format}; use migrate"
            )
        warehouse = replace(warehouse, file_format=args.format)
    warehouse.record()
    for topic in TOPICS:
        table = warehouse.table(topic)
        if args.replace_with:
            table.create_or_replace(Dataset(spark, args.replace_with).core(topic))
        elif args.replace:
            table.create_or_replace()
        else:
            table.register()


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load one staged day of one topic, unless the warehouse has reached it."""
    _build_loader(spark, args).load_day(args.topic, args.day, args.reload)


def _load_daily(spark: SparkSession, args: Arguments) -> None:
    """Load the day before the run date for all topics."""
    _build_loader(spark, args).load_previous_day(
        args.run_date or dt.datetime.now(dt.UTC).date()
    )


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Load every staged day of a period that the warehouse has not reached."""
    _build_loader(spark, args).catch_up(args.topic, args.through, args.since)


def _reload_late(spark: SparkSession, args: Arguments) -> None:
    """Replace the days of a period that late events have added to."""
    _build_loader(spark, args).reload_late_days(args.topic, args.since, args.through)


def _publish_views(spark: SparkSession, args: Arguments) -> None:
    """Create or replace the five mart views."""
    _warn_if_catalog_is_in_memory(spark)
    _publish(spark, args)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Query the warehouse tables and the mart views."""
    _publish(spark, args)
    _write_or_show(spark.sql(args.statement), args)


def _migrate(spark: SparkSession, args: Arguments) -> None:
    """Copy the warehouse to that of another root, in another format, and verify the copy."""
    source = _warehouse(spark, args)
    root = f"{args.target_root}/{WAREHOUSE_FOLDER}"
    migrate(
        source,
        replace(source, root=root, database=args.database, file_format=args.format),
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a period of the stage in large files, which loads and queries then read."""
    compact_stage(
        _stage(spark, args), args.topic, (args.since, args.through), args.target_bytes
    )


def _erase_closed_accounts(spark: SparkSession, args: Arguments) -> None:
    """Erase the events of closed accounts from the stage."""
    erase_closed_accounts(_stage(spark, args))


def _add_fields(spark: SparkSession, args: Arguments) -> None:
    """Declare further fields of a topic, which the ingest decodes from its next start."""
    _stage(spark, args).add_fields(args.topic, args.fields)


def _backfill_fields(spark: SparkSession, args: Arguments) -> None:
    """Fill in added fields for the staged history, from the archived raw messages."""
    if left := backfill_fields(_stage(spark, args), args.topic):
        log.warning(
            "the archive does not cover these days, which stay as they are: %s", left
        )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over ROOT, which may also be a snapshot."""
    _write_or_show(QUERIES[args.name](spark, args.root), args)


def _build_source(spark: SparkSession, args: Arguments) -> MessageSource:
    if args.replay:
        return Dataset(spark, args.replay).replay
    if args.json_lines:
        return partial(follow_json_lines, spark, args.json_lines)
    return KafkaBroker(
        spark, args.brokers, args.starting_offsets, dict(args.option)
    ).subscribe


def _build_stream_config(args: Arguments, horizon: str | None = None) -> Pace:
    return Pace(None if args.drain else args.interval, args.partitions, horizon)


def _stage(spark: SparkSession, args: Arguments) -> Stage:
    return Stage(spark, f"{args.root}/{STAGE_FOLDER}")


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    recorded = Warehouse.open(spark, f"{args.root}/{WAREHOUSE_FOLDER}")
    return replace(recorded, **_drop_none_values(database=args.core_database))


def _publish(spark: SparkSession, args: Arguments) -> None:
    warehouse = _warehouse(spark, args)
    recorded = warehouse.manifest.read().get("mart_database", MART_DATABASE)
    publish(warehouse, args.mart_database or recorded)


def _warn_if_catalog_is_in_memory(spark: SparkSession) -> None:
    if spark.conf.get(_CATALOG_SETTING) == "in-memory":
        log.warning(
            "Spark's catalog is in memory, so other programs will not find these names. Set %s to "
            "hive, or have them call playlytics.plans.catalog.reopen after publish-views.",
            _CATALOG_SETTING,
        )


def _drop_none_values(**options: object) -> dict[str, object]:
    return {name: value for name, value in options.items() if value is not None}


def _build_loader(spark: SparkSession, args: Arguments) -> Loader:
    stage = _stage(spark, args)
    return Loader(stage.read, _warehouse(spark, args), stage.days)


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playlytics", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    day = _as_argument_type(parse_day)
    topic = _as_argument_type(topic_named)
    stream = _stream_options()
    period = _period_options()
    result = _result_options()

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        summary = inspect.getdoc(run)
        added = commands.add_parser(
            name,
            help=summary,
            description=summary,
            parents=[_location_options(), *shared],
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        return added

    ingesting = command(_ingest, stream)
    ingesting.add_argument(
        "--topic", type=topic, action="append", help="default: all three"
    )
    ingesting.add_argument(
        "--retention", help="forget staged files older than e.g. 30d"
    )
    ingesting.add_argument(
        "--no-archive",
        dest="archive",
        action="store_false",
        help="keep no raw messages",
    )
    command(_read_live, result).add_argument("table", choices=DELTA_TABLES)
    live = command(_live, stream, result)
    live.add_argument(
        "--salts", type=int, help="keys over which a session's half hour is spread"
    )
    live.add_argument("table", choices=LIVE_JOBS)
    live.add_argument(
        "--horizon", help="release state, and drop events, older than e.g. '7 days'"
    )

    creating = command(_create_tables)
    creating.add_argument(
        "--format", help="of a new warehouse's files; default: parquet"
    )
    replacing = creating.add_mutually_exclusive_group()
    replacing.add_argument("--replace", action="store_true", help="discard all rows")
    replacing.add_argument(
        "--replace-with", metavar="DATASET", help="restore this history"
    )

    load = command(_load)
    load.add_argument("topic", type=topic)
    load.add_argument("day", type=day, help="as dd.mm.yyyy")
    load.add_argument(
        "--reload", action="store_true", help="replace the day if it was loaded"
    )
    command(_load_daily).add_argument(
        "--run-date", type=day, help="dd.mm.yyyy; default: today"
    )
    command(_catch_up, period)
    command(_reload_late, period)

    command(_publish_views)
    command(_sql, result).add_argument("statement")
    command(_compact, period).add_argument(
        "--target-bytes", type=int, default=DEFAULT_TARGET_BYTES
    )
    command(_erase_closed_accounts)
    adding = command(_add_fields)
    adding.add_argument("topic", type=topic)
    adding.add_argument("fields", help="such as 'appBuild int'")
    command(_backfill_fields).add_argument("topic", type=topic)
    migrating = command(_migrate)
    migrating.add_argument("target_root")
    migrating.add_argument(
        "--format", required=True, help="of the copy's files, such as orc"
    )
    migrating.add_argument("--database", required=True, help="of the copy's tables")

    query = command(_query, result)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of those below"
    )
    summaries = {
        name: inspect.getdoc(run).splitlines()[0] for name, run in QUERIES.items()
    }
    query.epilog = "\n".join(
        f"{name}: {summary}" for name, summary in summaries.items()
    )
    return parser


def _location_options() -> argparse.ArgumentParser:
    place = argparse.ArgumentParser(add_help=False)
    place.add_argument(
        "--root", required=True, help="the folder with the stage and the warehouse"
    )
    place.add_argument(
        "--core-database", help=f"of the tables; at first {CORE_DATABASE}"
    )
    place.add_argument(
        "--mart-database", help=f"of the views; at first {MART_DATABASE}"
    )
    return place


def _stream_options() -> argparse.ArgumentParser:
    stream = argparse.ArgumentParser(add_help=False)
    origin = stream.add_mutually_exclusive_group(required=True)
    origin.add_argument("--brokers", help="Kafka bootstrap servers, as HOST:PORT,...")
    origin.add_argument(
        "--replay", metavar="DATASET", help="read archived messages instead"
    )
    origin.add_argument(
        "--json-lines", metavar="FOLDER", help="read FOLDER/TOPIC/* instead"
    )
    stream.add_argument(
        "--starting-offsets", default="earliest", help="where to start at first"
    )
    stream.add_argument(
        "--option",
        nargs=2,
        metavar=("KEY", "VALUE"),
        action="append",
        default=[],
        help="an option of the Kafka source, such as minPartitions 64",
    )
    stream.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="time between batches"
    )
    stream.add_argument(
        "--partitions", type=int, help="of shuffles and state; fixed at first"
    )
    stream.add_argument(
        "--drain", action="store_true", help="stop once the source is drained"
    )
    return stream


def _period_options() -> argparse.ArgumentParser:
    period = argparse.ArgumentParser(add_help=False)
    period.add_argument("topic", type=_as_argument_type(topic_named))
    period.add_argument(
        "since", type=_as_argument_type(parse_day), help="the first day, as dd.mm.yyyy"
    )
    period.add_argument(
        "through", type=_as_argument_type(parse_day), help="the last day, as dd.mm.yyyy"
    )
    return period


def _result_options() -> argparse.ArgumentParser:
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    result.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    return result


def _as_argument_type(parse: Callable[[str], Parsed]) -> Callable[[str], Parsed]:
    """Have argparse show why ``parse`` refused an argument."""

    def parse_argument(text: str) -> Parsed:
        try:
            return parse(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from None

    return parse_argument
