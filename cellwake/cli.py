"""The command line: ``python -m cellwake <command>``, or the same through ``spark-submit``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cellwake.jobs import (
    archive,
    corrections,
    deliveries,
    ingest,
    matrices,
    stay_refresh,
)
from cellwake.operators import privacy
from cellwake.plans import catalog
from cellwake.session import build_session
from cellwake.settings import (
    DEFAULT_ANCHOR_HOURS,
    DEFAULT_THRESHOLDS,
    AnchorHours,
    Period,
    Thresholds,
)
from cellwake.sources import readers, writers
from cellwake.streaming import (
    feed,
    file_ingest,
    positions,
    presence,
    silence,
    trajectories,
)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_thresholds(args: Namespace) -> Thresholds:
    return Thresholds(
        **{name: getattr(args, name) for name in asdict(DEFAULT_THRESHOLDS)}
    )


def _read(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    return readers.read_table(spark, table, getattr(args, table), args.format)


def _run_stream(job: DataStreamWriter, args: Namespace) -> None:
    if args.every:
        job.trigger(processingTime=args.every).start().awaitTermination()
    else:
        feed.run_available(job)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables."""
    query = catalog.discover_queries()[args.name]
    options = {name: getattr(args, name) for name in _get_query_options(query)}
    if "output" in inspect.signature(query).parameters:
        options["output"] = args.output
    result = query(spark, args.tables, **options)
    if args.result:
        writers.write_table(result, args.result)
    else:
        result.show(truncate=False)


def _od_matrix(spark: SparkSession, args: Namespace) -> None:
    """Store the matrix of trips and travellers between zones."""
    paths = args.signals, args.cells, args.output
    matrices.write_od_matrix(spark, *paths, args.format, _build_thresholds(args))


def _commute_matrix(spark: SparkSession, args: Namespace) -> None:
    """Store the matrix of users by home zone and work zone."""
    paths = args.signals, args.cells, args.output
    hours = AnchorHours(tuple(args.night), tuple(args.work))
    matrices.write_commute_matrix(
        spark, *paths, args.format, _build_thresholds(args), hours
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the new export files of a folder and quarantine their unreadable lines."""
    ingest.ingest_folder(spark, args.landing, args.output)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Store whole days of raw records, replacing these days and keeping the others."""
    writers.write_by_day(_read(spark, args, "signals"), args.archive)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Delete from an archive the rows of users who withdrew consent."""
    users = privacy.get_opted_out_users(_read(spark, args, "subscribers"))
    writers.write_table(archive.erase_users(args.archive, users), args.report)


def _merge_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Merge complete daily deliveries into a deduplicated store."""
    deliveries.merge_deliveries(_read(spark, args, "signals"), args.days, args.output)


def _start_store(spark: SparkSession, args: Namespace) -> None:
    """Fill a store of one row per record, into which corrections can then be merged."""
    corrections.start_store(_read(spark, args, "signals"), args.store)


def _merge_corrections(spark: SparkSession, args: Namespace) -> None:
    """Upsert re-exported lines into a store of one row per record."""
    corrections.merge_corrections(
        _read(spark, args, "signal_lines"), args.store, args.report
    )


def _refresh_stays(spark: SparkSession, args: Namespace) -> None:
    """Apply complete daily deliveries to a stored table of stays."""
    signals = _read(spark, args, "signals")
    cells = _read(spark, args, "cells")
    stay_refresh.refresh_stays(
        signals, cells, args.days, args.output, _build_thresholds(args)
    )


def _run_feed_job(
    job: Callable, spark: SparkSession, args: Namespace, **options
) -> None:
    cells = _read(spark, args, "cells")
    writer = job(
        spark, args.landing, cells, output=args.output, fmt=args.format, **options
    )
    _run_stream(writer, args)


def _live_presence(spark: SparkSession, args: Namespace) -> None:
    """Count the users per zone and slot on the live feed."""
    _run_feed_job(
        presence.presence_job, spark, args, slot_s=args.slot_s, delay_s=args.delay_s
    )


def _live_stays(spark: SparkSession, args: Namespace) -> None:
    """Emit stays from the live feed."""
    _run_feed_job(
        trajectories.stays_job,
        spark,
        args,
        delay_s=args.delay_s,
        limits=_build_thresholds(args),
    )


def _live_crossings(spark: SparkSession, args: Namespace) -> None:
    """Count the moves between zones per slot on the live feed."""
    _run_feed_job(
        trajectories.crossings_job,
        spark,
        args,
        slot_s=args.slot_s,
        delay_s=args.delay_s,
    )


def _live_surges(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert when the crowd at a venue doubles within an hour."""
    venues = readers.read_table(spark, "venues", args.venues)
    _run_feed_job(presence.surge_job, spark, args, venues=venues, delay_s=args.delay_s)


def _live_positions(spark: SparkSession, args: Namespace) -> None:
    """Keep the table of every user's latest position current."""
    _run_feed_job(positions.positions_job, spark, args)


def _live_machines(spark: SparkSession, args: Namespace) -> None:
    """Raise an alarm when a machine falls silent, and clear it when the machine returns."""
    subscribers = readers.read_table(spark, "subscribers", args.subscribers)
    limits = args.silence_s, args.delay_s
    job = silence.alarm_job(
        spark, args.landing, subscribers, args.output, *limits, args.format
    )
    _run_stream(job, args)


def _live_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load export files as they land."""
    _run_stream(file_ingest.ingest_job(spark, args.landing, args.output), args)


def _close_feed(spark: SparkSession, args: Namespace) -> None:
    """Mark the end of a feed for good, so that the live jobs close what is still open."""
    feed.close_feed(spark, args.landing, args.format)


def _period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split("/")))


_OPTION_TYPES = {int: int, str: str, date: date.fromisoformat, Period: _period}


def _get_query_options(query: Callable) -> dict[str, object]:
    """The parameters of a query that the command line can set, with their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {p.name: p.default for p in parameters if type(p.default) in _OPTION_TYPES}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_query_parsers(parser: ArgumentParser) -> None:
    names = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, query in sorted(catalog.discover_queries().items()):
        named = names.add_parser(name, help=_get_doc_summary(query).replace("%", "%%"))
        named.add_argument(
            "--tables", required=True, help="folder of <table>.parquet inputs"
        )
        named.add_argument(
            "--result", help="where to write the result; else it is previewed"
        )
        if "output" in inspect.signature(query).parameters:
            named.add_argument(
                "--output", help="folder for the tables that the query stores"
            )
        for option, default in _get_query_options(query).items():
            metavar = "FIRST/LAST" if isinstance(default, Period) else None
            parse = _OPTION_TYPES[type(default)]
            named.add_argument(
                _to_cli_flag(option), type=parse, default=default, metavar=metavar
            )


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each sets ``run`` to the function that carries it out."""
    fmt, limits, hours, days, trigger, delay = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    fmt.add_argument(
        "--format", choices=readers.FORMATS, default="parquet", help="of the inputs"
    )
    for name, default in asdict(DEFAULT_THRESHOLDS).items():
        limits.add_argument(
            _to_cli_flag(name), type=type(default), default=default, help=f"[{default}]"
        )
    for name, default in asdict(DEFAULT_ANCHOR_HOURS).items():
        hours.add_argument(
            _to_cli_flag(name),
            type=int,
            nargs=2,
            default=default,
            metavar=("FROM", "TO"),
        )
    days.add_argument("--days", type=date.fromisoformat, nargs="+", required=True)
    trigger.add_argument(
        "--every", help="such as '1 minute'; else stop when nothing is left"
    )
    delay.add_argument(
        "--delay-s", type=int, default=feed.ALLOWED_DELAY_S, help="allowed lateness"
    )

    parser = ArgumentParser(
        prog="cellwake", description="Analytics on signalling records."
    )
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def command(run: Callable, paths: str, *shared: ArgumentParser) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, parents=shared, help=_get_doc_summary(run))
        added.set_defaults(run=run)
        for path in paths.split():
            added.add_argument(_to_cli_flag(path), required=True, metavar="PATH")
        return added

    _add_query_parsers(command(_query, ""))
    command(_od_matrix, "signals cells output", fmt, limits)
    command(_commute_matrix, "signals cells output", fmt, limits, hours)
    command(_ingest, "landing output")
    command(_archive, "signals archive", fmt)
    command(_erase, "archive subscribers report", fmt)
    command(_merge_deliveries, "signals output", fmt, days)
    command(_start_store, "signals store", fmt)
    command(_merge_corrections, "signal_lines store report", fmt)
    command(_refresh_stays, "signals cells output", fmt, days, limits)
    on_feed = "landing cells output"
    for run, slot_s in ((_live_presence, 3600), (_live_crossings, 900)):
        slotted = command(run, on_feed, fmt, trigger, delay)
        slotted.add_argument(
            "--slot-s", type=int, default=slot_s, help="length of a slot"
        )
    command(_live_stays, on_feed, fmt, trigger, delay, limits)
    command(_live_surges, f"{on_feed} venues", fmt, trigger, delay)
    command(_live_positions, on_feed, fmt, trigger)
    watch = command(_live_machines, "landing subscribers output", fmt, trigger, delay)
    watch.add_argument(
        "--silence-s",
        type=int,
        default=silence.SILENCE_THRESHOLD_S,
        help="allowed silence",
    )
    command(_live_ingest, "landing output", trigger)
    command(_close_feed, "landing", fmt)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)
