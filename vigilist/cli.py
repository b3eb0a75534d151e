"""Command-line interface. Run ``python -m vigilist --help`` for usage."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vigilist.catalog import Query, discover_queries
from vigilist.plans.screening.search import CLEARING_NOTES
from vigilist.plans.sync import history, nightly, renumbering, repair
from vigilist.plans.sync.merging import RunStamp
from vigilist.session import build_session
from vigilist.sources.commits import ConcurrentCommitError
from vigilist.sources.list_store import ListStore
from vigilist.sources.settings import read_settings
from vigilist.sources.tables import TableFolder
from vigilist.sources.watchlists import MAIN, OWNERSHIP, Watchlist
from vigilist.streaming import hits, messages, names, pairs
from vigilist.streaming.jobs import StreamJob, read_parquet_stream, run_concurrently

_WATCHLISTS = {watchlist.name: watchlist for watchlist in (MAIN, OWNERSHIP)}
_STREAM_JOB_NAMES = (
    "intake",
    "keyword-alerts",
    "listed-parties",
    "pairs",
    "distinct-hits",
    "hourly-hits",
    "bursts",
    "names",
)


def _parse_utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_query_param(default: object, text: str) -> object:
    """Parse a query parameter using the type of its default value."""
    if isinstance(default, tuple):
        return tuple(_parse_query_param(default[0], item) for item in text.split(","))
    if isinstance(default, bool):
        return text.lower() in ("true", "yes", "1")
    return (
        _parse_utc_time(text) if isinstance(default, datetime) else type(default)(text)
    )


def _get_default_params(query: Query) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        df.show(args.show, truncate=60)


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        parameters = "".join(
            f" [{parameter}]" for parameter in _get_default_params(query)
        )
        print(f"{name}{parameters}\n    {inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    query = discover_queries().get(args.name)
    if query is None:
        raise LookupError(
            f"there is no query {args.name}; the 'queries' command lists them"
        )
    defaults = _get_default_params(query)
    overrides = {}
    for assignment in args.set:
        name, _, text = assignment.partition("=")
        if name not in defaults:
            raise LookupError(f"{args.name} has no parameter {name}")
        overrides[name] = _parse_query_param(defaults[name], text)
    _write_or_show(query(build_session(), args.data, **overrides), args)


def _build_sync_job(
    args: argparse.Namespace, run_time_utc: datetime
) -> nightly.SyncJob:
    stamp = RunStamp(run_time_utc, args.zone, args.actor)
    return nightly.SyncJob(
        stamp, main_groups=args.groups, strict=args.strict, buckets=args.buckets
    )


def _sync(args: argparse.Namespace) -> None:
    job = _build_sync_job(args, args.time)
    nightly.sync_both_lists(
        build_session(), args.data, args.store, job, adopt_entries=not args.from_nothing
    ).show()


def _backfill(args: argparse.Namespace) -> None:
    spark = build_session()
    tables = TableFolder(spark, args.data).verified(nightly.MAIN_INPUTS)
    store = nightly.open_store(spark, args.store, MAIN, tables)
    job = _build_sync_job(args, min(args.times))
    for run_id in history.backfill(
        tables, read_settings(tables["sync_settings"]), store, job, args.times
    ).values():
        print(run_id)


def _repair(args: argparse.Namespace) -> None:
    spark = build_session()
    for watchlist in _WATCHLISTS.values():
        store = nightly.open_store(
            spark, args.store, watchlist, TableFolder(spark, args.data)
        )
        repair.read_repair_changes(
            store, repair.repair_list(store, watchlist.feed_group, RunStamp(args.time))
        ).show()


def _renumber(args: argparse.Namespace) -> None:
    _write_or_show(
        renumbering.renumber_list(
            _open_existing_store(args, OWNERSHIP), RunStamp(args.time)
        ),
        args,
    )


def _list_runs(args: argparse.Namespace) -> None:
    for name, watchlist in _WATCHLISTS.items():
        store = ListStore(build_session(), args.store, watchlist)
        for run in store.runs:
            print(f"{name}\t{run.run_id}\t{run.folder}")


def _open_existing_store(args: argparse.Namespace, watchlist: Watchlist) -> ListStore:
    """Open a store, raising if it has no runs so that a mistyped path is not treated as an empty watchlist."""
    store = ListStore(build_session(), args.store, watchlist)
    if not store.runs:
        raise LookupError(f"no {watchlist.name} list is stored in {args.store}")
    return store


def _export(args: argparse.Namespace) -> None:
    store = _open_existing_store(args, _WATCHLISTS[args.list])
    _write_or_show(store.log(args.run) if args.log else store.entries(args.run), args)


def _verify(args: argparse.Namespace) -> None:
    spark = build_session()
    store = nightly.open_store(spark, args.store, MAIN, TableFolder(spark, args.data))
    history.reconcile_with_log(
        store.entries_before(args.run), store.entries(args.run), store.log(args.run)
    ).show()


def _export_as_of(args: argparse.Namespace) -> None:
    store = _open_existing_store(args, MAIN)
    _write_or_show(history.list_as_of(store.entries(), store.log(), args.time), args)


def _roll_back(args: argparse.Namespace) -> None:
    print(history.roll_back(_open_existing_store(args, MAIN), args.run, args.time))


def _build_stream_jobs(
    spark: SparkSession, args: argparse.Namespace
) -> list[StreamJob]:
    tables = TableFolder(spark, args.data)
    output_dir = args.output

    def read_stream(table: str) -> DataFrame:
        return read_parquet_stream(spark, f"{args.inbox}/{table}", table)

    match args.job:
        case "intake":
            return [
                messages.build_message_intake_job(read_stream("messages"), output_dir)
            ]
        case "keyword-alerts":
            return [
                messages.keyword_alerts(
                    read_stream("messages"), CLEARING_NOTES, output_dir
                )
            ]
        case "pairs":
            options = {
                "max_lateness": args.max_lateness,
                "reference_lanes": args.lanes,
                "id_lanes": args.id_lanes,
            }
            return [
                pairs.message_hit_pairs(
                    read_stream("messages"),
                    read_stream("screening_hits"),
                    output_dir,
                    **options,
                )
            ]
        case "distinct-hits":
            return [hits.distinct_hits(read_stream("screening_hits"), output_dir)]
        case "hourly-hits":
            return [
                hits.build_hourly_rule_hits_job(
                    read_stream("screening_hits"), output_dir
                )
            ]
        case "bursts":
            return [
                hits.build_hit_bursts_job(read_stream("screening_hits"), output_dir)
            ]
        case _ if not args.data:
            raise ValueError(f"the {args.job} stream also needs --data")
        case "listed-parties":
            return [
                messages.listed_parties(
                    read_stream("messages"), tables["list_entries"], output_dir
                )
            ]
        case _:
            mask = read_settings(tables["sync_settings"]).strength_mask
            upsert_job = names.build_main_list_upsert_job(
                read_stream("feed_names"),
                MAIN.entries_in(tables["list_entries"]),
                mask,
                output_dir,
            )
            return [
                upsert_job,
                names.build_name_quarantine_job(
                    read_stream("feed_names"), f"{output_dir}/quarantine"
                ),
            ]


def _run_streams(args: argparse.Namespace) -> None:
    run_concurrently(_build_stream_jobs(build_session(), args), args.every)


def _build_parser() -> argparse.ArgumentParser:
    data, store, output, sync = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data.add_argument(
        "--data", required=True, help="folder with the input tables, as <table>.parquet"
    )
    store.add_argument(
        "--store", required=True, help="folder that holds the lists and their logs"
    )
    output.add_argument(
        "--output",
        help="write all rows to this new folder instead of showing the first few",
    )
    output.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    output.add_argument("--show", type=int, default=20, metavar="ROWS")
    sync.add_argument(
        "--groups",
        type=int,
        nargs="+",
        default=[MAIN.feed_group],
        help="groups of the main list",
    )
    sync.add_argument(
        "--zone", default=RunStamp.local_zone, help="zone of the local time stamps"
    )
    sync.add_argument(
        "--actor", default=RunStamp.actor, help="name under which changes are recorded"
    )
    sync.add_argument(
        "--strict",
        action="store_true",
        help="stop instead of setting unusable feed values aside",
    )
    sync.add_argument(
        "--buckets",
        type=int,
        help="keep the lists in so many buckets, so later syncs shuffle less",
    )

    parser = argparse.ArgumentParser(
        prog="vigilist", description="Watchlist sync and screening analysis on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_arg = add_command(
        "sync", _sync, "Bring both lists in step with the feed.", data, store, sync
    )
    add_arg(
        "--time",
        type=_parse_utc_time,
        required=True,
        help="the run's time; repeat it to restart a failed run",
    )
    add_arg(
        "--from-nothing",
        action="store_true",
        help="start a new store empty instead of from list_entries",
    )

    add_arg = add_command(
        "backfill",
        _backfill,
        "Catch the main list up on missed runs.",
        data,
        store,
        sync,
    )
    add_arg("--times", type=_parse_utc_time, nargs="+", required=True)

    add_arg = add_command(
        "repair",
        _repair,
        "Rewrite padded references and retire doubled entries.",
        data,
        store,
    )
    add_arg(
        "--time",
        type=_parse_utc_time,
        required=True,
        help="the time under which the repair is logged",
    )

    add_arg = add_command(
        "renumber",
        _renumber,
        "Give new ids to ownership entries that share one.",
        store,
        output,
    )
    add_arg(
        "--time",
        type=_parse_utc_time,
        required=True,
        help="the time under which the changes are logged",
    )

    add_command("runs", _list_runs, "List the stored runs.", store)

    add_arg = add_command(
        "export", _export, "Read a stored list or its audit log.", store, output
    )
    add_arg("list", choices=list(_WATCHLISTS))
    add_arg("--log", action="store_true", help="the audit log instead of the entries")
    add_arg("--run", help="as left, or as logged, by this run")

    add_arg = add_command(
        "verify",
        _verify,
        "Check a run's audit rows against the main list before and after.",
        data,
        store,
    )
    add_arg("--run", required=True)

    add_arg = add_command(
        "as-of",
        _export_as_of,
        "Rebuild the main list as it stood at a past moment.",
        store,
        output,
    )
    add_arg("--time", type=_parse_utc_time, required=True)

    add_arg = add_command(
        "rollback", _roll_back, "Undo the latest run of the main list.", store
    )
    add_arg("--run", required=True, help="the id of that run")
    add_arg(
        "--time",
        type=_parse_utc_time,
        required=True,
        help="the time under which the undo is logged",
    )

    add_command(
        "queries", _list_queries, "List the named queries and their parameters."
    )

    add_arg = add_command("query", _run_query, "Run a named query.", data, output)
    add_arg("name")
    add_arg("--set", action="append", default=[], metavar="PARAMETER=VALUE")

    add_arg = add_command("stream", _run_streams, "Run a streaming job.")
    add_arg("job", choices=_STREAM_JOB_NAMES)
    add_arg(
        "--inbox",
        required=True,
        help="folder with one subfolder of arriving Parquet files per table",
    )
    add_arg("--output", required=True, help="folder for the job's table and checkpoint")
    add_arg(
        "--data",
        help="folder with list_entries and sync_settings, for listed-parties and names",
    )
    add_arg(
        "--every",
        help="keep running and look for files at this interval, such as '1 minute'",
    )
    add_arg(
        "--max-lateness",
        help="for pairs: forget rows after this time, such as '4 days'",
    )
    add_arg(
        "--lanes",
        type=int,
        help="with --max-lateness: over how many tasks to spread each reference and hour",
    )
    add_arg(
        "--id-lanes",
        type=int,
        help="with --max-lateness: the same for each message's hits of an hour",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vigilist").setLevel(logging.INFO)
    try:
        args.action(args)
    except (ValueError, LookupError, AnalysisException, ConcurrentCommitError) as error:
        print(f"vigilist: {error}", file=sys.stderr)
        return 1
    return 0
