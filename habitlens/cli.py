"""Run a report, or a job that keeps its tables in an output folder."""

from __future__ import annotations

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from habitlens import settings
from habitlens.functions.dates import Days
from habitlens.jobs import incremental, load, maintenance, publish
from habitlens.jobs.refresh import SOURCE_PARTS, refresh
from habitlens.plans.catalog import PLANS
from habitlens.session import build_session
from habitlens.snapshot.history import outreach_history, get_previous_document
from habitlens.sources.database import Database
from habitlens.sources.tables import (
    Extracts,
    Source,
    scan_checked,
    scan_table,
    scan_tables,
)
from habitlens.storage.store import Store
from habitlens.streaming import activity, feeds, signups
from habitlens.streaming.sources import stream_files

# Each stream, named by the table it keeps, with the tables that it follows.
STREAMS = {
    "daily_active": (activity.stream_daily_active, ["activity"]),
    "checkins_24h": (activity.stream_checkins_24h, ["activity"]),
    "user_streaks": (activity.stream_user_streaks, ["activity"]),
    "signups": (signups.stream_signups, ["app_users"]),
    "first_checkins": (signups.stream_first_checkins, ["app_users", "activity"]),
    "edit_counts": (feeds.stream_log_counts, ["edit_log"]),
    "rating_histogram": (feeds.stream_rating_histogram, ["review_pages"]),
    "vitals_alerts": (feeds.stream_vitals_alerts, ["vitals_pages"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run its command."""
    args = _build_parser().parse_args(argv)
    if args.as_of:
        os.environ[settings.AS_OF] = args.as_of.isoformat()
    args.command(args)


def _resolve_source(
    spark: SparkSession, place: str, args: argparse.Namespace
) -> Source:
    """What a place on the command line means: a JDBC URL, a loaded store, a folder or a file."""
    tables = dict(args.table)
    if place.startswith("jdbc:"):
        return Database(
            place, settings.get_database_credentials(), tables, text_ids=args.text_ids
        )
    if place.endswith(".json"):
        return place
    store = Store(spark, place)
    if store.version:
        return store
    return Extracts(place, tables, args.text_ids) if tables or args.text_ids else place


def _list(_: argparse.Namespace) -> None:
    """List the reports."""
    for name, plan in PLANS.items():
        print(f"{name:28}{inspect.getdoc(plan)}")


def _run(args: argparse.Namespace) -> None:
    """Run a report, and show it or write it as Parquet."""
    spark = build_session()
    result = PLANS[args.name](spark, _resolve_source(spark, args.input, args))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.orderBy(*result.columns).show(args.rows, truncate=60)


def _refresh(args: argparse.Namespace) -> None:
    """Refresh the snapshot and publish it, sealed if a data key is set."""
    spark = build_session()
    key = settings.get_optional_key()
    places = dict.fromkeys(SOURCE_PARTS, args.input) | dict(args.source)
    sources = {
        name: _resolve_source(spark, place, args) for name, place in places.items()
    }
    store = refresh(
        spark,
        args.input,
        args.output,
        settings.get_as_of_time(),
        key,
        sources | dict.fromkeys(args.skip),
        args.repo,
        args.sealed_file,
        args.plain_file,
        Store(spark, args.user_days) if args.user_days else None,
    )
    print(
        json.dumps(
            {"published": publish.published_path(store, key), **store.notes}, indent=2
        )
    )


def _reseal(args: argparse.Namespace) -> None:
    """Publish the current snapshot again under the next data key."""
    old_key = settings.get_required_key()
    new_key = settings.get_required_key(settings.NEXT_DATA_KEY)
    store = Store(build_session(), args.output)
    publish.reencrypt_snapshot(store, old_key, new_key)
    print(publish.published_path(store, new_key))


def _load(args: argparse.Namespace) -> None:
    """Load the six app tables, and show how many rows were stored."""
    spark = build_session()
    store = Store(spark, args.output)
    load.load_source_tables(store, _resolve_source(spark, args.input, args))
    load.count_loaded_rows(store).groupBy("table_name").sum().show()


def _backfill(args: argparse.Namespace) -> None:
    """Recompute the history of the headline figures for a range of days."""
    spark = build_session()
    tables = scan_tables(
        spark, _resolve_source(spark, args.input, args), "app_users", "activity"
    )
    days = Days(args.first, args.last)
    run_at = settings.get_as_of_time().time()
    incremental.backfill_kpis(Store(spark, args.output), *tables, days, run_at)


def _merge(args: argparse.Namespace) -> None:
    """Merge the rows that have arrived since the last run into a stored table."""
    spark = build_session()
    source = _resolve_source(spark, args.input, args)
    log = scan_table(spark, source, incremental.INCREMENTAL_TABLES[args.name].input)
    incremental.merge_new_rows(
        Store(spark, args.output), args.name, log, args.increments
    )


def _stream(args: argparse.Namespace) -> None:
    """Keep a table current from the files that land in the input's table folders."""
    spark = build_session()
    start, followed = STREAMS[args.name]
    extracts = Extracts(args.input, dict(args.table), args.text_ids)
    fixed = partial(scan_table, spark, extracts)
    inputs: list[DataFrame] = [
        stream_files(
            spark, extracts.path(table), table, args.files_per_batch, args.text_ids
        )
        for table in followed
    ]
    if args.name == "signups":
        inputs.append(fixed("identities"))
    if args.name == "edit_counts":
        inputs.append(outreach_history(get_previous_document(fixed("snapshots"))))
    if args.name == "user_streaks" and os.environ.get(settings.AS_OF):
        start = partial(start, today=settings.get_as_of_time().date())
    start(*inputs, Store(spark, args.output), every=args.every).awaitTermination()


def _compact(args: argparse.Namespace) -> None:
    """Rewrite the small files that batches have added to a stored table as large ones."""
    before, after = maintenance.compact(Store(build_session(), args.output), args.name)
    print(f"{args.name}: {before} files before, {after} after")


def _purge(args: argparse.Namespace) -> None:
    """Remove the users that the input no longer has from the loaded app tables."""
    spark = build_session()
    users = scan_checked(
        spark, _resolve_source(spark, args.input, args), "app_users", extra_columns=True
    )
    maintenance.purge_deleted_users(Store(spark, args.output), users).show()


def _superseded(args: argparse.Namespace) -> None:
    """List the folders of an output that its current tables no longer need."""
    for path in Store(build_session(), args.output).superseded():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="habitlens", description=__doc__)
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the run time in UTC (default: now)",
    )
    parser.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("OURS", "YOURS"),
        help="the name that a table has in your database or folder",
    )
    parser.add_argument(
        "--text-ids", action="store_true", help="user ids are text, not numbers"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[argparse.Namespace], None],
        *folders: str,
        names: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = inspect.getdoc(command)
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        if names:
            options.add_argument(
                "name", choices=names, metavar="name", help="one of %(choices)s"
            )
        for folder in folders:
            options.add_argument(folder)
        return options

    add(_list)

    options = add(_run, "input", names=list(PLANS))
    options.add_argument("--output", help="a new folder to write the result to")
    options.add_argument("--rows", type=int, default=50, help="how many rows to show")

    options = add(_refresh, "input", "output")
    options.add_argument(
        "--user-days",
        metavar="FOLDER",
        help="where user_days is merged; spares old check-ins",
    )
    options.add_argument(
        "--source",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PLACE"),
        help="read a source from another folder, a loaded store, a JDBC URL or a file of counts",
    )
    options.add_argument("--skip", action="append", default=[], choices=SOURCE_PARTS)
    options.add_argument(
        "--repo", action="append", help="list exactly these repos, in this order"
    )
    options.add_argument(
        "--sealed-file", help="an existing encrypted snapshot to start from"
    )
    options.add_argument(
        "--plain-file", help="an existing plain snapshot to start from"
    )

    add(_reseal, "output")
    add(_load, "input", "output")

    options = add(_backfill, "input", "output")
    options.add_argument("--first", type=date.fromisoformat, required=True)
    options.add_argument("--last", type=date.fromisoformat, required=True)

    options = add(_merge, "input", "output", names=list(incremental.INCREMENTAL_TABLES))
    options.add_argument(
        "--increments", type=int, default=1, help="commit in this many steps"
    )

    options = add(_stream, "input", "output", names=list(STREAMS))
    options.add_argument("--every", help="keep running at an interval like '5 minutes'")
    options.add_argument("--files-per-batch", type=int, default=1000)

    add(_compact, "name", "output")
    add(_purge, "input", "output")
    add(_superseded, "output")
    return parser
