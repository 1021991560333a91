"""The command line: ask the models, check and publish them, and keep stored tables current."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallystar.audits.reconcile import reconcile_models
from tallystar.audits.release import validate_models
from tallystar.functions.calendar import TimeWindow
from tallystar.models import MODELS
from tallystar.models.lineage import STATEMENT_LOOKUP
from tallystar.models.platform import PLATFORM
from tallystar.plans.edges import walk_edges
from tallystar.plans.model import Model
from tallystar.reports.catalog import discover_reports
from tallystar.session import create_session
from tallystar.sinks.buckets import BucketedFolder
from tallystar.sinks.layered_table import LayeredTable
from tallystar.sinks.publish import PublishError, publish, select_models, target_table
from tallystar.sinks.semantic import open_platform, open_published, semantic_rows
from tallystar.sinks.targets import CatalogTarget, FolderTarget, VersionedTarget
from tallystar.sinks.versions import DEFAULT_RETAINED_VERSIONS
from tallystar.sources.tables import MissingTableError, Tables
from tallystar.streaming.catalog import STREAM_INPUTS, STREAM_TABLES, build_job


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a model failed and 2 if the request was wrong."""
    options = _build_parser().parse_args(arguments)
    try:
        return options.run(options)
    except (ValueError, MissingTableError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def _describe(options: argparse.Namespace) -> int:
    if options.model is None:
        sections = {
            "Models": {name: model.comment for name, model in MODELS.items()},
            "Reports": {
                name: run.__doc__.splitlines()[0]
                for name, run in discover_reports().items()
            },
        }
    else:
        model = MODELS[options.model]
        sections = {
            "Joins": {
                path: f"{edge.table}: {edge.rule}"
                for path, edge in walk_edges(model.edges)
            },
            "Dimensions": {f.name: f"{f.label}. {f.comment}" for f in model.dimensions},
            "Measures": {f.name: f"{f.label}. {f.comment}" for f in model.measures},
        }
    for title, entries in sections.items():
        print(title)
        for name, description in entries.items():
            print(f"  {name:34}{description}")
    return 0


def _query(options: argparse.Namespace) -> int:
    model = PLATFORM if options.model == "platform" else MODELS[options.model]
    tables = _load_tables(options)
    if options.published:
        target = _build_target(options.folder, options.catalog)
        if model is PLATFORM:
            model, tables = open_platform(tables.spark, target)
        else:
            model, tables = open_published(tables.spark, target, options.model)
    result = model.query(
        tables,
        options.by,
        options.measures,
        where=options.where,
        window=_window(options),
        order_by=[f"-{options.highest}"] if options.highest else options.by,
        labels=options.labels,
    )
    _write_or_show(result, options)
    return 0


def _report(options: argparse.Namespace) -> int:
    report = discover_reports()[options.name]
    given = {"as_of": options.as_of, "window": _window(options)}
    period = {name: value for name, value in given.items() if value}
    if unknown := period.keys() - inspect.signature(report).parameters:
        raise ValueError(f"{options.name} takes no {' or '.join(sorted(unknown))}")
    tables = _load_tables(options)
    _write_or_show(report(tables.spark, tables, **period), options)
    return 0


def _publish(options: argparse.Namespace) -> int:
    refresh = {
        "since": options.since,
        "changed_only": options.changed_only,
        "keep": options.keep,
    }
    target = _build_target(options.to_folder, options.to_catalog, **refresh)
    try:
        outcomes = publish(
            _load_tables(options),
            MODELS.values(),
            target,
            content=semantic_rows if options.semantic else Model.rows,
            only=options.only,
            dry_run=options.dry_run,
        )
    except PublishError as failure:
        outcomes = failure.outcomes
    for outcome in outcomes:
        print(
            f"{outcome.status:7} {outcome.target_table} {outcome.error or ''}".rstrip()
        )
    return int(any(outcome.error for outcome in outcomes))


def _versions(options: argparse.Namespace) -> int:
    target = _build_target(options.folder, options.catalog, keep=options.keep)
    table = target.table(_get_session(), target_table(MODELS[options.model]))
    if options.roll_back:
        table.roll_back(options.roll_back)
    versions = table.kept()
    for version in versions:
        state = "live" if version is versions[-1] else "kept"
        rows = sum(day.rows for day in version.days)
        print(
            f"{state:7} version {version.number}: {rows} rows in {len(version.days)} days"
        )
    for address in table.leftovers():
        print(f"expired {address}")
    return 0


def _validate(options: argparse.Namespace) -> int:
    models = select_models(MODELS.values(), options.only)
    report = validate_models(_load_tables(options), models, _window(options))
    _write_or_show(report, options)
    return int(not report.filter("NOT passed").isEmpty())


def _reconcile(options: argparse.Namespace) -> int:
    models = select_models(MODELS.values(), options.only)
    report = reconcile_models(
        _load_tables(options), models, options.differences, _window(options)
    )
    _write_or_show(report.orderBy("passed", "model", "activity_date"), options)
    return int(not report.filter("NOT passed").isEmpty())


def _bucket(options: argparse.Namespace) -> int:
    tables = _load_tables(options)
    stored = BucketedFolder.create(
        tables.spark, options.to_folder, STATEMENT_LOOKUP.on, options.buckets
    )
    logs = [
        STATEMENT_LOOKUP.table,
        *(name for name in MODELS if STATEMENT_LOOKUP in MODELS[name].edges),
    ]
    for name in filter(tables.__contains__, logs):
        added = stored.catch_up(name, tables[name], MODELS[name].grain)
        print(f"added   {added} rows to {name}")
    return 0


def _stream(options: argparse.Namespace) -> int:
    layout = (options.monthly, options.buckets)
    job = build_job(
        options.name, _load_tables(options), options.landing, options.table, *layout
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
    return 0


def _table(options: argparse.Namespace) -> int:
    table = STREAM_TABLES[options.name](_get_session(), options.table, options.monthly)
    if options.compact:
        if not isinstance(table, LayeredTable):
            raise ValueError(f"the table of {options.name} has no layers")
        table.compact()
        for address in table.log.leftovers():
            print(f"expired {address}")
    else:
        _write_or_show(table.read(), options)
    return 0


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or create_session()


def _load_tables(options: argparse.Namespace) -> Tables:
    if options.folder:
        tables = Tables.from_folder(_get_session(), options.folder)
    else:
        tables = Tables.from_catalog(_get_session(), options.catalog)
    return (
        BucketedFolder(_get_session(), options.bucketed).over(tables)
        if options.bucketed
        else tables
    )


def _build_target(
    folder: str | None, namespace: str | None, **options
) -> VersionedTarget:
    return (
        FolderTarget(folder, **options)
        if folder
        else CatalogTarget(namespace, **options)
    )


def _window(options: argparse.Namespace) -> TimeWindow | None:
    return TimeWindow(*options.window) if options.window else None


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    shared_options = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    source, output, window, only, keep = shared_options
    origin = source.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--folder", help="folder that holds the source tables as Parquet"
    )
    origin.add_argument(
        "--catalog", help="catalog namespace that holds the source tables"
    )
    source.add_argument(
        "--bucketed", help="folder of bucketed tables to read in place of those"
    )
    output.add_argument(
        "--output", help="new folder for the whole result; otherwise it is printed"
    )
    output.add_argument("--show", type=int, default=100, help="how many rows to print")
    window.add_argument(
        "--window",
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("START", "END"),
        help="only fact rows from START up to but excluding END, in UTC",
    )
    only.add_argument("--only", help="models to work on, separated by commas")
    keep.add_argument(
        "--keep",
        type=int,
        default=DEFAULT_RETAINED_VERSIONS,
        help="versions that stay readable",
    )

    parser = argparse.ArgumentParser(prog="tallystar", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        run, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=summary, parents=parents
        )
        added.set_defaults(run=run)
        return added

    describe = command(
        _describe, "list all models and reports, or one model's joins and fields"
    )
    describe.add_argument("model", nargs="?", choices=MODELS, metavar="MODEL")

    query = command(_query, "compute measures by dimensions", source, window, output)
    query.add_argument("model", choices=[*MODELS, "platform"], metavar="MODEL|platform")
    query.add_argument("--by", nargs="+", default=[], help="dimensions to group by")
    query.add_argument("--measures", nargs="+", help="measures to compute; default all")
    query.add_argument("--where", help="SQL condition on dimensions")
    query.add_argument(
        "--highest", metavar="MEASURE", help="sort by this measure, descending"
    )
    query.add_argument(
        "--labels", action="store_true", help="name columns by their labels"
    )
    query.add_argument(
        "--published", action="store_true", help="read a --semantic publication"
    )

    report = command(_report, "run a ready-made report", source, window, output)
    report.add_argument(
        "--as-of", type=date.fromisoformat, help="day to count back from"
    )
    report.add_argument("name", choices=discover_reports(), metavar="NAME")

    publisher = command(
        _publish, "store each model's enriched rows", source, only, keep
    )
    target = publisher.add_mutually_exclusive_group(required=True)
    target.add_argument("--to-folder", help="folder for Parquet tables")
    target.add_argument("--to-catalog", help="existing catalog namespace")
    publisher.add_argument(
        "--since", type=date.fromisoformat, help="keep the days before this"
    )
    publisher.add_argument(
        "--changed-only", action="store_true", help="keep days with no new row"
    )
    publisher.add_argument(
        "--semantic", action="store_true", help="store all fields, defined"
    )
    publisher.add_argument(
        "--dry-run", action="store_true", help="only list the target tables"
    )

    versions = command(
        _versions, "list a published model's versions and expired data", keep
    )
    versions.add_argument("model", choices=MODELS, metavar="MODEL")
    published = versions.add_mutually_exclusive_group(required=True)
    published.add_argument("--folder", help="folder that it was published to")
    published.add_argument(
        "--catalog", help="catalog namespace that it was published to"
    )
    versions.add_argument(
        "--roll-back", type=int, metavar="VERSION", help="make it live again"
    )

    checking = (source, only, window, output)
    command(_validate, "check that joins keep every fact row once", *checking)

    reconcile = command(
        _reconcile, "list the rows that joins lose or double", *checking
    )
    reconcile.add_argument(
        "--differences", required=True, help="new folder for those rows"
    )

    bucket = command(
        _bucket, "add new lineage and statements to their common buckets", source
    )
    bucket.add_argument(
        "--to-folder", required=True, help="folder of the bucketed tables"
    )
    bucket.add_argument(
        "--buckets", type=int, required=True, help="how many, if it is new"
    )

    stream = command(_stream, "keep a stored table current from landing files", source)
    stream.add_argument("name", choices=STREAM_INPUTS)
    stream.add_argument(
        "--landing", required=True, help="folder with a subfolder for each log"
    )
    stream.add_argument("--table", required=True, help="folder of the stored table")
    stream.add_argument(
        "--monthly", action="store_true", help="partition a new table by month"
    )
    stream.add_argument(
        "--buckets", type=int, help="parts of new keyed state; default: the cores"
    )
    stream.add_argument(
        "--every", help="interval, such as '10 minutes'; default: catch up, stop"
    )

    table = command(_table, "read or compact the table that a stream keeps", output)
    table.add_argument("name", choices=STREAM_TABLES)
    table.add_argument("--table", required=True, help="folder of the stored table")
    table.add_argument(
        "--compact", action="store_true", help="merge its layers, even while it runs"
    )
    table.add_argument(
        "--monthly", action="store_true", help="partition it by month then"
    )
    return parser
