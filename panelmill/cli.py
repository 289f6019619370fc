"""Command-line interface: ``python -m panelmill`` or ``spark-submit panelmill/__main__.py``."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from panelmill import queries
from panelmill.feeds import FeedCatalog
from panelmill.operators.cleaning import nullify_na_values, project_records
from panelmill.paths import SharedPath
from panelmill.plans.build import audit_and_extract_records, build_panel
from panelmill.plans.intake import archive_run, store_download
from panelmill.plans.resume import ResumableBuild
from panelmill.plans.sql_build import build_panel_in_sql
from panelmill.schema import CORE_INDICATORS
from panelmill.session import start_session
from panelmill.sources.landing import read_landed_feeds
from panelmill.sources.panel_folder import PanelFolder
from panelmill.sources.service import LiveService, build_feed_requests, fetch
from panelmill.sources.warehouse import Warehouse
from panelmill.workspace import release_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then clean up its intermediate tables."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    finally:
        release_scratch()


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in jobs and reports in :mod:`panelmill.queries`, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "panelmill", description="Build and analyse country panels."
    )
    commands = parser.add_subparsers(required=True)

    build = commands.add_parser(
        "build", help="write series, quality report, panels and chart data"
    )
    _add_build_options(build, "data")
    rerun_group = build.add_mutually_exclusive_group()
    rerun_group.add_argument(
        "--resume", action="store_true", help="skip the feeds finished before"
    )
    rerun_group.add_argument(
        "--archive", help="add the long panel to this folder's panel_archive"
    )
    build.set_defaults(run=_build)

    build_sql = commands.add_parser(
        "build-sql", help="write the same tables through the SQL edition"
    )
    _add_build_options(build_sql, "data_sql_test")
    build_sql.set_defaults(run=_build_in_sql)

    download = commands.add_parser(
        "download", help="add a download to a folder of tables"
    )
    download.add_argument("--tables", required=True, help="the folder of tables")
    _add_feed_options(download)
    download.set_defaults(run=_download)

    report = commands.add_parser("report", help="run a ready-made job or report")
    report.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see 'list'"
    )
    report.add_argument("--tables", required=True, help="the folder of input tables")
    report.add_argument(
        "--save", help="a new folder for the result; else its start is printed"
    )
    report.set_defaults(run=_report)

    commands.add_parser("list", help="list the ready-made jobs").set_defaults(run=_list)
    return parser


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--feeds", help="a JSON list of specs, in place of the table feed_specs"
    )
    parser.add_argument(
        "--connections", type=int, default=4, help="downloads at a time"
    )
    parser.add_argument("--areas-per-request", type=int, help="split downloads by area")
    parser.add_argument("--years-per-request", type=int, help="split downloads by year")


def _add_build_options(parser: argparse.ArgumentParser, out_dir: str) -> None:
    sources = parser.add_argument_group(
        "source", "Without any, the feeds are downloaded."
    )
    source = sources.add_mutually_exclusive_group()
    source.add_argument(
        "--tables", help="read raw_observations from this folder of tables"
    )
    source.add_argument(
        "--responses", help="read feed_responses from this folder of tables"
    )
    source.add_argument(
        "--files", help="read CSV files from one subfolder per feed name"
    )
    parser.add_argument("--out-dir", default=out_dir, help="default: %(default)s")
    parser.add_argument(
        "--indicators", nargs="+", default=CORE_INDICATORS, help="the wide columns"
    )
    parser.add_argument(
        "--na-values", nargs="+", default=(), help="codes that mean 'missing'"
    )
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break, which saves a pass",
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop on a bad logged response"
    )
    _add_feed_options(parser)


def _read_feeds(options: argparse.Namespace, tables_dir: str | None) -> FeedCatalog:
    if options.feeds:
        return FeedCatalog.from_json(
            SharedPath(start_session(), options.feeds).read_text()
        )
    if not tables_dir:
        raise SystemExit(
            "Give --feeds, or a folder of tables that holds the feed specs"
        )
    return Warehouse(start_session(), tables_dir).feeds


def _fetch(options: argparse.Namespace, feeds: FeedCatalog) -> DataFrame:
    chunk_sizes = options.areas_per_request, options.years_per_request
    requests = build_feed_requests(start_session(), feeds, *chunk_sizes)
    return fetch(
        requests, LiveService(options.connections), skip_empty=any(chunk_sizes)
    )


def _read_source(
    options: argparse.Namespace, suffix: str = ""
) -> tuple[DataFrame, FeedCatalog]:
    tables_dir = options.tables or options.responses
    feeds = _read_feeds(options, tables_dir)
    spark = start_session()
    folder = PanelFolder(spark, options.out_dir, suffix=suffix)
    if options.tables:
        records = project_records(Warehouse(spark, tables_dir).raw, feeds)
    elif options.responses:
        records = audit_and_extract_records(
            Warehouse(spark, tables_dir).responses, feeds, folder, options.strict
        )
    elif options.files:
        feed_dirs = {spec.feed_idx: f"{options.files}/{spec.name}" for spec in feeds}
        records = read_landed_feeds(
            spark, feed_dirs, feeds, multiline=not options.single_line
        )
    else:
        records = audit_and_extract_records(
            _fetch(options, feeds), feeds, folder, strict=True
        )
    return nullify_na_values(records, options.na_values), feeds


def _build(options: argparse.Namespace) -> None:
    started_at = datetime.now(UTC).replace(tzinfo=None)
    records, feeds = _read_source(options)
    if options.resume:
        ResumableBuild(records, feeds, options.out_dir, options.indicators).run()
    else:
        folder = build_panel(records, feeds, options.out_dir, options.indicators)
        if options.archive:
            archive_run(
                Warehouse(folder.spark, options.archive), folder.read_long(), started_at
            )
    print(f"The panels are in {options.out_dir}")


def _build_in_sql(options: argparse.Namespace) -> None:
    build_panel_in_sql(
        *_read_source(options, "_sql"), options.out_dir, options.indicators
    )
    print(f"The panels are in {options.out_dir}")


def _download(options: argparse.Namespace) -> None:
    feeds = _read_feeds(options, options.tables)
    store_download(
        Warehouse(start_session(), options.tables), _fetch(options, feeds), feeds
    )
    print(f"The download was added to {options.tables}")


def _report(options: argparse.Namespace) -> None:
    result = discover_queries()[options.name](start_session(), options.tables)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _list(_: argparse.Namespace) -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
