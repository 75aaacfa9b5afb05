"""Load FHIR bundles, build the patient and condition models, and run reports on them."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from chartlake.lakehouse import RoleMismatch, build_lakehouse
from chartlake.masking.catalog import ViewCatalog
from chartlake.masking.policies import PUBLIC_ROLE
from chartlake.masking.settings import Binding, MaskSettings
from chartlake.masking.views import read_as
from chartlake.models.patient_fields import NAMED_URLS, URLS_SETTING
from chartlake.models.runner import MODELS, run_models
from chartlake.plans import (
    analytics,
    incremental,
    loading,
    masking,
    quality,
    reports,
    silver,
    streams,
)
from chartlake.publishing import export_tables, store_model_views
from chartlake.quality.dates import InvalidDates
from chartlake.session import build_session, session_settings
from chartlake.sources.bronze import ERROR_MODES, UPLOAD_KEYS, BronzeTable, LoadAborted
from chartlake.sources.catalog import SOURCE_SETTING, Sources
from chartlake.sources.json_format import COMPRESSIONS, JsonFormat
from chartlake.sources.stages import directory_listing, list_folder, read_folder
from chartlake.sources.sync import sync_folder, sync_history
from chartlake.streaming.feeds import ingest_folder
from chartlake.workspace import expiring_steps

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        loading,
        silver,
        masking,
        quality,
        reports,
        incremental,
        analytics,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_FORMAT_FLAGS = [option.name for option in fields(JsonFormat) if option.type is bool]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show or write its result, and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:40}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.command == "job" and args.target and not _takes_target(JOBS[args.name]):
        parser.error(f"{args.name} stores no tables; use --output for its result")

    spark = build_session(args.local, dict(args.set))
    overrides = {URLS_SETTING: args.urls, SOURCE_SETTING + "bundles": args.bundles}
    settings = {key: value for key, value in overrides.items() if value}
    with session_settings(spark, settings), expiring_steps(spark):
        try:
            result = args.handler(spark, args)
        except (LoadAborted, InvalidDates, RoleMismatch) as error:
            print(f"stopped: {error}", file=sys.stderr)
            return 1
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=60)
    return 0


def _takes_target(job: Callable) -> bool:
    return "target" in inspect.signature(job).parameters


def _file_format(args: argparse.Namespace) -> JsonFormat:
    return JsonFormat(
        **{option.name: getattr(args, option.name) for option in fields(JsonFormat)}
    )


def _mask_settings(args: argparse.Namespace) -> MaskSettings:
    bindings = [Binding(*binding_args) for binding_args in args.bind]
    return MaskSettings(
        args.registry, bindings, with_defaults=not args.no_default_masks
    )


def _list(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the JSON files in a folder with their size and modification time."""
    if args.checksums:
        return directory_listing(read_folder(spark, args.source))
    return list_folder(spark, args.source)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load new files from a folder into a bronze table."""
    bronze = BronzeTable(spark, args.target)
    files = bronze.uploads_in(args.source)
    previous_version = bronze.table.version()
    bronze.load_new(files, _file_format(args), args.on_error, UPLOAD_KEYS)
    return (
        bronze.outcomes(files, previous_version, UPLOAD_KEYS).groupBy("status").count()
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the files in a folder whose content has changed, regardless of modification time."""
    bronze = BronzeTable(spark, args.target)
    run_no = sync_folder(bronze, args.source, _file_format(args))
    history = sync_history(bronze)
    return history.where(history.run_no == run_no).groupBy("arrival", "status").count()


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream files from a folder into a bronze table, reading only new and replaced files."""
    bronze = BronzeTable(spark, args.target)
    ingest_folder(
        args.source, bronze, _file_format(args), args.interval
    ).awaitTermination()
    return bronze.table.read().groupBy("status").count()


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the bronze table, the masked models and both reports from a folder of files."""
    options = _file_format(args), args.strict_dates, _mask_settings(args)
    lakehouse = build_lakehouse(spark, args.source, args.target, args.role, *options)
    return lakehouse.conditions_by_sex.orderBy("patient_count", ascending=False)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Persist both models as masked views over a bronze table for use in later sessions."""
    return store_model_views(spark, args.target, _mask_settings(args)).table.read()


def _view(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a view that an earlier run stored in its target folder."""
    catalog = ViewCatalog(spark, args.target)
    catalog.open(
        view for view in catalog.views() if view.name.upper() == args.name.upper()
    )
    return read_as(spark, args.name, args.role)


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the masked models and both reports as plain Parquet folders for a reporting tool."""
    bronze = Sources(spark).read("bundles")
    exported = export_tables(bronze, args.target, args.role, _mask_settings(args))
    return exported["conditions_by_sex"].orderBy("patient_count", ascending=False)


def _models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish silver models by name and report their counts."""
    return run_models(Sources(spark), args.names, args.target)


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in job on a folder of source tables."""
    return JOBS[args.name](
        spark, args.data, **({"target": args.target} if args.target else {})
    )


def _build_parser() -> argparse.ArgumentParser:
    common, folder, load, urls, masks = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="for Spark",
    )
    common.add_argument("--output", help="write the result to this new Parquet folder")
    common.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    folder.add_argument(
        "source", help="local or object-store folder of .json and .json.gz files"
    )
    load.add_argument("target", help="folder for the tables")
    load.add_argument("--compression", choices=COMPRESSIONS, default="auto")
    load.add_argument(
        "--max-unpacked-bytes", type=int, help="refuse gzip data beyond this size"
    )
    for flag in _FORMAT_FLAGS:
        load.add_argument("--" + flag.replace("_", "-"), action="store_true")
    urls.add_argument(
        "--urls", choices=NAMED_URLS, help="the feed's patient extension urls"
    )
    masks.add_argument("--registry", help="folder of stored policies and bindings")
    masks.add_argument(
        "--bind",
        nargs=3,
        action="append",
        default=[],
        metavar=("VIEW", "COLUMN", "POLICY"),
        help="mask a further column",
    )
    masks.add_argument(
        "--no-default-masks", action="store_true", help="use only those two"
    )

    parser = argparse.ArgumentParser(prog="chartlake", description=__doc__)
    parser.set_defaults(urls=None, bundles=None)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        command = subparsers.add_parser(
            name, help=handler.__doc__, parents=[*parents, common]
        )
        command.set_defaults(handler=handler)
        return command

    command = add_command("list", _list, folder)
    command.add_argument(
        "--checksums", action="store_true", help="also read each file for its MD5"
    )
    command = add_command("load", _load, folder, load)
    command.add_argument("--on-error", choices=ERROR_MODES, default="skip_file")
    add_command("sync", _sync, folder, load)
    command = add_command("watch", _watch, folder, load)
    command.add_argument(
        "--interval", help='keep running, and look every "5 minutes" or so'
    )
    command = add_command("run", _run, folder, load, urls, masks)
    command.add_argument(
        "--role", default=PUBLIC_ROLE, help="the role that the patients are for"
    )
    command.add_argument(
        "--strict-dates", action="store_true", help="stop at an invalid date"
    )
    command = add_command("export", _export, urls, masks)
    command.add_argument("target", help="folder for the four tables")
    command.add_argument(
        "--bundles", required=True, help="path (with a slash) or catalog table"
    )
    command.add_argument(
        "--role", default=PUBLIC_ROLE, help="the role that the tables are for"
    )
    command = add_command("publish", _publish, urls, masks)
    command.add_argument("target", help="folder whose table bronze the views read")
    command = add_command("view", _view)
    command.add_argument(
        "target", help="folder of the run or job that published the view"
    )
    command.add_argument("name")
    command.add_argument(
        "--role", default=PUBLIC_ROLE, help="the role that reads the view"
    )
    command = add_command("models", _models, urls)
    command.add_argument("names", nargs="+", choices=MODELS)
    command.add_argument(
        "--bundles", required=True, help="path (with a slash) or catalog table"
    )
    command.add_argument(
        "--target", help="store tables in this folder instead of making views"
    )
    command = add_command("job", _job, urls)
    command.add_argument("name", choices=JOBS, metavar="name")
    command.add_argument("data", help="folder of the source tables")
    command.add_argument(
        "--bundles", help="read the bundles from this path or table instead"
    )
    command.add_argument("--target", help="folder for the tables that the job stores")
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser
