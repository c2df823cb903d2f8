"""Command-line interface. Run `python -m riskloom ...` or pass `riskloom/__main__.py` to spark-submit."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskloom import learning, plans, streaming
from riskloom.adapters import ALL_ADAPTERS, BY_NAME
from riskloom.ingest.audit import audit_landing_folder
from riskloom.ingest.in_parts import FileIngest
from riskloom.ingest.store import QUARANTINE, UploadStore
from riskloom.plans.bounty_export import export_reports
from riskloom.session import build_session
from riskloom.sources.files import as_uploads, list_files
from riskloom.sources.tables import SCHEMAS
from riskloom.storage.store import Store

DEFAULT_SHOW_ROWS = 20


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that take `(spark, data_dir)` and return a DataFrame, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming, learning)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, _is_job)
        if function.__module__ == module.__name__
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if any file is rejected or fails the audit, or there is nothing to export."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    return options.command(options)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def _list_jobs(options: argparse.Namespace) -> int:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(options: argparse.Namespace) -> int:
    job = discover_jobs()[options.job]
    if options.store and "store_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} keeps no store")
    result = job(
        build_session(options.master),
        options.data,
        **({"store_dir": options.store} if options.store else {}),
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(DEFAULT_SHOW_ROWS)
    return 0


def _load_files(options: argparse.Namespace) -> int:
    if options.adapter not in BY_NAME and not options.catalog:
        raise SystemExit(
            f"{options.adapter} needs --catalog; the built-in adapters are {', '.join(BY_NAME)}"
        )
    spark = build_session(options.master)
    if options.catalog:
        ingest = FileIngest(
            ALL_ADAPTERS,
            spark.read.schema(SCHEMAS["adapters"]).parquet(options.catalog),
        )
    else:
        ingest = FileIngest([BY_NAME[options.adapter]])
    uploads = as_uploads(
        list_files(spark, options.paths),
        options.adapter,
        options.product,
        options.media_type,
    )
    store = UploadStore(spark, options.store)
    store.load(uploads, ingest)

    rejected_df = store.read(QUARANTINE).join(uploads, "upload_id", "left_semi")
    rejected_count = rejected_df.count()
    print(f"{uploads.count() - rejected_count} accepted, {rejected_count} refused")
    for row in rejected_df.select("file_name", "refusal").take(DEFAULT_SHOW_ROWS):
        print(f"{row.file_name}: {row.refusal}")
    return 1 if rejected_count else 0


def _audit_folder(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    audit_df = audit_landing_folder(
        Store(spark, options.store),
        options.folder,
        spark.read.parquet(options.manifest),
    )
    failed_df = audit_df.where("verdict != 'intact'")
    failed_count = failed_df.count()
    print(f"{audit_df.count() - failed_count} intact, {failed_count} not")
    for row in failed_df.orderBy("relative_path").take(DEFAULT_SHOW_ROWS):
        print(f"{row.relative_path}: {row.verdict}")
    return 1 if failed_count else 0


def _export_bounty(options: argparse.Namespace) -> int:
    export = export_reports(
        build_session(options.master),
        options.data,
        options.output,
        programs=options.programs or None,
        only_pending=not options.all_states,
        use_details=not options.summaries_only,
    )
    return 0 if export.path else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Conform and analyse security scanner exports."
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has chosen one"
    )
    commands = parser.add_subparsers(required=True)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", help="run a job on a folder of landed tables")
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run.add_argument("--data", required=True, help="folder of landed tables")
    run.add_argument("--store", help="folder of the job's stored tables")
    run.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    run.set_defaults(command=_run_job)

    load = commands.add_parser("load", help="load one tool's report files into a store")
    load.add_argument("paths", nargs="+", help="files or folders")
    load.add_argument("--adapter", required=True)
    load.add_argument("--store", required=True)
    load.add_argument("--product", default="", help="what was scanned")
    load.add_argument(
        "--media-type", help="overrides the type that a file's extension suggests"
    )
    load.add_argument(
        "--catalog",
        help="Parquet table of registered adapters and their header mappings",
    )
    load.set_defaults(command=_load_files)

    audit = commands.add_parser("audit", help="compare a folder tree with its manifest")
    audit.add_argument("folder")
    audit.add_argument(
        "--manifest",
        required=True,
        help="Parquet table of relative_path, size_bytes and sha256",
    )
    audit.add_argument("--store", help="folder for the audit table")
    audit.set_defaults(command=_audit_folder)

    export = commands.add_parser(
        "export-bounty", help="write landed bug-bounty reports as CSV"
    )
    export.add_argument("programs", nargs="*", help="program slugs; by default all")
    export.add_argument("--data", required=True, help="folder of landed tables")
    export.add_argument("--output", required=True, help="new folder for the CSV files")
    export.add_argument(
        "--all-states", action="store_true", help="do not filter by workflow state"
    )
    export.add_argument(
        "--summaries-only",
        action="store_true",
        help="with --all-states, read no details",
    )
    export.set_defaults(command=_export_bounty)
    return parser
