"""The command line, for schedulers: the daily work on a project, and its upkeep.

The exit code is 0 on success, and 1 if a call is refused, a load stops or a check fails.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakeward.errors import ChecksFailed, LakewardError, SliceError
from lakeward.ingestion import Ingestion
from lakeward.mapping import LoadOptions, Project, SliceArguments
from lakeward.mapping.slices import CALENDAR_WIDTHS, slice_label
from lakeward.operators.compaction import compact
from lakeward.plans.reload import backfill
from lakeward.profiling.drafting import infer_mapping
from lakeward.session import build_session
from lakeward.sources.line_tables import read_folder_as_line_table

_OPTIONS = [option.name for option in fields(LoadOptions)]
_MAX_SHOW_ROWS = 2**31 - 1


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        project = Project.from_file(args.project)
        if args.flow:
            project.flow(args.flow)
        ingestion = Ingestion(
            SparkSession.getActiveSession() or build_session(), project
        )
        if args.flow and args.provision_first:
            ingestion.provision(args.flow)
        args.run(ingestion, args)
    except LakewardError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _provision(ingestion: Ingestion, args: argparse.Namespace) -> None:
    call = {"repair": args.repair, "dry_run": args.dry_run}
    for statement in ingestion.provision(args.flow, args.table, **call):
        print(f"{statement};")


def _upload(ingestion: Ingestion, args: argparse.Namespace) -> None:
    files = [
        file if "://" in file else f"file://{Path(file).absolute()}"
        for file in args.files
    ]
    ingestion.upload(args.flow, args.table, _parse_slice(ingestion, args.slice), files)


def _load(ingestion: Ingestion, args: argparse.Namespace) -> None:
    results = ingestion.load_flow(
        args.flow,
        _parse_slice(ingestion, args.slice),
        tables=args.table,
        options=LoadOptions(**{name: getattr(args, name) for name in _OPTIONS}),
        add_partition=args.add_partition,
        full_refresh=args.full_refresh,
        dry_run=args.dry_run,
    )
    for result in results:
        print(
            f"{result.table} {slice_label(result.slice)}: {result.rows_written} rows written"
        )
        if args.dry_run:
            result.rows.show()


def _check(ingestion: Ingestion, args: argparse.Namespace) -> None:
    try:
        _show_report(
            ingestion.check(
                args.flow, _parse_slice(ingestion, args.slice), tables=args.table
            )
        )
    except ChecksFailed as failure:
        _show_report(failure.report)
        raise


def _document(ingestion: Ingestion, args: argparse.Namespace) -> None:
    _show_report(ingestion.document(args.flow, args.table))


def _purge(ingestion: Ingestion, args: argparse.Namespace) -> None:
    ingestion.purge(args.flow, args.table, _parse_slice(ingestion, args.slice))


def _backfill(ingestion: Ingestion, args: argparse.Namespace) -> None:
    backfill(
        ingestion.spark,
        ingestion.mapping(args.flow, args.table),
        first=_parse_slice(ingestion, args.first),
        last=_parse_slice(ingestion, args.last),
        progress_folder=args.progress_folder,
        slices_per_step=args.slices_per_step,
        on_progress=lambda step: print("loaded", *map(slice_label, step)),
    )


def _compact(ingestion: Ingestion, args: argparse.Namespace) -> None:
    compact(ingestion.spark, ingestion.mapping(args.flow, args.table).lake)


def _draft(ingestion: Ingestion, args: argparse.Namespace) -> None:
    zones = ingestion.project.zones
    draft = infer_mapping(
        read_folder_as_line_table(ingestion.spark, zones.raw_root, args.folder), zones
    )
    if draft is None:
        raise LakewardError(f"there is nothing to draft from in {args.folder}")
    print(draft.to_toml())


def _show_report(report: DataFrame) -> None:
    report.show(_MAX_SHOW_ROWS, truncate=False)


def _parse_slice(ingestion: Ingestion, text: str) -> SliceArguments:
    """Read ``year=2024,month=3``. Digits are a number only where the partition has a width."""
    numeric = {*CALENDAR_WIDTHS, *ingestion.project.slice_digits}
    arguments = {}
    for pair in filter(None, text.split(",")):
        name, has_value, value = pair.partition("=")
        if not has_value:
            raise SliceError(f"a slice is written like year=2024,month=3, not {text!r}")
        arguments[name] = int(value) if name in numeric and value.isdecimal() else value
    return arguments


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeward", description="Load raw files into a lake."
    )
    parser.add_argument(
        "--project", default="lakeward.toml", help="TOML or JSON project file"
    )
    parser.add_argument(
        "--provision-first",
        action="store_true",
        help="register the flow's tables before the command, for a catalog that is not kept",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    on_by_default = {"action": argparse.BooleanOptionalAction, "default": True}

    def command(run, summary: str, one_table: bool = False) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=summary, description=summary
        )
        sub.set_defaults(run=run)
        sub.add_argument("--flow", required=True)
        if one_table:
            sub.add_argument("--table", required=True)
        else:
            sub.add_argument(
                "--table", action="append", help="only this table; may be repeated"
            )
        if run in (_upload, _load, _check, _purge):
            sub.add_argument(
                "--slice", default="", help="partition values: year=2024,month=3"
            )
        return sub

    provision = command(_provision, "drop, create and repair raw and lake tables")
    provision.add_argument("--repair", help="discover partitions", **on_by_default)
    provision.add_argument(
        "--dry-run", action="store_true", help="only print the statements"
    )

    upload = command(_upload, "copy files into a slice's raw folder", one_table=True)
    upload.add_argument(
        "files", nargs="+", help="paths or URIs that the executors can reach"
    )

    load = command(_load, "replace a lake slice by the typed rows of its raw files")
    for name in _OPTIONS:
        load.add_argument(
            f"--{name.replace('_', '-')}", help="used where the table sets none"
        )
    load.add_argument(
        "--add-partition", help="register the raw partition", **on_by_default
    )
    load.add_argument(
        "--full-refresh", action="store_true", help="replace whole tables"
    )
    load.add_argument(
        "--dry-run", action="store_true", help="only show the first typed rows"
    )

    command(_check, "run the declared not-null and key checks on a lake slice")
    command(_document, "print the data dictionary of the lake tables")
    command(_purge, "remove the lake rows of a slice", one_table=True)
    command(_compact, "rewrite fragmented slices into few files", one_table=True)

    history = command(
        _backfill, "reload a range of slices, resuming after a stop", one_table=True
    )
    history.add_argument(
        "--first", required=True, help="first slice: year=2023,month=11"
    )
    history.add_argument("--last", required=True, help="last slice, inclusive")
    history.add_argument(
        "--progress-folder", required=True, help="where finished slices are noted"
    )
    history.add_argument("--slices-per-step", type=int, default=1)

    draft = commands.add_parser(
        "draft", help="print a draft definition for an unknown feed"
    )
    draft.set_defaults(run=_draft, flow=None)
    draft.add_argument("folder", help="the feed's folder, relative to the raw zone")
    return parser
