"""The command line: load raw files, or run any job on a folder of tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from oddsloom.ingest.loading import LoadOptions, load_files
from oddsloom.ingest.records import ExtraColumn
from oddsloom.plans.catalog import JOBS, SELF_STORING_JOBS
from oddsloom.plans.end_to_end import run_churn_study, run_profits
from oddsloom.plans.ingestion import convert_dump_files, ingest_dump_files
from oddsloom.session import build_session
from oddsloom.sources.json_array import load_dump_from_files
from oddsloom.sources.tables import RECORD_KINDS, Tables, write_table
from oddsloom.study import DEFAULT_STUDY, StudyConfig

# Targets of the dump command, mapped to the record kinds that each requires.
_DUMP_TARGETS = {
    "ndjson": (),
    "tables": (),
    "profits": ("bets", "contracts"),
    "study": RECORD_KINDS,
}

# Job-specific parameters, mapped to their CLI flag and argparse settings.
_JOB_OPTIONS = {
    "features_dir": (
        "--features",
        {"metavar": "DIR", "help": "the output folder of churn_features, to reuse"},
    ),
    "predictors": (
        "--predictors",
        {"nargs": "+", "metavar": "COLUMN", "help": "the model's predictors"},
    ),
    "fields": (
        "--fields",
        {
            "nargs": "+",
            "metavar": "PATH",
            "help": "JSON paths, such as 'fills[*].amount'",
        },
    ),
    "dates": (
        "--dates",
        {
            "type": date.fromisoformat,
            "nargs": "+",
            "metavar": "DATE",
            "help": "the dates to replay",
        },
    ),
    "depth": ("--depth", {"type": int, "help": "the depth of the trees, at most 30"}),
    "depths": (
        "--depths",
        {"type": int, "nargs": "+", "help": "the depths to compare"},
    ),
    "bins": (
        "--bins",
        {"type": int, "help": "the most values at which trees split a predictor"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common_parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        metavar="DATE",
        help="the date of the study, or that of a refresh",
    )
    common_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on rejected records or failed checks",
    )
    common_parser.add_argument(
        "--integer-money", action="store_true", help="load money as whole numbers"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )

    parser = argparse.ArgumentParser(prog="oddsloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job on a folder of tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument("--out", help="the folder to keep the output in")
    run_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        metavar="DATE",
        help="the date that a refresh starts at",
    )
    for name, (flag, kwargs) in _JOB_OPTIONS.items():
        run_parser.add_argument(flag, dest=name, **kwargs)
    run_parser.set_defaults(action=_run_job)

    dump_parser = subparsers.add_parser(
        "dump",
        parents=[common_parser],
        help="process files that are each one JSON array",
    )
    dump_parser.add_argument("goal", choices=_DUMP_TARGETS)
    for kind in RECORD_KINDS:
        dump_parser.add_argument(
            f"--{kind}", metavar="PATH", help=f"a file, folder or pattern of {kind}"
        )
    dump_parser.add_argument("--out", required=True)
    dump_parser.set_defaults(action=_process_dump)

    load_parser = subparsers.add_parser(
        "load", parents=[common_parser], help="load NDJSON files into a typed table"
    )
    load_parser.add_argument("kind", choices=RECORD_KINDS)
    load_parser.add_argument("paths", nargs="+", metavar="PATH")
    load_parser.add_argument("--out", required=True)
    load_parser.add_argument(
        "--column",
        type=ExtraColumn.parse,
        action="append",
        default=[],
        metavar="[NAME=]PATH:TYPE",
        help="load it too",
    )
    load_parser.set_defaults(action=_load_ndjson)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:29}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "dump":
        required_kinds = _DUMP_TARGETS[args.goal]
        if not _get_dump_paths(args) or not _get_dump_paths(args).keys() >= set(
            required_kinds
        ):
            parser.error(
                f"dump {args.goal} needs {', '.join(f'--{k}' for k in required_kinds) or 'some files'}"
            )
    if args.command == "run":
        for name in (
            _get_job_options(args).keys()
            - inspect.signature(JOBS[args.job]).parameters.keys()
        ):
            parser.error(f"{args.job} does not take {_JOB_OPTIONS[name][0]}")
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    result = args.action(spark, args)
    if args.show:
        result.show(args.show)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _get_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(strict=args.strict, integer_money=args.integer_money)


def _get_dump_paths(args: argparse.Namespace) -> dict[str, str]:
    return {kind: getattr(args, kind) for kind in RECORD_KINDS if getattr(args, kind)}


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name) is not None
    }


def _get_study(as_of: date | None) -> StudyConfig:
    return StudyConfig(as_of) if as_of else DEFAULT_STUDY


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    available_kwargs = {
        "out_dir": args.out,
        "study": _get_study(args.since if "as_of" in job_params else args.as_of),
        "as_of": args.as_of,
        "options": _get_load_options(args),
        "strict": args.strict,
        **_get_job_options(args),
    }
    result = job(
        spark,
        args.data,
        **{
            name: value
            for name, value in available_kwargs.items()
            if name in job_params
        },
    )
    if args.out and args.job not in SELF_STORING_JOBS:
        return write_table(result, Tables(spark, args.out).path(args.job))
    return result


def _process_dump(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = _get_dump_paths(args)
    if args.goal == "ndjson":
        return convert_dump_files(spark, paths, args.out)
    if args.goal == "tables":
        return ingest_dump_files(spark, paths, args.out, _get_load_options(args))
    dump = load_dump_from_files(spark, paths)
    if args.goal == "profits":
        return run_profits(dump, args.out, _get_load_options(args))
    return run_churn_study(
        dump, args.out, _get_load_options(args), _get_study(args.as_of)
    )


def _load_ndjson(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_files(
        spark,
        args.paths,
        args.kind,
        args.out,
        replace(_get_load_options(args), extra=tuple(args.column)),
    )
