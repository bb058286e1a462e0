"""Command-line interface for the two file-based jobs and all table-based jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.als import AlsParams
from starcast.operators.knn import KnnParams
from starcast.plans import (
    baselines,
    factors,
    inputs,
    knn,
    profiles,
    similarity,
    streams,
)
from starcast.plans.rating_jobs import (
    FALLBACKS,
    SOLVERS,
    JobOptions,
    run_als_job,
    run_item_knn_job,
)
from starcast.schema import RatingScale
from starcast.session import session_builder
from starcast.sources.storage import Folder, scratch_scope
from starcast.sources.text import MalformedLineError, TextOptions


def table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: job
        for module in (inputs, profiles, baselines, similarity, knn, factors, streams)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _add_dataclass_arguments(
    parser: argparse.ArgumentParser, title: str, config_cls: type
) -> None:
    """Add a command-line option for each field of a dataclass."""
    group = parser.add_argument_group(title)
    for field in fields(config_cls):
        option = "--" + field.name.replace("_", "-")
        group.add_argument(
            option,
            type=type(field.default),
            default=field.default,
            help="default: %(default)s",
        )


def _dataclass_from_args(args: argparse.Namespace, config_cls: type):
    return config_cls(
        **{field.name: getattr(args, field.name) for field in fields(config_cls)}
    )


def _add_file_arguments(parser: argparse.ArgumentParser, params_cls: type) -> None:
    parser.add_argument(
        "ratings", help="text file, or folder of files, with lines of user,item,rating"
    )
    parser.add_argument(
        "test_pairs", help="text file, or folder of files, with lines of user,item"
    )
    parser.add_argument(
        "output", help="folder for the predictions, the report and the quarantine"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    parser.add_argument(
        "--no-header", action="store_true", help="the inputs begin with data"
    )
    parser.add_argument(
        "--single-file",
        action="store_true",
        help="export one file instead of sorted parts",
    )
    _add_dataclass_arguments(parser, "model", params_cls)
    _add_dataclass_arguments(parser, "rating scale", RatingScale)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starcast", description="Predict ratings by collaborative filtering."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    als_parser = subparsers.add_parser("als", help=run_als_job.__doc__)
    _add_file_arguments(als_parser, AlsParams)
    als_parser.add_argument("--solver", choices=list(SOLVERS), default="blocks")
    als_parser.add_argument(
        "--fallback",
        choices=FALLBACKS,
        default="means",
        help="as_coded reads held-out ratings",
    )
    _add_file_arguments(
        subparsers.add_parser("knn", help=run_item_knn_job.__doc__), KnnParams
    )

    for name, job in table_jobs().items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        job_parser.add_argument("data_dir", help="folder of the input tables")
        job_parser.add_argument(
            "output",
            help="folder for the table 'result' and whatever else the job stores",
        )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> str:
    """Run the selected job and return a summary message."""
    if job := table_jobs().get(args.command):
        output_kwargs = (
            {"output": args.output}
            if "output" in inspect.signature(job).parameters
            else {}
        )
        with scratch_scope(spark):
            result = Folder(spark, args.output).write(
                "result", job(spark, args.data_dir, **output_kwargs)
            )
        return f"Wrote {result.count()} rows to {args.output}/result"

    paths = args.ratings, args.test_pairs, args.output
    text_options = TextOptions(header=not args.no_header, strict=args.strict)
    options = JobOptions(
        text_options, _dataclass_from_args(args, RatingScale), args.single_file
    )
    if args.command == "knn":
        return run_item_knn_job(
            spark, *paths, _dataclass_from_args(args, KnnParams), options
        ).summary()
    params = _dataclass_from_args(args, AlsParams)
    return run_als_job(
        spark, *paths, params, options, args.solver, args.fallback
    ).summary()


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    try:
        print(_run_job(session_builder(f"starcast {args.command}").getOrCreate(), args))
    except MalformedLineError as error:
        raise SystemExit(
            f"Malformed input: {error}. See {args.output}/quarantine for all such lines."
        ) from None
