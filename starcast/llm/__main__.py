"""Command-line entry point for the corpus jobs: ``python -m starcast.llm JOB tables/ out/``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from starcast.llm.jobs import JOBS
from starcast.session import session_builder
from starcast.sources.storage import Folder, scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="starcast.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument("data_dir", help="folder of the input tables")
        job_parser.add_argument(
            "output",
            help="folder for the table 'result' and whatever else the job stores",
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    job, output = args.job, args.output
    spark = session_builder(f"starcast {job.__name__}").getOrCreate()
    job_kwargs = (
        {"output": output} if "output" in inspect.signature(job).parameters else {}
    )
    with scratch_scope(spark):
        result = Folder(spark, output).write(
            "result", job(spark, args.data_dir, **job_kwargs)
        )
    print(f"Wrote {result.count()} rows to {output}/result")


if __name__ == "__main__":
    main()
