"""Run any job from the command line: ``python -m seatpost JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from seatpost.plans.catalog import JOBS, Job
from seatpost.session import build_session


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


# Maps a job parameter's type annotation to its ``add_argument`` keyword arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    datetime: {"type": instant},
    str | None: {},
    Sequence[int] | None: {"type": int, "nargs": "+"},
}


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per optional job parameter."""
    parser = argparse.ArgumentParser(
        prog="seatpost", description="Run a job over stored tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument(
            "data_dir", help="the folder of input tables, or a job's output"
        )
        job_parser.add_argument(
            "--result", help="a new folder for the whole result, as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            job_parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result")
    logging.basicConfig()
    logging.getLogger("seatpost").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=False)
