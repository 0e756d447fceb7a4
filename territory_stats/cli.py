"""Command-line interface: ``python -m territory_stats JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from territory_stats.catalog import JOBS
from territory_stats.errors import InputError, RejectedRowsError
from territory_stats.session import build_session, local_settings

# Each job exposes only the options that appear in its function signature.
OPTIONS = {
    "output_dir": {
        "help": "where to store the job's tables; without it they are not kept"
    },
    "strict": {"action": "store_true", "help": "stop on any reject before writing"},
    "jobs": {"nargs": "+", "help": "the silver jobs to run"},
    "sheets": {"nargs": "+", "help": "the names of the sheets to read"},
    "sheet_name": {"help": "the name of the sheets that hold the departments"},
    "families": {"help": "the name or path of the lookup of political families"},
    "statuses": {"help": "the name or path of the lookup of employment statuses"},
    "dictionary": {"help": "the name or path of the crime data dictionary"},
    "published": {
        "action": "store_true",
        "help": "data_dir holds the published panel or features",
    },
    "reload": {
        "nargs": "+",
        "help": "finished elections to load again, such as 2022_pres_t1",
    },
    "batches": {"type": int, "help": "the number of batches to merge the arrivals in"},
    "count": {
        "type": int,
        "help": "how many peers, types, components or places to return",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show or save its result."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    num_rows = options.pop("show")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("territory_stats").setLevel(logging.INFO)
    cores = options.pop("cores")
    spark = build_session(settings=local_settings(cores) if cores else None)
    try:
        result_df = job(spark, **options)
    except (InputError, RejectedRowsError) as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="territory_stats",
        description="Turn raw public statistics into indicator tables.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        command = subparsers.add_parser(
            name, help=_get_job_summary(job), description=inspect.getdoc(job)
        )
        command.add_argument("data_dir", help="the folder that holds the raw inputs")
        command.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        command.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        command.add_argument(
            "--cores", type=int, help="run on this machine, with so many cores"
        )
        for option in inspect.signature(job).parameters:
            if option in OPTIONS:
                flag = "--" + option.replace("_", "-")
                command.add_argument(flag, default=argparse.SUPPRESS, **OPTIONS[option])
    return parser


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("%", "%%")
