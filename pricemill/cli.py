"""List the jobs, run them, or import a collector's files."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pricemill.jobs import JOBS
from pricemill.plans.harvest.full_catalog import STAGE_NAMES
from pricemill.plans.upkeep.migration import import_collector_files
from pricemill.session import build_session
from pricemill.sources.tables import MissingTableError
from pricemill.sources.workspace import Workspace

# Options that only some jobs accept, as a mapping from job parameter name to CLI flag.
_JOB_OPTIONS = {
    "phase": "--phase",
    "refresh": "--refresh",
    "locations": "--location",
    "csv_dir": "--csv-dir",
}


def _location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not name or not path:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form TABLE=PATH")
    return name, path


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser("run", help="run jobs in the given order")
    run_parser.add_argument("jobs", nargs="+", metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder with the landed tables"
    )
    run_parser.add_argument(
        "--out", required=True, help="folder to write to; reuse it to resume"
    )
    run_parser.add_argument(
        "--save", action="store_true", help="write each result to OUT/results/JOB"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    run_parser.add_argument(
        "--csv-dir", help="read CSV files from this folder instead of csv_files"
    )
    run_parser.add_argument(
        "--phase", choices=STAGE_NAMES, help="run only this stage of a harvest"
    )
    run_parser.add_argument(
        "--refresh", action="store_true", help="run complete harvest stages again"
    )
    run_parser.add_argument(
        "--location",
        dest="locations",
        action="append",
        type=_location,
        default=[],
        metavar="TABLE=PATH",
        help="keep one table of a full harvest elsewhere",
    )

    import_parser = subparsers.add_parser(
        "import", help="make tables of a collector's CSV and log files"
    )
    import_parser.add_argument("folder", help="the folder that the collector worked in")
    import_parser.add_argument(
        "--out", required=True, help="folder to write the tables to"
    )
    return parser


def _parse_job_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict:
    """Validate and return the job options. Exits on invalid input, before Spark starts."""
    arg_values = {**vars(args), "locations": dict(args.locations)}
    options = {name: arg_values[name] for name in _JOB_OPTIONS if arg_values[name]}
    for job in args.jobs:
        if job not in JOBS:
            parser.error(f"there is no job {job}; `pricemill list` shows them all")
        for name in options.keys() - inspect.signature(JOBS[job]).parameters.keys():
            parser.error(f"{job} does not take {_JOB_OPTIONS[name]}")
    return options


def _run_jobs(args: argparse.Namespace, options: dict) -> None:
    spark = build_session()
    workspace = Workspace(spark, args.data, args.out)
    for name in args.jobs:
        result = JOBS[name](spark, args.data, args.out, **options)
        if args.save:
            result = workspace.table(f"results/{name}").replace(result)
        if args.show:
            result.show(args.show)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI."""
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricemill").setLevel(logging.INFO)
    try:
        if args.command == "list":
            for name, job in JOBS.items():
                print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        elif args.command == "import":
            import_collector_files(build_session(), args.folder, args.out)
        else:
            _run_jobs(args, _parse_job_options(parser, args))
    except MissingTableError as error:
        parser.exit(1, f"pricemill: {error}\n")
