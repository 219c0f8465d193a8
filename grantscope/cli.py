"""Command-line interface for collecting inputs and running the scheduled review or a single job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from grantscope.plans.catalog import JOBS
from grantscope.plans.collection import Origins, collect_inputs
from grantscope.plans.cycle import Mode, ReviewRun
from grantscope.plans.outputs import log
from grantscope.session import build_session
from grantscope.sources.estate import Estate
from grantscope.sources.formats import EXPORT_FORMATS
from grantscope.sources.jdbc import login_from_environment
from grantscope.sources.versioned import save

_BOOLEANS = {"true": True, "false": False}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="grantscope", description="Access reviews on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    collect_parser = subparsers.add_parser(
        "collect", help="fill a folder with the input tables"
    )
    collect_parser.add_argument("data_dir", help="folder to fill")
    collect_parser.add_argument(
        "--brokers", required=True, help="list of brokers and their servers"
    )
    collect_parser.add_argument(
        "--directory", required=True, help="export of the company directory"
    )
    collect_parser.add_argument(
        "--broker-url", help="JDBC address with {broker} and {app_instance}"
    )
    collect_parser.add_argument(
        "--broker-exports", help="folder of <table>/broker=<name> exports"
    )
    collect_parser.add_argument(
        "--layout", help="JSON file that describes the brokers' own tables"
    )
    collect_parser.add_argument(
        "--export-format",
        choices=EXPORT_FORMATS,
        default="tsv",
        help="format of all exports",
    )
    collect_parser.add_argument("--registry", help="contact registry")
    collect_parser.add_argument("--mapping", help="older owner mapping")
    collect_parser.add_argument("--employees", help="staff table")
    collect_parser.add_argument(
        "--stored-feed", help="export of the shared review table"
    )
    collect_parser.set_defaults(command=_collect)

    run_parser = subparsers.add_parser(
        "run", help="the scheduled run; by default it disables orphans"
    )
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "output_dir", help="folder of this run; give it again to resume"
    )
    run_parser.add_argument(
        "--purge", action="store_true", help="also purge disabled external accounts"
    )
    run_parser.add_argument(
        "--attest", action="store_true", help="list enabled accounts; beats --purge"
    )
    run_parser.add_argument(
        "--report", action="store_true", help="report and publish; beats --attest"
    )
    run_parser.add_argument(
        "--per-family", action="store_true", help="report files per broker family"
    )
    run_parser.add_argument(
        "--confirmed", help="list of the deactivations that brokers have carried out"
    )
    run_parser.set_defaults(command=_run)

    job_parser = subparsers.add_parser(
        "job", help="one job; its result goes to OUTPUT_DIR/result"
    )
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument("data_dir", help="folder of the input tables")
    job_parser.add_argument("output_dir", help="folder for all that the job writes")
    job_parser.add_argument(
        "options", nargs="*", metavar="option=value", help="arguments of the job"
    )
    job_parser.add_argument(
        "--no-result", action="store_true", help="keep only the job's own outputs"
    )
    job_parser.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _collect(arguments: argparse.Namespace) -> None:
    source_args = {
        field.name: getattr(arguments, field.name, None) for field in fields(Origins)
    }
    sources = Origins(**source_args | {"login": login_from_environment("BROKER")})
    collect_inputs(build_session(), sources, arguments.data_dir)


def _run(arguments: argparse.Namespace) -> None:
    mode = Mode.chosen_by(arguments.report, arguments.attest, arguments.purge)
    spark = build_session()
    estate = Estate.load(spark, arguments.data_dir)
    review_run = ReviewRun(spark, estate, arguments.output_dir, arguments.confirmed)
    review_run.run([mode], arguments.per_family)


def _parse_job_options(
    job: Callable, raw_options: Sequence[str], output_dir: str
) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments, casting each to its default's type."""
    parameters = inspect.signature(job).parameters
    options: dict[str, object] = (
        {"output_dir": output_dir} if "output_dir" in parameters else {}
    )
    for raw_option in raw_options:
        name, _, value = raw_option.partition("=")
        if name not in list(parameters)[2:]:
            raise ValueError(
                f"{job.__name__} takes {list(parameters)[2:]}, not {name!r}"
            )
        param_type = type(parameters[name].default)
        if param_type is bool and value not in _BOOLEANS:
            raise ValueError(f"{name} must be true or false")
        options[name] = {bool: _BOOLEANS.get, int: int, float: float}.get(
            param_type, str
        )(value)
    return options


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.name]
    options = _parse_job_options(job, arguments.options, arguments.output_dir)
    result = job(build_session(), arguments.data_dir, **options)
    if not arguments.no_result:
        save(result, f"{arguments.output_dir}/result").show()


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 on failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except ValueError as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("The run failed; finished stages are kept")
        return 1
    return 0
