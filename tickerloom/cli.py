"""The command line: list the jobs, describe one, or run one."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from tickerloom.catalog import JOB_MODULES, all_jobs, get_module_jobs
from tickerloom.session import build_session
from tickerloom.sources.store import OutputDirectory


def _parse_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    describe = commands.add_parser(
        "describe", help="show what a job does and its options"
    )
    describe.add_argument("job", choices=all_jobs(), metavar="JOB")
    run = commands.add_parser("run", help="run a job and show its first rows")
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--output", help="folder for the job's tables and for its result")
    run.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job; the value is JSON or plain text",
    )
    return parser


def _get_job_options(job_name: str) -> dict[str, object]:
    """Return the job options that can be set from the command line, with their defaults."""
    return {
        param.name: param.default
        for param in inspect.signature(all_jobs()[job_name]).parameters.values()
        if param.name
        not in ("spark", "data_dir", "output_dir", "prices", "rule", "functions")
    }


def _list_jobs() -> None:
    for module in JOB_MODULES:
        print(f"\n{inspect.getdoc(module).splitlines()[0]}")
        for job_name, job in get_module_jobs(module).items():
            print(f"  {job_name:<29}{inspect.getdoc(job).splitlines()[0]}")


def _describe_job(job_name: str) -> None:
    print(inspect.getdoc(all_jobs()[job_name]))
    for option, default in _get_job_options(job_name).items():
        print(f"  --set {option}={json.dumps(default, separators=(',', ':'))}")


def _run_job(args: argparse.Namespace) -> None:
    job = all_jobs()[args.job]
    options = dict(args.set)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = args.output
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    result = job(spark, args.data, **options)
    if args.output:
        table = OutputDirectory(spark, args.output).table(f"results/{args.job}")
        result = table.replace(result)
        print(f"The result is in {table.folders[0]}")
    result.show(args.show, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the requested subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
    elif args.command == "describe":
        _describe_job(args.job)
    elif unknown_options := sorted(
        dict(args.set).keys() - _get_job_options(args.job).keys()
    ):
        parser.error(f"{args.job} has no option {', '.join(unknown_options)}")
    else:
        _run_job(args)
