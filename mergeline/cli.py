"""Run sync jobs, the sync service or a ready-made query from the command line."""

import argparse
import inspect
import logging
import signal
import warnings
from collections.abc import Sequence
from itertools import islice
from threading import Event

from mergeline.operators.upsert import SyncWarning
from mergeline.plans.jobs import JOBS, Job, JobFailed, JobReport, run_job
from mergeline.plans.service import CYCLE_SECONDS, SERVICE_JOBS, repeat_cycles
from mergeline.queries.catalog import QUERIES
from mergeline.session import build_session
from mergeline.settings import Installation
from mergeline.sources.versioned import KEEP_VERSIONS


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 if a job failed or a merge was rejected, else 0."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mergeline").setLevel(logging.INFO)
    return arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mergeline", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run Spark on this machine"
    )
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser("run", help="run one sync job once")
    run.add_argument("job", choices=JOBS)
    _add_sync_arguments(run)
    run.add_argument(
        "--run-id", help="finish this earlier run instead of starting a new one"
    )
    run.add_argument(
        "--stop-after", metavar="TARGET", help="pause after merging this target"
    )
    run.set_defaults(command=_run_command)

    serve = subparsers.add_parser(
        "serve", help="repeat a cycle of sync jobs until terminated"
    )
    _add_sync_arguments(serve)
    serve.add_argument(
        "--jobs", nargs="+", choices=JOBS, default=[job.name for job in SERVICE_JOBS]
    )
    serve.add_argument(
        "--pause", type=float, default=CYCLE_SECONDS, help="seconds between cycles"
    )
    serve.add_argument("--cycles", type=int, help="stop after this many cycles")
    serve.set_defaults(command=_serve_command)

    query = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="a new folder for the result; without it, show a preview"
    )
    query.add_argument(
        "--state", help="a folder in which a sync or stream goes on between calls"
    )
    query.add_argument(
        "--all-landed",
        action="store_true",
        help="tell a stream that its newest snapshot is whole",
    )
    query.set_defaults(command=_query_command)

    superseded = subparsers.add_parser(
        "superseded", help="list old versions that may be deleted"
    )
    superseded.add_argument("settings", help="the installation's TOML file")
    superseded.add_argument(
        "--keep", type=int, default=KEEP_VERSIONS, help="versions per table"
    )
    superseded.set_defaults(command=_superseded_command)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_command
    )
    return parser


def _add_sync_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("settings", help="the installation's TOML file")
    parser.add_argument(
        "--repeatable",
        action="store_true",
        help="merge one row per cleaned key and let null keys match, instead of refusing repeats",
    )


def _load_installation(arguments: argparse.Namespace) -> Installation:
    spark = build_session(local_cores=arguments.local)
    try:
        return Installation.from_file(spark, arguments.settings)
    except (OSError, ValueError) as error:
        raise SystemExit(f"cannot use {arguments.settings}: {error}") from error


def _resolve_job(
    name: str, installation: Installation, arguments: argparse.Namespace
) -> Job:
    job = installation.adapted(JOBS[name])
    return job.repeatable() if arguments.repeatable else job


def _run_command(arguments: argparse.Namespace) -> int:
    installation = _load_installation(arguments)
    try:
        report = run_job(
            _resolve_job(arguments.job, installation, arguments),
            installation.read,
            installation.warehouse,
            run_id=arguments.run_id,
            stop_after=arguments.stop_after,
        )
    except JobFailed as failure:
        report = failure.report
    return _print_reports([report])


def _serve_command(arguments: argparse.Namespace) -> int:
    installation = _load_installation(arguments)
    stop_event = Event()
    signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    cycles = repeat_cycles(
        installation.read,
        installation.warehouse,
        [_resolve_job(name, installation, arguments) for name in arguments.jobs],
        pause_seconds=arguments.pause,
        stop=stop_event,
    )
    exit_code = 0
    for reports in islice(cycles, arguments.cycles):
        exit_code = _print_reports(reports)
    return 0 if stop_event.is_set() else exit_code


def _query_command(arguments: argparse.Namespace) -> int:
    query = QUERIES[arguments.name]
    cli_options = {"state_dir": arguments.state, "all_landed": arguments.all_landed}
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        reason = (
            "keeps no state" if "state_dir" in unsupported else "waits for no snapshot"
        )
        raise SystemExit(f"{arguments.name} {reason}")
    with warnings.catch_warnings(
        record=True, action="always", category=SyncWarning
    ) as caught:
        result = query(
            build_session(local_cores=arguments.local), arguments.data_dir, **options
        )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)
    for warning in caught:
        print(warning.message)
    return int(any(warning.category is SyncWarning for warning in caught))


def _superseded_command(arguments: argparse.Namespace) -> int:
    for path in _load_installation(arguments).warehouse.superseded(arguments.keep):
        print(path)
    return 0


def _list_command(arguments: argparse.Namespace) -> int:
    summaries = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
    print(
        "".join(f"{name:28}{summary}\n" for name, summary in summaries.items()), end=""
    )
    return 0


def _print_reports(reports: Sequence[JobReport]) -> int:
    for report in reports:
        print(f"{report.job} run {report.run_id}")
        for step in report.steps:
            print(f"  {step.target}: {step.counts or step.outcome}")
        if report.error:
            print(f"  {report.error}")
    return 0 if all(report.succeeded for report in reports) else 1
