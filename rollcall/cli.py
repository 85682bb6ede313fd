"""Weekly attendance and progress reports for every branch of a school, and analyses of its lesson log."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql.functions import col

from rollcall.config import Config, ConfigError
from rollcall.jobs import JOBS, STREAMS
from rollcall.plans.delivery.dispatch import dispatch_reports
from rollcall.plans.delivery.file_archive import FileArchive
from rollcall.plans.delivery.weekly_run import InvalidRunOptionsError, run_weekly_report
from rollcall.plans.warehouse.purge import purge_snapshot
from rollcall.session import build_session
from rollcall.storage.versions import VersionedFolder


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code, which is 1 if a report could not be written or sent."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    try:
        return args.command(args)
    except (ConfigError, InvalidRunOptionsError) as error:
        parser.error(str(error))


def _run_report(args: argparse.Namespace) -> int:
    config = Config(args.config)
    spark = build_session(args.local_cores)
    mailer = config.mailer(spark) if args.send else None
    run = run_weekly_report(
        spark,
        config.source(spark),
        config.settings(args.run_date),
        config.folders(),
        config.templates(),
        recipient=args.recipient,
        branch_id=args.branch,
        draw_charts=not args.chart_data,
        resume=args.resume,
        stop_after=args.stop_after,
    )
    all_sent = (
        mailer is None
        or dispatch_reports(run, mailer).filter(col("status") == "failed").isEmpty()
    )
    return 0 if all_sent and not run.failures else 1


def _run_job(args: argparse.Namespace) -> int:
    job = JOBS[args.name]
    if args.folder and "folder" not in inspect.signature(job).parameters:
        raise ConfigError(f"{args.name} stores nothing, so it takes no --folder")
    config = Config(args.config)
    spark = build_session(args.local_cores)
    options = {"folder": args.folder} if args.folder else {}
    result = job(spark, config.source(spark), config.settings(args.run_date), **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()
    return 0


def _run_stream(args: argparse.Namespace) -> int:
    config = Config(args.config)
    spark = build_session(args.local_cores)
    job = STREAMS[args.name](
        spark,
        config.source(spark),
        config.settings(args.until),
        args.folder,
        args.user_buckets,
    )
    job.start(args.inbox, args.every).awaitTermination()
    return 0


def _list_superseded(args: argparse.Namespace) -> int:
    spark = build_session(args.local_cores)
    if args.stream is None:
        return _print_paths(VersionedFolder(spark, args.folder).superseded())
    tables = STREAMS[args.stream].open_tables(spark, args.folder).values()
    return _print_paths([path for table in tables for path in table.superseded()])


def _list_expired(args: argparse.Namespace) -> int:
    archive = FileArchive(
        build_session(args.local_cores), Config(args.config).folders().archive
    )
    return _print_paths(archive.expired(args.keep))


def _list_purgeable(args: argparse.Namespace) -> int:
    spark = build_session(args.local_cores)
    purge_snapshot(spark, args.folder)
    return _print_paths(VersionedFolder(spark, args.folder).superseded())


def _print_paths(paths: Sequence[str]) -> int:
    for path in paths:
        print(path)
    return 0


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _list_jobs(args: argparse.Namespace) -> int:
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    session_args = argparse.ArgumentParser(add_help=False)
    session_args.add_argument(
        "--local-cores", type=int, help="run on this machine instead of a cluster"
    )
    config_args = argparse.ArgumentParser(add_help=False, parents=[session_args])
    config_args.add_argument("--config", required=True, help="the school's TOML file")
    date_args = argparse.ArgumentParser(add_help=False, parents=[config_args])
    date_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the last day covered (default: today)",
    )

    parser = argparse.ArgumentParser(prog="rollcall", description=__doc__)
    commands = parser.add_subparsers(required=True)

    report = commands.add_parser(
        "report",
        parents=[date_args],
        help="write, archive and optionally mail the weekly report",
    )
    report.add_argument(
        "-m",
        "--recipient",
        help="make it a trial: address every message to this person",
    )
    report.add_argument(
        "-b", "--branch", type=int, help="report only this branch; needs --recipient"
    )
    report.add_argument(
        "--send",
        action="store_true",
        help="mail the messages once their files are complete",
    )
    report.add_argument(
        "--chart-data",
        action="store_true",
        help="write charts as CSV data instead of images",
    )
    report.add_argument(
        "--resume",
        action="store_true",
        help="finish the date's latest run instead of replacing it",
    )
    report.add_argument(
        "--stop-after",
        type=int,
        metavar="BRANCHES",
        help="complete only this many branches for now",
    )
    report.set_defaults(command=_run_report)

    job = commands.add_parser("job", parents=[date_args], help="run one job")
    job.add_argument(
        "name", choices=JOBS, metavar="NAME", help="a name from 'rollcall list'"
    )
    job.add_argument("--folder", help="where a job that stores something keeps it")
    job.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new Parquet folder (default: show it)",
    )
    job.set_defaults(command=_run_job)

    stream = commands.add_parser(
        "stream",
        parents=[config_args],
        help="keep a table current from an inbox of log files",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--inbox", required=True, help="holds <log>/<load>/*.parquet")
    stream.add_argument(
        "--folder",
        required=True,
        help="where the tables and the saved progress are kept",
    )
    stream.add_argument(
        "--until",
        required=True,
        type=date.fromisoformat,
        help="the last day that the stream covers",
    )
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes' (default: catch up and end)",
    )
    stream.add_argument(
        "--user-buckets",
        type=_positive_int,
        help="partitions per week of a new stream's tables",
    )
    stream.set_defaults(command=_run_stream)

    superseded = commands.add_parser(
        "superseded", parents=[session_args], help="print what a table no longer needs"
    )
    superseded.add_argument(
        "folder", help="a folder that holds version=N folders, or a stream's folder"
    )
    superseded.add_argument(
        "--stream", choices=STREAMS, help="the stream whose folder it is"
    )
    superseded.set_defaults(command=_list_superseded)

    expired = commands.add_parser(
        "expired",
        parents=[config_args],
        help="print what the archive holds beyond a limit",
    )
    expired.add_argument(
        "--keep",
        required=True,
        type=_positive_int,
        metavar="REPORTS",
        help="how many each branch keeps",
    )
    expired.set_defaults(command=_list_expired)

    purge = commands.add_parser(
        "purge",
        parents=[session_args],
        help="drop deleted accounts' history from a snapshot",
    )
    purge.add_argument(
        "folder", help="the snapshot; its earlier versions are printed, to be removed"
    )
    purge.set_defaults(command=_list_purgeable)

    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
