"""Command-line interface: `storesift JOB --data-dir TABLES --output-dir FOLDER [job options]`."""

import argparse
import inspect
from collections.abc import Sequence

from storesift.crawl.runs import checked_count
from storesift.jobs import JOBS, Job
from storesift.session import build_session
from storesift.sources.snapshots import write_snapshot
from storesift.sources.tables import list_existing_tables, require_columns
from storesift.streaming.runner import DEFAULT_TRIGGER, Pace


def _count(text: str) -> int:
    try:
        return checked_count("it", text)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from None


def _parse_run_ids(text: str) -> list[int]:
    try:
        return [int(run_id) for run_id in text.split(",")]
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"expected ids such as 7,8, not {text!r}"
        ) from None


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


# Job parameters exposed as CLI options, mapped to their argument type and help text.
_OPTIONS = {
    "run_ids": (
        _parse_run_ids,
        "the runs to process, separated by commas; by default all",
    ),
    "user_agent": (str, "the name under which the fetcher asks for pages"),
    "rounds": (_count, "number of deliveries"),
    "total_count": (_count, "number of games to list; 0 means all"),
    "per_page": (_count, "games per search page"),
    "filter_language": (str, "language of the reviews, or 'all'"),
    "count": (_count, "length of each list"),
    "min_similarity": (float, "least similarity of a neighbour"),
    "min_drop": (float, "least fall of a fill rate that is reported"),
    "files": (str, "JSON Lines files to load in place of the feed_lines table"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to `FOLDER/JOB`, unless the job writes its own output."""
    options = vars(_build_parser().parse_args(argv))
    job_name, data_dir, output_dir = (
        options.pop(key) for key in ("job", "data_dir", "output_dir")
    )
    if "interval" in options:
        options["pace"] = Pace(
            options.pop("max_files_per_batch"), options.pop("interval")
        )

    spark = build_session(settings=dict(options.pop("conf")))
    for table in list_existing_tables(spark, data_dir):
        require_columns(spark, data_dir, table)
    job = JOBS[job_name]
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, data_dir, output_dir, **options)
    else:
        write_snapshot(job(spark, data_dir, **options), f"{output_dir}/{job_name}")
    print(f"{job_name} finished; its output is in {output_dir}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="storesift", description="Run a job on crawl tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument("--output-dir", required=True, help="folder to write to")
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, NAME=VALUE",
    )
    parameters = inspect.signature(job).parameters
    for name, (arg_type, help_text) in _OPTIONS.items():
        if name in parameters:
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, type=arg_type, default=argparse.SUPPRESS, help=help_text
            )
    if "pace" in parameters:
        parser.add_argument(
            "--interval", help="keep running, with a batch this often: '1 minute'"
        )
        parser.add_argument(
            "--max-files-per-batch",
            type=int,
            default=DEFAULT_TRIGGER.max_files_per_batch,
        )
