"""Command-line entry point for running a built-in job: `python -m matchweave JOB DATA_DIR`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime, timezone

from matchweave.plans import all_jobs
from matchweave.session import build_session
from matchweave.sources.selection import NO_FILTER, FeedFilter

JOB_OPTIONS = (
    "store_path",
    "landing_path",
    "model_path",
    "run_at",
    "cutoff",
    "batch_bytes",
)


def _parse_utc_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name:<27} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in all_jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="matchweave",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "--store-path",
        help="the store to change or analyse; without it, a scratch store is used",
    )
    parser.add_argument("--landing-path", help="the landing zone that a backfill reads")
    parser.add_argument(
        "--batch-bytes",
        type=int,
        help="how many bytes of landed files a stream takes at a time",
    )
    parser.add_argument(
        "--cutoff",
        type=_parse_utc_datetime,
        help="a scheduled run takes the rows that were fetched before this",
    )
    parser.add_argument("--model-path", help="where a learning job saves its model")
    parser.add_argument(
        "--run-at",
        type=_parse_utc_datetime,
        help="the run time, in UTC unless it names a zone; by default, now",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    filter_group = parser.add_argument_group("what a load selects from the feeds")
    filter_group.add_argument(
        "--competitions", nargs="+", help="competition codes of the match feed"
    )
    filter_group.add_argument(
        "--season",
        type=int,
        help="the year in which the season of matches and xG pages starts",
    )
    filter_group.add_argument(
        "--status", help="a status code of the match feed, such as FINISHED"
    )
    filter_group.add_argument("--matchday", type=int)
    filter_group.add_argument(
        "--date-from", type=date.fromisoformat, help="the first day of kickoff, in UTC"
    )
    filter_group.add_argument(
        "--date-to", type=date.fromisoformat, help="the last day of kickoff, in UTC"
    )
    filter_group.add_argument(
        "--league", help="the league of xG pages, or an alias of it"
    )
    filter_group.add_argument(
        "--sport-keys", nargs="+", help="sport keys of the odds feed"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = all_jobs()[args.job]
    options = {name: value for name in JOB_OPTIONS if (value := getattr(args, name))}
    if (
        feed_filter := FeedFilter(
            *(getattr(args, field.name) for field in fields(FeedFilter))
        )
    ) != NO_FILTER:
        options["only"] = feed_filter
    job_params = inspect.signature(job).parameters
    for name in options.keys() - job_params.keys():
        parser.error(
            f"{args.job} takes no {'selection' if name == 'only' else '--' + name.replace('_', '-')}"
        )
    if "run_at" in job_params:
        options.setdefault("run_at", datetime.now(timezone.utc))

    logging.basicConfig(format="%(message)s")
    logging.getLogger("matchweave").setLevel(logging.INFO)
    result = job(build_session(args.master), args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
