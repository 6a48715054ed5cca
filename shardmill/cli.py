"""The command line: list the jobs, run one on a folder of tables, or ingest snapshots from a download site."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, isnull

from shardmill.catalog import discover_jobs
from shardmill.plans.ingest.curated import curate_shards
from shardmill.plans.ingest.exploded import explode_shards
from shardmill.plans.ingest.landing import (
    PER_FEED,
    PER_SHARD,
    list_landed,
    make_requests,
    deduplicate_requested_shards,
)
from shardmill.schema import SHARDS_PER_SNAPSHOT
from shardmill.scratch import scratch_scope, stage
from shardmill.session import build_session
from shardmill.sources.publisher import WebPublisher

_INGEST_FUNCTIONS = {"exploded": explode_shards, "curated": curate_shards}
_MAX_DISPLAY_ROWS = 40


def _parse_shard_numbers(text: str) -> list[int]:
    """Parse comma-separated shard numbers and inclusive ranges, e.g. `1-4,9` into `[1, 2, 3, 4, 9]`."""
    ranges = [[int(bound) for bound in part.split("-", 1)] for part in text.split(",")]
    return [shard for bounds in ranges for shard in range(bounds[0], bounds[-1] + 1)]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shardmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser("run", help="run a job on a folder of tables")
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument(
        "--output",
        help="where a job that stores tables keeps them; without it, they are discarded",
    )
    run.add_argument(
        "--save",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )

    ingest = subparsers.add_parser("ingest", help="download, land and ingest snapshots")
    ingest.add_argument("table", choices=sorted(_INGEST_FUNCTIONS))
    ingest.add_argument(
        "--base-url", required=True, help="where the feed's files are published"
    )
    ingest.add_argument(
        "--root", required=True, help="the storage for the raw zone and the table"
    )
    ingest.add_argument(
        "--date",
        type=date.fromisoformat,
        action="append",
        help="repeatable; default: today in UTC",
    )
    ingest.add_argument(
        "--shards",
        type=_parse_shard_numbers,
        default=[None],
        help="such as 1-4,9; default: all",
    )
    ingest.add_argument(
        "--total",
        type=int,
        default=SHARDS_PER_SNAPSHOT,
        help="the number of shards in a snapshot",
    )
    ingest.add_argument(
        "--feed", type=int, default=1, help="the id under which the feed is stored"
    )
    ingest.add_argument(
        "--connections",
        type=int,
        default=WebPublisher.connections_per_host,
        help="at most, per host",
    )
    ingest.add_argument(
        "--resume",
        action="store_true",
        help="do not fetch archives that are landed already",
    )
    ingest.add_argument(
        "--per-shard",
        action="store_true",
        help="give each shard its own folder; use always or never",
    )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    result = discover_jobs()[args.job](
        spark, args.data, **({"output": args.output} if args.output else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(_MAX_DISPLAY_ROWS)
    return 0


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    requests = make_requests(
        spark, args.base_url, args.date or [None], args.shards, args.feed
    )
    shards = deduplicate_requested_shards(requests, args.total)
    landed = list_landed(shards, args.root) if args.resume else None
    layout = PER_SHARD if args.per_shard else PER_FEED
    statuses = stage(
        _INGEST_FUNCTIONS[args.table](
            shards, WebPublisher(args.connections), args.root, landed, layout
        )
    )
    statuses.orderBy(isnull("problem"), "snapshot_date", "shard").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return 0 if statuses.filter(col("problem").isNotNull()).isEmpty() else 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code, which is 1 if any shard was unavailable or failed during ingestion."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if (
        args.command == "run"
        and args.output
        and "output" not in inspect.getfullargspec(discover_jobs()[args.job]).args
    ):
        parser.error(f"{args.job} stores no tables; use --save to keep its result")
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        return (
            _run_job(spark, args) if args.command == "run" else _run_ingest(spark, args)
        )
